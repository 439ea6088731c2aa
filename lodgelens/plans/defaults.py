"""Standard parameters of the jobs when a caller gives none.

Listing 880451 is the channel-managed listing present in every scrape of the
shipped tables; Eastmoor is a neighbourhood group spelt in two cases.
"""

LISTING_ID = "880451"
AREA = "Eastmoor"
DATE = "2017-04-15"
MARKUP_PCT = 10.0
RADIUS_KM = 12.0
TOP_N = 10
KEYWORDS_K = 100
FIRST_DATE = "2017-04-10"
LAST_DATE = "2017-04-16"
STAY_NIGHTS = 3
POINT_LAT = 40.7306
POINT_LON = -73.9866
TERM = "quiet"
