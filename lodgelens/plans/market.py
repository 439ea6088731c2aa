"""Market reports: income by area, prices of comparable listings, amenities that listings lack, and the listed price behind each calendar change."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.dates import iso_day
from lodgelens.functions.text import amenity_list, price_value
from lodgelens.operators.current import current_listings
from lodgelens.operators.nearest import nearest_of_kind
from lodgelens.operators.proximity import valid_position
from lodgelens.plans.calendar import distinct_calendar
from lodgelens.plans.neighbourhoods import POINT_LABELS_SQL, label_listings, neighbourhood_index
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL, amenities_sql, haversine_sql, price_sql
from lodgelens.sources.tables import read_availability_events, read_calendar, read_listings

AREA = ["neighbourhood", "neighbourhood_group"]


def _labelled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of all current listings, with the labels of their area."""
    current = current_listings(read_listings(spark, data_dir), "id", "longitude", "latitude", *columns)
    return label_listings(current, neighbourhood_index(spark, data_dir))


def area_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and month: nights, how many are taken, and what these are worth.

    A night without a price of its own counts at the listing's current price.
    """
    nights = distinct_calendar(read_calendar(spark, data_dir).select("listing_id", "date", "available", "price"))
    nights = nights.where(iso_day().isNotNull()).withColumnRenamed("price", "night_price")
    known = nights.join(_labelled(spark, data_dir, "price").withColumnRenamed("id", "listing_id"), "listing_id")
    taken = F.col("available") == "f"
    value = F.coalesce(price_value("night_price"), price_value("price"))
    report = known.groupBy(*AREA, F.substring("date", 1, 7).alias("month")).agg(
        F.countDistinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("nights"),
        F.count_if(taken).alias("taken_nights"),
        F.count_if(taken & value.isNull()).alias("unpriced_nights"),
        F.coalesce(F.sum(F.when(taken, value)), F.lit(0.0)).alias("income"),
    )
    return report.withColumn("occupancy", F.col("taken_nights") / F.col("nights"))


def comparable_prices(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per current listing: what the ``k`` nearest others of its room type charge.

    typical_price is the median of their prices, price_ratio the listing's own
    price as a multiple of it. Listings without a price above 0 are nobody's
    comparables, but get their row too.
    """
    current = current_listings(read_listings(spark, data_dir), "id", "room_type", "price", "latitude", "longitude")
    current = current.where(valid_position()).withColumn("price", price_value("price"))
    # One more than k, as a listing can be among the nearest to its own position.
    near = nearest_of_kind(current, current.where("price > 0"), k + 1, "room_type")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    found = current.join(near, ["room_type", "latitude", "longitude"]).select("id", "price", others.alias("others"))
    found = found.withColumns({"comparables": F.size("others"), "prices": F.array_sort("others.price")}).where("comparables > 0")
    middle = [F.get("prices", F.floor((F.col("comparables") - x) / 2).cast("int")) for x in (1, 0)]
    found = found.withColumn("typical_price", (middle[0] + middle[1]) / 2)
    return found.select(
        "id", "price", "comparables", F.array_max("others.distance_km").alias("reach_km"),
        "typical_price", (F.col("price") / F.col("typical_price")).alias("price_ratio"),
    )


def missing_amenities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` amenities that each listing lacks and most of its peers offer.

    Peers share area and room type. A listing with k amenities finds its n
    missing ones among the first k + n of its peers' ranking, so only that much
    of each ranking is joined to the listings.
    """
    own = F.array_distinct(F.array_remove(amenity_list("amenities"), ""))
    listings = _labelled(spark, data_dir, "room_type", "amenities").where("neighbourhood <> '' or neighbourhood_group <> ''")
    listings = listings.select("id", *AREA, "room_type", own.alias("own"))
    peers = [*AREA, "room_type"]
    sizes = listings.groupBy(peers).agg(F.count(F.lit(1)).alias("peers"), F.max(F.size("own")).alias("longest"))
    offered = listings.select(*peers, F.explode("own").alias("amenity")).groupBy(*peers, "amenity").agg(F.count(F.lit(1)).alias("peers_with"))
    place = F.row_number().over(Window.partitionBy(peers).orderBy(F.desc("peers_with"), "amenity"))
    ranking = offered.withColumn("place", place).join(sizes, peers).where(F.col("place") <= F.col("longest") + n)
    ranking = ranking.groupBy(*peers, "peers").agg(F.array_sort(F.collect_list(F.struct("place", "amenity", "peers_with"))).alias("ranking"))
    lacking = F.slice(F.filter("ranking", lambda x: ~F.array_contains("own", x["amenity"])), 1, n)
    found = listings.join(ranking, peers).select("id", "peers", F.posexplode(lacking).alias("at", "missing"))
    return found.select(
        "id", (F.col("at") + 1).alias("rank"), "missing.amenity", "missing.peers_with", "peers",
        (F.col("missing.peers_with") / F.col("peers")).alias("share"),
    )


def events_with_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every availability change with the listing as last scraped before it.

    The scrapes of a listing, a few at most, become one row, so that a listing
    with very many events can be split over tasks. Later scrapes never alter
    the row of an event.
    """
    scrapes = read_listings(spark, data_dir).groupBy(F.col("id").alias("listing_id")).agg(
        F.collect_set(F.struct("last_scraped", "scrape_id", price_value("price").alias("listed_price"))).alias("scrapes"))
    events = read_availability_events(spark, data_dir).select("event_id", "listing_id", "date", "event_time", "price").dropDuplicates(["event_id"])
    before = F.array_max(F.filter("scrapes", lambda x: x["last_scraped"] <= F.col("event_time")))
    found = events.join(scrapes, "listing_id", "left").withColumn("state", before)
    return found.select(
        "event_id", "listing_id", "date", "event_time", "state.scrape_id", price_value("price").alias("event_price"), "state.listed_price"
    ).withColumn("price_ratio", F.try_divide("event_price", "listed_price"))


_LABELLED_SQL = "WITH " + POINT_LABELS_SQL + ",\n" + CURRENT_LISTINGS_SQL + """,
labelled AS (SELECT c.*, coalesce(b.neighbourhood, '') AS neighbourhood, coalesce(b.neighbourhood_group, '') AS neighbourhood_group
             FROM current c LEFT JOIN labels b ON c.longitude = b.longitude AND c.latitude = b.latitude)"""

AREA_INCOME_REPORT_SQL = _LABELLED_SQL + f""",
nights AS (SELECT DISTINCT ON (listing_id, date) * FROM calendar
           WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
valued AS (SELECT l.neighbourhood, l.neighbourhood_group, n.date[:7] AS month, l.id, coalesce(n.available = 'f', false) AS taken,
                  coalesce({price_sql('n.price')}, {price_sql('l.price')}) AS value
           FROM nights n JOIN labelled l ON l.id = n.listing_id)
SELECT neighbourhood, neighbourhood_group, month, count(DISTINCT id) AS listings, count(*) AS nights,
       count(*) FILTER (WHERE taken) AS taken_nights, count(*) FILTER (WHERE taken) / count(*) AS occupancy,
       count(*) FILTER (WHERE taken AND value IS NULL) AS unpriced_nights, coalesce(sum(value) FILTER (WHERE taken), 0.0) AS income
FROM valued GROUP BY ALL
"""

MISSING_AMENITIES_SQL = _LABELLED_SQL + f""",
own AS (SELECT id, neighbourhood, neighbourhood_group, room_type, list_distinct(list_filter({amenities_sql('amenities')}, lambda x: x <> '')) AS own
        FROM labelled WHERE neighbourhood <> '' OR neighbourhood_group <> ''),
sizes AS (SELECT neighbourhood, neighbourhood_group, room_type, count(*) AS peers FROM own GROUP BY ALL),
offered AS (SELECT neighbourhood, neighbourhood_group, room_type, amenity, count(*) AS peers_with
            FROM (SELECT *, unnest(own) AS amenity FROM own) GROUP BY ALL),
lacking AS (SELECT id, amenity, peers_with, peers, row_number() OVER (PARTITION BY id ORDER BY peers_with DESC, amenity) AS rank
            FROM own JOIN sizes USING (neighbourhood, neighbourhood_group, room_type)
                     JOIN offered USING (neighbourhood, neighbourhood_group, room_type) WHERE NOT list_contains(own, amenity))
SELECT id, CAST(rank AS INTEGER) AS rank, amenity, peers_with, peers, peers_with / peers AS share FROM lacking WHERE rank <= 5
"""

EVENTS_WITH_LISTING_STATE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM availability_events),
s AS (SELECT e.event_id, e.listing_id, e.date, e.event_time, l.scrape_id, {price_sql('e.price')} AS event_price, {price_sql('l.price')} AS listed_price
      FROM e LEFT JOIN listings l ON l.id = e.listing_id AND l.last_scraped <= e.event_time
      QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY l.last_scraped DESC, l.scrape_id DESC) = 1)
SELECT *, event_price / nullif(listed_price, 0) AS price_ratio FROM s
"""

COMPARABLE_PRICES_SQL = "WITH " + CURRENT_LISTINGS_SQL + f""",
own AS (SELECT id, room_type, {price_sql('price')} AS price, latitude, longitude FROM current
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.id, a.price, b.price AS other_price, b.id AS other,
         {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM own a JOIN own b ON a.room_type = b.room_type AND a.id <> b.id AND b.price > 0),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, other) <= 20)
SELECT id, any_value(price) AS price, CAST(count(*) AS INTEGER) AS comparables, max(distance_km) AS reach_km,
       median(other_price) AS typical_price, any_value(price) / median(other_price) AS price_ratio
FROM near GROUP BY id
"""
