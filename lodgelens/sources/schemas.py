"""Declared schemas of the tables the jobs read.

Every reader passes one of these to Spark, so a table never has its schema
inferred and a column of the wrong type fails the read instead of drifting.
"""

from pyspark.sql import types as T

LISTINGS = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("listing_url", T.StringType()),
        T.StructField("scrape_id", T.LongType()),
        T.StructField("last_scraped", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("picture_url", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("amenities", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("instant_bookable", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

CALENDAR = T.StructType(
    [
        T.StructField("listing_id", T.StringType(), False),
        T.StructField("date", T.StringType(), False),
        T.StructField("available", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("maximum_nights", T.IntegerType()),
    ]
)

AVAILABILITY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("listing_id", T.StringType(), False),
        T.StructField("date", T.StringType(), False),
        T.StructField("available", T.StringType(), False),
        T.StructField("price", T.StringType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("source", T.StringType(), False),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

AREA_PROPERTIES = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("neighbourhood_group", T.StringType()),
    ]
)

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

AREA_GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", MULTIPOLYGON),
    ]
)

NEIGHBOURHOODS = T.StructType(
    [
        T.StructField("feature_pos", T.LongType(), False),
        T.StructField("type", T.StringType()),
        T.StructField("properties", AREA_PROPERTIES),
        T.StructField("geometry", AREA_GEOMETRY),
    ]
)

# One GeoJSON feature as it appears inside a FeatureCollection file.
GEOJSON_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", AREA_PROPERTIES),
        T.StructField("geometry", AREA_GEOMETRY),
    ]
)

GEOJSON_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(GEOJSON_FEATURE)),
    ]
)

EDGE = T.StructType(
    [
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
    ]
)

# The lines of a text file.
LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

SCHEMAS = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "availability_events": AVAILABILITY_EVENTS,
    "neighbourhoods": NEIGHBOURHOODS,
    "listing_lines": LINES,
    "calendar_lines": LINES,
    "area_lines": LINES,
}
