"""Calendar jobs: typed ingest, availability on a date, per-listing rates,
free stretches, and per-area and per-room-type daily views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.dates import iso_day
from lodgelens.functions.text import price_value
from lodgelens.operators.current import current_listings
from lodgelens.plans import defaults
from lodgelens.plans.neighbourhoods import POINT_LABELS_SQL, label_listings, neighbourhood_index
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL, price_sql
from lodgelens.session import work_dir
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_calendar, read_listings


def distinct_calendar(calendar: DataFrame) -> DataFrame:
    """Exact repeats once; rows equal in (listing_id, date) are copies."""
    return calendar.dropDuplicates(["listing_id", "date"])


def ingest_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Typed calendar rows, written as a table partitioned by day.

    Rows with a bad day or flag go to ``quarantine`` with their reasons. Both
    tables are written to a fresh work folder where no path is given. Adaptive
    execution gathers small days and splits large ones over several tasks.
    """
    cal = distinct_calendar(read_calendar(spark, data_dir)).withColumn("_day", iso_day())
    ok_day = F.col("_day").isNotNull()
    ok_flag = F.coalesce(F.col("available").isin("t", "f"), F.lit(False))
    good = cal.where(ok_day & ok_flag).select(
        "listing_id",
        F.col("_day").alias("date"),
        (F.col("available") == "t").alias("available"),
        price_value("price").alias("price_value"),
        "minimum_nights",
        "maximum_nights",
    )
    reasons = F.array_compact(F.array(
        F.when(~ok_day, F.lit("bad_date")), F.when(~ok_flag, F.lit("bad_available"))
    ))
    bad = cal.where(~(ok_day & ok_flag)).select(
        "listing_id", "date", "available", "price", "minimum_nights", "maximum_nights", reasons.alias("reasons")
    )
    folder = work_dir(spark, "calendar")
    bad.write.parquet(quarantine or f"{folder}/quarantine")
    return stored(good.hint("rebalance", "date"), output or f"{folder}/table", "date")


def available_listings_on_date(spark: SparkSession, data_dir: str, date: str = defaults.DATE) -> DataFrame:
    """Listing ids free on ``date``, how many rows say so, and whether a listing exists."""
    cal = read_calendar(spark, data_dir)
    free = cal.where((F.col("date") == F.lit(date)) & (F.col("available") == "t"))
    counts = free.groupBy("listing_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = read_listings(spark, data_dir).select(F.col("id").alias("listing_id")).distinct()
    known = ids.withColumn("has_listing", F.lit(True))
    return counts.join(known, "listing_id", "left").select(
        "listing_id", "rows", F.coalesce("has_listing", F.lit(False)).alias("has_listing")
    )


def listing_availability_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: days, free days, unknown days, share free, first and last date.

    The calendar is hash-partitioned on listing_id once; the de-duplication
    on (listing_id, date) and the per-listing aggregate both reuse it.
    """
    cal = distinct_calendar(read_calendar(spark, data_dir).repartition("listing_id"))
    flag = F.col("available")
    return cal.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(flag == "t", F.lit(1))).alias("available_days"),
        F.count(F.when(~F.coalesce(flag.isin("t", "f"), F.lit(False)), F.lit(1))).alias("unknown_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "listing_id", "days", "available_days", "unknown_days",
        (F.col("available_days").cast("double") / F.col("days").cast("double")).alias("rate"),
        "first_date", "last_date",
    )


def free_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive free days per listing.

    Gaps-and-islands: a day's offset from its row number within the listing
    is constant along a run, so runs are groups of (listing_id, offset).
    """
    cal = read_calendar(spark, data_dir).where(F.col("available") == "t").withColumn("day", iso_day())
    days = cal.where(F.col("day").isNotNull()).select("listing_id", "day").distinct()
    w = Window.partitionBy("listing_id").orderBy("day")
    runs = days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    return runs.groupBy("listing_id", "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("nights")
    ).drop("_run")


def listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id with the labels of its current row."""
    cur = current_listings(read_listings(spark, data_dir), "id", "longitude", "latitude")
    return label_listings(cur, neighbourhood_index(spark, data_dir)).select(
        F.col("id").alias("listing_id"), "neighbourhood", "neighbourhood_group"
    )


def area_availability_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and day: listings with a calendar row, and those free."""
    per_day = read_calendar(spark, data_dir).groupBy("listing_id", "date").agg(
        F.max(F.coalesce(F.col("available") == "t", F.lit(False))).alias("free")
    )
    labelled = per_day.join(listing_labels(spark, data_dir), "listing_id", "left").select(
        F.coalesce("neighbourhood", F.lit("")).alias("neighbourhood"),
        F.coalesce("neighbourhood_group", F.lit("")).alias("neighbourhood_group"),
        "date",
        "free",
    )
    return labelled.groupBy("neighbourhood", "neighbourhood_group", "date").agg(
        F.count(F.lit(1)).alias("listings"), F.count(F.when(F.col("free"), F.lit(1))).alias("available_listings")
    ).withColumn("share", F.col("available_listings").cast("double") / F.col("listings").cast("double"))


def calendar_price_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free nights, priced nights and mean asking price per day and room type."""
    free = distinct_calendar(read_calendar(spark, data_dir)).where(F.col("available") == "t")
    rooms = current_listings(read_listings(spark, data_dir), "id", "room_type").withColumnRenamed("id", "listing_id")
    p = price_value("price")
    return free.join(rooms, "listing_id").groupBy("date", "room_type").agg(
        F.count(F.lit(1)).alias("available_nights"),
        F.count(p).alias("priced_nights"),
        F.avg(p).alias("mean_price"),
    )


INGEST_CALENDAR_SQL = f"""
SELECT DISTINCT ON (listing_id, date) listing_id, CAST(date AS DATE) AS date, available = 't' AS available,
       {price_sql('price')} AS price_value, minimum_nights, maximum_nights
FROM calendar
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND available IN ('t', 'f')
"""

AVAILABLE_LISTINGS_ON_DATE_SQL = """
SELECT listing_id, count(*) AS rows, listing_id IN (SELECT id FROM listings) AS has_listing
FROM calendar WHERE date = '2017-04-15' AND available = 't' GROUP BY listing_id
"""

LISTING_AVAILABILITY_RATE_SQL = """
WITH d AS (SELECT DISTINCT ON (listing_id, date) * FROM calendar)
SELECT listing_id, count(*) AS days, count(*) FILTER (WHERE available = 't') AS available_days,
       count(*) FILTER (WHERE available IS NULL OR available NOT IN ('t', 'f')) AS unknown_days,
       count(*) FILTER (WHERE available = 't') / count(*) AS rate, min(date) AS first_date, max(date) AS last_date
FROM d GROUP BY listing_id
"""

FREE_STRETCHES_SQL = """
WITH d AS (SELECT DISTINCT listing_id, CAST(date AS DATE) AS day FROM calendar
           WHERE available = 't' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
r AS (SELECT listing_id, day, day - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT listing_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS nights
FROM r GROUP BY listing_id, grp
"""

CALENDAR_PRICE_BY_DATE_SQL = "WITH " + CURRENT_LISTINGS_SQL + f""",
d AS (SELECT DISTINCT ON (listing_id, date) * FROM calendar)
SELECT d.date, c.room_type, count(*) AS available_nights, count({price_sql('d.price')}) AS priced_nights,
       avg({price_sql('d.price')}) AS mean_price
FROM d JOIN current c ON c.id = d.listing_id WHERE d.available = 't' GROUP BY ALL
"""


AREA_AVAILABILITY_BY_DATE_SQL = "WITH " + POINT_LABELS_SQL + ",\n" + CURRENT_LISTINGS_SQL + """,
ids AS (SELECT c.id AS listing_id, coalesce(b.neighbourhood, '') AS neighbourhood,
               coalesce(b.neighbourhood_group, '') AS neighbourhood_group
        FROM current c LEFT JOIN labels b ON c.longitude = b.longitude AND c.latitude = b.latitude),
d AS (SELECT listing_id, date, bool_or(coalesce(available = 't', false)) AS free FROM calendar GROUP BY ALL)
SELECT coalesce(i.neighbourhood, '') AS neighbourhood, coalesce(i.neighbourhood_group, '') AS neighbourhood_group,
       d.date, count(*) AS listings, count(*) FILTER (WHERE d.free) AS available_listings,
       count(*) FILTER (WHERE d.free) / count(*) AS share
FROM d LEFT JOIN ids i USING (listing_id) GROUP BY ALL
"""
