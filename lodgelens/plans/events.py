"""Availability-feed jobs over the event table read in batch: per-listing
activity, flips, lateness and delay percentiles, and the calendar with the
feed merged in."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions.dates import utc_day
from lodgelens.functions.text import price_value
from lodgelens.operators.sequences import successive_changes
from lodgelens.session import work_dir
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_availability_events, read_calendar, read_listings
from lodgelens.plans.sql_text import price_sql


def distinct_events(events: DataFrame) -> DataFrame:
    """A redelivered event is an exact copy: one row per event_id."""
    return events.dropDuplicates(["event_id"])


def delay_micros():
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def listing_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, days changed, first and last event, share and listing existence per listing."""
    ev = distinct_events(read_availability_events(spark, data_dir))
    total = ev.agg(F.count(F.lit(1))).scalar()
    counts = ev.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("date").alias("days_changed"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    ids = read_listings(spark, data_dir).select(F.col("id").alias("listing_id")).distinct()
    return counts.join(ids.withColumn("has_listing", F.lit(True)), "listing_id", "left").select(
        "listing_id",
        "events",
        "days_changed",
        "first_event",
        "last_event",
        (F.col("events").cast("double") / total.cast("double")).alias("share"),
        F.coalesce("has_listing", F.lit(False)).alias("has_listing"),
    )


def availability_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and day: events, flips between free and taken, final state.

    Events are taken in (event_time, event_id) order. A listing-day that
    changes all the time is split across tasks rather than sorted in one.
    """
    ev = distinct_events(read_availability_events(spark, data_dir))
    runs = successive_changes(ev, ["listing_id", "date"], ["event_time", "event_id"], "available")
    return runs.select(
        "listing_id",
        "date",
        F.col("rows").alias("events"),
        F.col("changes").alias("flips"),
        (F.col("last_value") == "t").alias("final_available"),
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day and source: events, over an hour late, early, largest delay."""
    ev = distinct_events(read_availability_events(spark, data_dir))
    d = delay_micros()
    return ev.groupBy(utc_day("received_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(d > 3_600_000_000, F.lit(1))).alias("late_events"),
        F.count(F.when(d < 0, F.lit(1))).alias("early_events"),
        F.floor(F.max(d) / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def approx_event_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Delivery delay percentiles per source, rank error at most 1/accuracy."""
    ev = distinct_events(read_availability_events(spark, data_dir))
    delay = (delay_micros() / 1_000_000.0).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return ev.select("source", delay).groupBy("source").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("delay").alias("max_delay")
    ).select("source", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"), "max_delay")


def approx_distinct_listings_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Events and an HyperLogLog++ estimate of distinct listings per event day."""
    ev = distinct_events(read_availability_events(spark, data_dir))
    return ev.groupBy(utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("listing_id", rsd).alias("listings_estimate"),
    )


CALENDAR_VERSION = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("price_value", T.DoubleType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("maximum_nights", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
    ]
)


def calendar_rows(calendar: DataFrame) -> DataFrame:
    """Raw calendar rows in the columns of the merged table."""
    return calendar.select(
        "listing_id", "date",
        F.when(F.col("available") == "t", True).when(F.col("available") == "f", False).alias("available"),
        price_value("price").alias("price_value"), "minimum_nights", "maximum_nights", F.lit("calendar").alias("source"),
        F.lit(None).cast("timestamp").alias("event_time"), F.lit(None).cast("bigint").alias("event_id"),
    )


def event_rows(events: DataFrame) -> DataFrame:
    """Raw feed events in the columns of the merged table."""
    return events.select(
        "listing_id", "date", F.coalesce(F.col("available") == "t", F.lit(False)).alias("available"),
        price_value("price").alias("price_value"), "minimum_nights", F.lit(None).cast("int").alias("maximum_nights"),
        F.lit("event").alias("source"), "event_time", "event_id",
    )


def merge_calendar(*tables: DataFrame) -> DataFrame:
    """One row per listing-day: its newest event, or its calendar row where it has none.

    The winner keeps its event time and id, so tables can be merged in any
    order, in pieces or again: an older event never replaces a newer one.
    ``maximum_nights`` always comes from the calendar.
    """
    rows = reduce(DataFrame.unionByName, tables)
    state = ["available", "price_value", "minimum_nights", "source", "event_time", "event_id"]
    newest = F.max_by(F.struct(*state), F.struct(F.col("source") == "event", "event_time", "event_id"))
    merged = rows.groupBy("listing_id", "date").agg(newest.alias("_w"), F.max("maximum_nights").alias("maximum_nights"))
    return merged.select("listing_id", "date", "_w.*", "maximum_nights").select(CALENDAR_VERSION.names)


def calendar_with_events(
    spark: SparkSession, data_dir: str, output: str | None = None, previous: str | None = None
) -> DataFrame:
    """Each listing-day of the calendar or the feed with its newest known state.

    Merges the calendar and events of ``data_dir`` into the table's last version
    in the folder ``previous`` (none for a new table) and writes a new version to
    ``output``, or else to a fresh work folder.
    """
    tables = [calendar_rows(read_calendar(spark, data_dir)), event_rows(read_availability_events(spark, data_dir))]
    if previous:
        tables.append(spark.read.schema(CALENDAR_VERSION).parquet(previous))
    merged = stored(merge_calendar(*tables), output or work_dir(spark, "calendar_with_events"))
    return merged.drop("event_time", "event_id")


_DISTINCT_EVENTS_SQL = "ev AS (SELECT DISTINCT ON (event_id) * FROM availability_events)"

LISTING_EVENT_COUNTS_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """
SELECT listing_id, count(*) AS events, count(DISTINCT date) AS days_changed, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) / (SELECT count(*) FROM ev) AS share,
       listing_id IN (SELECT id FROM listings) AS has_listing
FROM ev GROUP BY listing_id
"""

AVAILABILITY_FLIPS_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """,
m AS (SELECT *, lag(available) OVER (PARTITION BY listing_id, date ORDER BY event_time, event_id) AS prev FROM ev)
SELECT listing_id, date, count(*) AS events, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> available) AS flips,
       arg_max(available, (event_time, event_id)) = 't' AS final_available
FROM m GROUP BY listing_id, date
"""

LATE_EVENT_REPORT_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """,
d AS (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS delay FROM ev)
SELECT CAST(received_at AS DATE) AS day, source, count(*) AS events,
       count(*) FILTER (WHERE delay > 3600000000) AS late_events,
       count(*) FILTER (WHERE delay < 0) AS early_events,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL
"""

CALENDAR_WITH_EVENTS_SQL = "WITH " + _DISTINCT_EVENTS_SQL + f""",
w0 AS (SELECT listing_id, date,
              arg_max({{'available': available, 'price': price, 'mn': minimum_nights}}, (event_time, event_id)) AS s
       FROM ev GROUP BY listing_id, date),
w AS (SELECT listing_id, date, s.available AS available, s.price AS price, s.mn AS mn FROM w0),
c AS (SELECT DISTINCT ON (listing_id, date) * FROM calendar)
SELECT coalesce(w.listing_id, c.listing_id) AS listing_id, coalesce(w.date, c.date) AS date,
       CASE WHEN w.listing_id IS NOT NULL THEN coalesce(w.available = 't', false)
            ELSE CASE c.available WHEN 't' THEN true WHEN 'f' THEN false END END AS available,
       CASE WHEN w.listing_id IS NOT NULL THEN {price_sql('w.price')} ELSE {price_sql('c.price')} END AS price_value,
       CASE WHEN w.listing_id IS NOT NULL THEN w.mn ELSE c.minimum_nights END AS minimum_nights,
       c.maximum_nights,
       CASE WHEN w.listing_id IS NOT NULL THEN 'event' ELSE 'calendar' END AS source
FROM w FULL OUTER JOIN c ON w.listing_id = c.listing_id AND w.date = c.date
"""
