"""Structured Streaming jobs over the availability feed.

The feed is read once, de-duplicated and typed into an events table
(``ingest_availability_events``); that table, a file-sink folder, is itself
read as a stream by the stateful jobs, so each query holds one stateful
operator and every stage restarts from its own checkpoint without losing or
repeating rows.

Redelivered copies are dropped by event_id, whenever they arrive. No job drops
late events: the ingest remembers every event_id and the stateful aggregations
keep their keys for the life of the table. For a feed whose ids outgrow the
executors' memory, set the session's state store to RocksDB, which keeps them on
disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions.dates import iso_day, utc_hour
from lodgelens.functions.text import price_value
from lodgelens.session import work_dir
from lodgelens.streaming.sources import table_stream
from lodgelens.streaming.upsert import batch_writer, read_upserted

EVENT_COLUMNS = [
    "event_id", "listing_id", "date", "available", "price_value", "minimum_nights", "source", "event_time",
    "received_at",
]

EVENTS_TABLE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("price_value", T.DoubleType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("available_text", T.StringType()),
    ]
)


def typed_events(raw: DataFrame) -> DataFrame:
    """Typed event fields; the raw date and flag text are kept for keying."""
    return raw.select(
        "event_id",
        "listing_id",
        iso_day("date").alias("date"),
        F.when(F.col("available") == "t", True).when(F.col("available") == "f", False).alias("available"),
        price_value("price").alias("price_value"),
        "minimum_nights",
        "source",
        "event_time",
        "received_at",
        F.col("date").alias("date_text"),
        F.col("available").alias("available_text"),
    )


def run_to_end(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(
    spark: SparkSession, data_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    stream = table_stream(spark, data_dir, "availability_events", max_files_per_trigger)
    unique = stream.dropDuplicates(["event_id"])
    return (
        typed_events(unique)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )


def ingest_availability_events(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Appends every event of the feed once to the events table.

    Runs the stream until the feed is drained; a rerun with the same table
    resumes where the last run stopped. The checkpoint lies beside the table
    unless another place is given.
    """
    table = (table or f"{work_dir(spark, 'events')}/table").rstrip("/")
    run_to_end(start_ingest(spark, data_dir, table, checkpoint or f"{table}_checkpoint"))
    return spark.read.schema(EVENTS_TABLE).parquet(table).select(*EVENT_COLUMNS)


def events_table_stream(spark: SparkSession, table: str) -> DataFrame:
    return spark.readStream.schema(EVENTS_TABLE).parquet(table)


def _ensure_events(spark: SparkSession, data_dir: str, events_table: str | None) -> str:
    if events_table is not None:
        return events_table
    root = work_dir(spark, "events")
    run_to_end(start_ingest(spark, data_dir, f"{root}/table", f"{root}/checkpoint"))
    return f"{root}/table"


def _winner():
    return F.struct("event_time", "event_id")


def start_latest_state(spark: SparkSession, events_table: str, table: str, checkpoint: str):
    """Stateful aggregation per (listing_id, date text), update mode, upserted."""
    ev = events_table_stream(spark, events_table)
    state = ev.groupBy(F.col("listing_id"), F.col("date_text").alias("date")).agg(
        F.max_by(F.struct("available_text", "price_value", "minimum_nights", "event_time", "event_id"), _winner()).alias("w"),
        F.count(F.lit(1)).alias("events"),
    ).select(
        "listing_id",
        "date",
        F.coalesce(F.col("w.available_text") == "t", F.lit(False)).alias("available"),
        F.col("w.price_value").alias("price_value"),
        F.col("w.minimum_nights").alias("minimum_nights"),
        F.col("w.event_time").alias("event_time"),
        F.col("w.event_id").alias("event_id"),
        "events",
    )
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(batch_writer(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


LATEST_STATE_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("price_value", T.DoubleType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)


def calendar_latest_state_stream(
    spark: SparkSession, data_dir: str, events_table: str | None = None, root: str | None = None
) -> DataFrame:
    """Latest known availability and price of every listing-day from the feed."""
    events_table = _ensure_events(spark, data_dir, events_table)
    root = root or work_dir(spark, "latest_state")
    run_to_end(start_latest_state(spark, events_table, f"{root}/table", f"{root}/checkpoint"))
    empty = spark.createDataFrame([], LATEST_STATE_SCHEMA)
    return read_upserted(spark, f"{root}/table", ["listing_id", "date"], empty)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("available_events", T.LongType()),
    ]
)


def events_per_hour_stream(
    spark: SparkSession, data_dir: str, events_table: str | None = None, root: str | None = None
) -> DataFrame:
    """Events, free-making events and distinct listings per event hour and source.

    The stream keeps counts per (hour, source, listing_id) in its state, which
    makes the distinct-listing count exact; a late event updates its old hour.
    """
    events_table = _ensure_events(spark, data_dir, events_table)
    root = root or work_dir(spark, "events_per_hour")
    ev = events_table_stream(spark, events_table)
    per_listing = ev.groupBy(
        utc_hour("event_time").alias("hour"), "source", "listing_id"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("available_text") == "t", F.lit(1))).alias("available_events"),
    )
    q = (
        per_listing.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{root}/table"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    rows = read_upserted(spark, f"{root}/table", ["hour", "source", "listing_id"], spark.createDataFrame([], HOURLY_SCHEMA))
    return rows.groupBy("hour", "source").agg(
        F.sum("events").alias("events"),
        F.sum("available_events").alias("available_events"),
        F.count(F.lit(1)).alias("listings"),
    )


_UNIQUE_EVENTS_SQL = "ev AS (SELECT DISTINCT ON (event_id) * FROM availability_events)"

INGEST_AVAILABILITY_EVENTS_SQL = "WITH " + _UNIQUE_EVENTS_SQL + """
SELECT event_id, listing_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
       CASE WHEN regexp_full_match(regexp_replace(price, '[$,]', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) END AS price_value,
       minimum_nights, source, event_time, received_at
FROM ev
"""

CALENDAR_LATEST_STATE_STREAM_SQL = "WITH " + _UNIQUE_EVENTS_SQL + """,
w AS (SELECT listing_id, date,
             arg_max({'a': available, 'p': price, 'm': minimum_nights, 't': event_time, 'e': event_id},
                     (event_time, event_id)) AS s, count(*) AS events
      FROM ev GROUP BY listing_id, date)
SELECT listing_id, date, coalesce(s.a = 't', false) AS available,
       CASE WHEN regexp_full_match(regexp_replace(s.p, '[$,]', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(regexp_replace(s.p, '[$,]', '', 'g') AS DOUBLE) END AS price_value,
       s.m AS minimum_nights, s.t AS event_time, s.e AS event_id, events
FROM w
"""

EVENTS_PER_HOUR_STREAM_SQL = "WITH " + _UNIQUE_EVENTS_SQL + """
SELECT date_trunc('hour', event_time) AS hour, source, count(*) AS events,
       count(*) FILTER (WHERE available = 't') AS available_events, count(DISTINCT listing_id) AS listings
FROM ev GROUP BY ALL
"""
