"""Streaming jobs that join the feed or new listing rows with static tables:
live neighbourhood labelling, per-area availability and live alternatives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.operators import alternatives as alt
from lodgelens.operators.topk import top_k
from lodgelens.plans import defaults
from lodgelens.plans.calendar import listing_labels
from lodgelens.plans.keywords import ENRICHED
from lodgelens.plans.neighbourhoods import label_listings, neighbourhood_index
from lodgelens.session import work_dir
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_calendar, read_listings
from lodgelens.streaming.feed import _ensure_events, events_table_stream, run_to_end
from lodgelens.streaming.sources import table_stream
from lodgelens.streaming.upsert import batch_writer, read_upserted


def labeled_listings_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Labels listing rows as they land and appends each labelled row once.

    A stream-static join against the broadcast area index; the file sink and
    its checkpoint, beside the table unless another place is given, make a
    restart neither lose nor repeat rows.
    """
    table = (table or f"{work_dir(spark, 'labelled_stream')}/table").rstrip("/")
    rows = table_stream(spark, data_dir, "listings")
    labelled = label_listings(rows, neighbourhood_index(spark, data_dir))
    q = (
        labelled.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint or f"{table}_checkpoint")
        .trigger(availableNow=True)
        .start(table)
    )
    run_to_end(q)
    return spark.read.schema(ENRICHED).parquet(table)


FREE_STATE = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("free", T.BooleanType()),
    ]
)


def area_availability_stream(
    spark: SparkSession, data_dir: str, events_table: str | None = None, root: str | None = None
) -> DataFrame:
    """Listings with events and listings currently free, per label and day.

    The stream keeps the winning event per listing-day in its state. Labels are
    joined when the state is read, so a listing whose label changes between two
    runs counts under its new area only.
    """
    events_table = _ensure_events(spark, data_dir, events_table)
    root = root or work_dir(spark, "area_availability")
    ev = events_table_stream(spark, events_table)
    state = ev.groupBy("listing_id", F.col("date_text").alias("date")).agg(
        (F.max_by("available_text", F.struct("event_time", "event_id")) == "t").alias("free")
    )
    q = (
        state.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{root}/table"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    rows = read_upserted(spark, f"{root}/table", ["listing_id", "date"], spark.createDataFrame([], FREE_STATE))
    return rows.join(listing_labels(spark, data_dir), "listing_id", "left").groupBy(
        F.coalesce("neighbourhood", F.lit("")).alias("neighbourhood"),
        F.coalesce("neighbourhood_group", F.lit("")).alias("neighbourhood_group"),
        "date",
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("free"), F.lit(1))).alias("available_listings"),
    )


DAY_STATE = T.StructType(
    [T.StructField("listing_id", T.StringType()), T.StructField("available", T.StringType())]
)


def live_ranking(candidates: DataFrame, calendar_free: DataFrame, state: DataFrame, n: int) -> DataFrame:
    """Ranking from the static candidates and the feed's state for one date.

    A listing is free when its winning event says 't'; without an event for
    the date, when it is in ``calendar_free``. Each qualifying listings row
    counts once.
    """
    ev = state.select("listing_id", (F.col("available") == "t").alias("ev_free"))
    free = calendar_free.withColumn("cal_free", F.lit(True)).join(ev, "listing_id", "full_outer").where(
        F.coalesce(F.col("ev_free"), F.col("cal_free"), F.lit(False))
    ).select("listing_id")
    free_candidates = candidates.join(free, candidates["id"] == free["listing_id"], "left_semi")
    return top_k(free_candidates, alt.ranking(), n).select("rank", "id", "name", "common_count", "distance_km", "price")


def live_alternatives_stream(
    spark: SparkSession,
    data_dir: str,
    listing_id: str = defaults.LISTING_ID,
    date: str = defaults.DATE,
    markup_pct: float = defaults.MARKUP_PCT,
    radius_km: float = defaults.RADIUS_KM,
    n: int = defaults.TOP_N,
    events_table: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """One anchor's best n alternatives on ``date``, re-ranked after every micro-batch.

    The stream keeps each listing's winning event for the date in its state;
    after each batch the ranking is recomputed from that state and added as
    ``ranking/batch_id=<n>``. What doesn't change, the anchor's candidates and
    who is free by the calendar, is stored once when the stream starts.
    """
    events_table = _ensure_events(spark, data_dir, events_table)
    root = root or work_dir(spark, "live_alternatives")
    listings, static = read_listings(spark, data_dir), work_dir(spark, "live_static")
    anchor = alt.anchor_row(listings, listing_id)
    candidates = stored(alt.qualifying(listings, anchor, markup_pct, radius_km), f"{static}/candidates")
    on_date = read_calendar(spark, data_dir).where((F.col("date") == F.lit(date)) & (F.col("available") == "t"))
    calendar_free = stored(on_date.select("listing_id").distinct(), f"{static}/free")
    table = f"{root}/table"
    empty = spark.createDataFrame([], DAY_STATE)
    store = batch_writer(table)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        state = read_upserted(batch.sparkSession, table, ["listing_id"], empty)
        live_ranking(candidates, calendar_free, state, n).write.mode("append").parquet(f"{root}/ranking/batch_id={batch_id}")

    ev = events_table_stream(spark, events_table).where(F.col("date_text") == F.lit(date))
    state = ev.groupBy("listing_id").agg(
        F.max_by("available_text", F.struct("event_time", "event_id")).alias("available")
    )
    q = (
        state.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    state_now = read_upserted(spark, table, ["listing_id"], empty)
    return live_ranking(candidates, calendar_free, state_now, n)


from lodgelens.plans.alternatives import _ANCHOR_SQL
from lodgelens.plans.neighbourhoods import POINT_LABELS_SQL
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL

_WINNERS_SQL = """
ev AS (SELECT DISTINCT ON (event_id) * FROM availability_events),
win AS (SELECT listing_id, date, arg_max(available, (event_time, event_id)) AS available
        FROM ev GROUP BY listing_id, date)"""

LIVE_ALTERNATIVES_STREAM_SQL = "WITH " + _ANCHOR_SQL + "," + _WINNERS_SQL + """,
free AS (
  SELECT listing_id FROM win WHERE date = '2017-04-15' AND available = 't'
  UNION
  SELECT listing_id FROM calendar c WHERE date = '2017-04-15' AND available = 't'
    AND NOT EXISTS (SELECT 1 FROM win w WHERE w.listing_id = c.listing_id AND w.date = '2017-04-15'))
SELECT CAST(row_number() OVER (ORDER BY common_count DESC, id DESC, name DESC NULLS LAST, distance_km DESC, price DESC) AS INTEGER) AS rank,
       id, name, common_count, distance_km, price
FROM qual WHERE id IN (SELECT listing_id FROM free) ORDER BY rank LIMIT 10
"""

AREA_AVAILABILITY_STREAM_SQL = "WITH " + POINT_LABELS_SQL + ",\n" + CURRENT_LISTINGS_SQL + "," + _WINNERS_SQL + """,
ids AS (SELECT c.id AS listing_id, coalesce(b.neighbourhood, '') AS neighbourhood,
               coalesce(b.neighbourhood_group, '') AS neighbourhood_group
        FROM current c LEFT JOIN labels b ON c.longitude = b.longitude AND c.latitude = b.latitude)
SELECT coalesce(i.neighbourhood, '') AS neighbourhood, coalesce(i.neighbourhood_group, '') AS neighbourhood_group,
       w.date, count(*) AS listings, count(*) FILTER (WHERE w.available = 't') AS available_listings
FROM win w LEFT JOIN ids i USING (listing_id) GROUP BY ALL
"""
