"""Streaming jobs: results equal the batch restatement, and a stop and
restart between landed files neither loses nor repeats anything."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from lodgelens.plans.neighbourhoods import ASSIGN_NEIGHBORHOODS_SQL
from lodgelens.streaming import feed, labelled
from oracle import assert_same, data_dir


def _land(src_folder, dst_folder, table, pieces):
    """Copies of one table's rows cut into ``pieces`` files, in row order."""
    t = pq.read_table(f"{src_folder}/{table}.parquet")
    n = t.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    files = []
    for i in range(pieces):
        path = f"{dst_folder}/staged/{table}-{i:03d}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        files.append(path)
    os.makedirs(f"{dst_folder}/{table}.parquet", exist_ok=True)
    return files


def _release(files, dst_folder, table):
    for f in files:
        shutil.copy(f, f"{dst_folder}/{table}.parquet/{os.path.basename(f)}")


def test_feed_restart_loses_and_repeats_nothing(spark, data_root, scratch):
    src = data_dir("sf0.01")
    files = _land(src, scratch, "availability_events", 4)
    events_table, cp = f"{scratch}/events", f"{scratch}/events-cp"
    state_root = f"{scratch}/state"
    for upto in (1, 3, 4):
        _release(files[:upto], scratch, "availability_events")
        feed.run_to_end(feed.start_ingest(spark, scratch, events_table, cp, max_files_per_trigger=1))
        feed.run_to_end(feed.start_latest_state(spark, events_table, f"{state_root}/table", f"{state_root}/checkpoint"))
    got = spark.read.schema(feed.EVENTS_TABLE).parquet(events_table).select(*feed.EVENT_COLUMNS)
    assert_same(got, feed.INGEST_AVAILABILITY_EVENTS_SQL, src)
    state = feed.calendar_latest_state_stream(spark, src, events_table, state_root)
    assert_same(state, feed.CALENDAR_LATEST_STATE_STREAM_SQL, src)


def test_labelled_listings_stream_restart(spark, data_root, scratch):
    src = data_dir("odd")
    files = _land(src, scratch, "listings", 3)
    shutil.copy(f"{src}/neighbourhoods.parquet", f"{scratch}/neighbourhoods.parquet")
    table, cp = f"{scratch}/labelled", f"{scratch}/labelled-cp"
    for upto in (1, 3):
        _release(files[:upto], scratch, "listings")
        out = labelled.labeled_listings_stream(spark, scratch, table, cp)
    assert_same(out, ASSIGN_NEIGHBORHOODS_SQL, src)


@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("ingest_availability_events", feed.ingest_availability_events, feed.INGEST_AVAILABILITY_EVENTS_SQL),
        ("calendar_latest_state_stream", feed.calendar_latest_state_stream, feed.CALENDAR_LATEST_STATE_STREAM_SQL),
        ("events_per_hour_stream", feed.events_per_hour_stream, feed.EVENTS_PER_HOUR_STREAM_SQL),
        ("area_availability_stream", labelled.area_availability_stream, labelled.AREA_AVAILABILITY_STREAM_SQL),
        ("live_alternatives_stream", labelled.live_alternatives_stream, labelled.LIVE_ALTERNATIVES_STREAM_SQL),
    ],
)
def test_stream_matches_duckdb(spark, data_root, name, job, sql):
    folder = data_dir("odd")
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("newest_first", [False, True])
def test_ingest_keeps_late_events_of_later_runs(spark, data_root, scratch, newest_first):
    """Files that land one by one, in either order, give every event once with only the table named."""
    rows = pq.read_table(f"{data_root}/sf0.001/availability_events.parquet").sort_by("received_at")
    landing, table, size = f"{scratch}/in/availability_events.parquet", f"{scratch}/events", len(rows) // 3 + 1
    os.makedirs(landing)
    for i in (2, 1, 0) if newest_first else (0, 1, 2):
        pq.write_table(rows.slice(i * size, size), f"{landing}/{i}.parquet")
        events = feed.ingest_availability_events(spark, f"{scratch}/in", table)
    assert events.count() == events.select("event_id").distinct().count() == len(rows.column("event_id").unique())


@pytest.mark.parametrize(
    "job,sql",
    [
        (feed.events_per_hour_stream, feed.EVENTS_PER_HOUR_STREAM_SQL),
        (labelled.area_availability_stream, labelled.AREA_AVAILABILITY_STREAM_SQL),
        (labelled.live_alternatives_stream, labelled.LIVE_ALTERNATIVES_STREAM_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_stateful_streams_go_on_after_a_stop(spark, data_root, scratch, job, sql):
    src = data_dir("sf0.001")
    files = _land(src, scratch, "availability_events", 3)
    for name in ("listings", "calendar", "neighbourhoods"):
        shutil.copy(f"{src}/{name}.parquet", f"{scratch}/{name}.parquet")
    for upto in (1, 3):
        _release(files[:upto], scratch, "availability_events")
        feed.ingest_availability_events(spark, scratch, f"{scratch}/events")
        result = job(spark, scratch, events_table=f"{scratch}/events", root=f"{scratch}/state")
    assert_same(result, sql, src)
