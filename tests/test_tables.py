"""Listing, calendar and feed batch jobs against DuckDB, plus their laws."""

import pytest
from pyspark.sql import functions as F

from lodgelens.plans import calendar, events, listings
from oracle import assert_same, data_dir, duckdb_rows

ORACLES = [
    ("ingest_listings", listings.ingest_listings, listings.INGEST_LISTINGS_SQL),
    ("listing_quarantine_report", listings.listing_quarantine_report, listings.LISTING_QUARANTINE_REPORT_SQL),
    ("current_listings", listings.current_listings, listings.CURRENT_LISTINGS_SQL_TEXT),
    ("duplicate_listing_rows", listings.duplicate_listing_rows, listings.DUPLICATE_LISTING_ROWS_SQL),
    ("listing_price_history", listings.listing_price_history, listings.LISTING_PRICE_HISTORY_SQL),
    ("scrape_summary", listings.scrape_summary, listings.SCRAPE_SUMMARY_SQL),
    ("host_listing_counts", listings.host_listing_counts, listings.HOST_LISTING_COUNTS_SQL),
    ("amenity_counts", listings.amenity_counts, listings.AMENITY_COUNTS_SQL),
    ("listing_heatmap_cells", listings.listing_heatmap_cells, listings.LISTING_HEATMAP_CELLS_SQL),
    ("area_price_stats", listings.area_price_stats, listings.AREA_PRICE_STATS_SQL),
    ("ingest_calendar", calendar.ingest_calendar, calendar.INGEST_CALENDAR_SQL),
    ("available_listings_on_date", calendar.available_listings_on_date, calendar.AVAILABLE_LISTINGS_ON_DATE_SQL),
    ("listing_availability_rate", calendar.listing_availability_rate, calendar.LISTING_AVAILABILITY_RATE_SQL),
    ("free_stretches", calendar.free_stretches, calendar.FREE_STRETCHES_SQL),
    ("area_availability_by_date", calendar.area_availability_by_date, calendar.AREA_AVAILABILITY_BY_DATE_SQL),
    ("calendar_price_by_date", calendar.calendar_price_by_date, calendar.CALENDAR_PRICE_BY_DATE_SQL),
    ("listing_event_counts", events.listing_event_counts, events.LISTING_EVENT_COUNTS_SQL),
    ("availability_flips", events.availability_flips, events.AVAILABILITY_FLIPS_SQL),
    ("late_event_report", events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    ("calendar_with_events", events.calendar_with_events, events.CALENDAR_WITH_EVENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb(spark, data_root, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def test_merge_order_and_replay_do_not_matter(spark, data_root):
    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/listings.parquet")
    want = listings.merge_current(None, rows)
    scrapes = sorted(r.scrape_id for r in rows.select("scrape_id").distinct().collect())
    current = None
    for s in reversed(scrapes + scrapes[:2]):
        current = listings.merge_current(current, rows.where(F.col("scrape_id") == s))
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_incremental_labels_equal_labelling_from_scratch(spark, data_root, scratch):
    from lodgelens.plans.neighbourhoods import label_listings, neighbourhood_index

    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/listings.parquet")
    first = sorted(r.scrape_id for r in rows.select("scrape_id").distinct().collect())[:2]
    early = f"{scratch}/early"
    rows.where(F.col("scrape_id").isin(first)).write.parquet(f"{early}/listings.parquet")
    spark.read.parquet(f"{folder}/neighbourhoods.parquet").write.parquet(f"{early}/neighbourhoods.parquet")
    listings.incremental_neighborhood_labels(spark, early, f"{scratch}/v1")
    got = listings.incremental_neighborhood_labels(spark, folder, f"{scratch}/v2", previous=f"{scratch}/v1")
    want = label_listings(listings.merge_current(None, rows), neighbourhood_index(spark, folder))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    whole = listings.incremental_neighborhood_labels(spark, folder, f"{scratch}/whole")
    assert whole.exceptAll(want).count() == 0 and want.exceptAll(whole).count() == 0
    index = neighbourhood_index(spark, folder)
    again = listings.incremental_merge_labels(got, rows.where(F.col("scrape_id") == 20170502051502), index)
    assert again.exceptAll(got).count() == 0


def test_current_table_merges_into_its_previous_version(spark, data_root, scratch):
    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/listings.parquet")
    last = max(r.scrape_id for r in rows.select("scrape_id").distinct().collect())
    early = f"{scratch}/early"
    rows.where(F.col("scrape_id") < last).write.parquet(f"{early}/listings.parquet")
    listings.current_listings(spark, early, f"{scratch}/v1")
    got = listings.current_listings(spark, folder, f"{scratch}/v2", previous=f"{scratch}/v1")
    want = listings.merge_current(None, rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == rows.select("id").distinct().count()


def test_ingest_listings_splits_good_and_bad(spark, data_root, scratch):
    folder = data_dir("odd")
    good = listings.ingest_listings(spark, folder, f"{scratch}/good", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    distinct = spark.read.parquet(f"{folder}/listings.parquet").dropDuplicates().count()
    assert good.count() + bad.count() == distinct
    assert good.groupBy("id", "scrape_id").count().where("count > 1").count() == 0


def test_ingest_calendar_is_partitioned_by_day(spark, data_root, scratch):
    folder = data_dir("odd")
    good = calendar.ingest_calendar(spark, folder, f"{scratch}/cal", f"{scratch}/bad")
    back = spark.read.parquet(f"{scratch}/cal")
    assert back.count() == good.count()
    import os

    assert any(d.startswith("date=") for d in os.listdir(f"{scratch}/cal"))


def test_free_stretches_never_touch(spark, data_root):
    runs = calendar.free_stretches(spark, data_dir("sf0.01"))
    a, b = runs.alias("a"), runs.alias("b")
    touching = a.join(b, (F.col("a.listing_id") == F.col("b.listing_id")) & (F.col("a.first_day") < F.col("b.first_day"))
                      & (F.date_add(F.col("a.last_day"), 1) >= F.col("b.first_day")))
    assert touching.count() == 0


def _quantile_ok(values, q, est, tolerance):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == est]
    return any(abs(r - q * n) <= tolerance for r in ranks)


def test_event_lag_quantiles_within_rank_error(spark, data_root):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows(
        "SELECT source, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 FROM "
        "(SELECT DISTINCT ON (event_id) * FROM availability_events)", folder)
    by_source = {}
    for s, d in rows:
        by_source.setdefault(s, []).append(d)
    for r in events.approx_event_lag_quantiles(spark, folder).collect():
        vals = by_source[r.source]
        assert r.events == len(vals) and r.max_delay == pytest.approx(max(vals))
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _quantile_ok(vals, q, est, 0.01 * len(vals))


def test_price_quantiles_within_rank_error(spark, data_root):
    folder = data_dir("sf0.1")
    sql = "WITH " + listings._LABELLED_CURRENT_SQL + " SELECT neighbourhood, neighbourhood_group, p FROM lc WHERE p IS NOT NULL"
    _, rows = duckdb_rows(sql, folder)
    groups = {}
    for nb, grp, p in rows:
        groups.setdefault((nb, grp), []).append(p)
    got = listings.approx_price_quantiles_by_area(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.neighbourhood, r.neighbourhood_group)]
        assert r.listings == len(vals)
        tol = max(1, 0.01 * len(vals))
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _quantile_ok(vals, q, est, tol)


def test_distinct_listings_per_day_within_error(spark, data_root):
    folder = data_dir("sf0.1")
    _, rows = duckdb_rows(
        "SELECT CAST(event_time AS DATE), count(DISTINCT event_id), count(DISTINCT listing_id) "
        "FROM availability_events GROUP BY 1", folder)
    exact = {d: (e, n) for d, e, n in rows}
    got = events.approx_distinct_listings_per_day(spark, folder).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        e, n = exact[r.day]
        assert r.events == e and abs(r.listings_estimate - n) <= 0.10 * n
        close += abs(r.listings_estimate - n) <= 0.05 * n
    assert close >= 0.95 * len(got)


def test_area_density_counts_contained_current_listings(spark, data_root):
    folder = data_dir("sf0.01")
    dens = listings.area_listing_density(spark, folder)
    assert dens.count() == 201
    assert dens.where("area_km2 < 0 OR listings < 0").count() == 0
    assert dens.where("area_km2 > 0").count() > 150


CALENDAR = "listing_id string, date string, available string, price string, minimum_nights int, maximum_nights int"


def _feed(spark, *rows):
    """Events made up for the test: id, listing, time of day, flag, price."""
    named = [(i, l, "2017-01-01", a, p, 1, "web", t, t) for i, l, t, a, p in rows]
    schema = ("event_id bigint, listing_id string, date string, available string, price string, minimum_nights int, "
              "source string, event_time string, received_at string")
    times = {c: F.to_timestamp(c) for c in ("event_time", "received_at")}
    return spark.createDataFrame(named, schema).withColumns(times)


def test_merging_in_any_order_or_twice_gives_one_calendar(spark, scratch):
    old, new = (1, "a", "2017-01-01 08:00:00", "t", "$10.00"), (2, "a", "2017-01-01 09:00:00", None, "$1,200.00")
    calendar_rows = [("a", "2017-01-01", "t", "$5.00", 2, 30), ("b", "2017-01-01", "x", "", 3, 60)]
    expected = [("a", "2017-01-01", False, 1200.0, 1, 30, "event"), ("b", "2017-01-01", None, None, 3, 60, "calendar")]
    for name, batches in {"forward": [[old], [new], [new]], "backward": [[new], [old]], "at_once": [[old, new, old]]}.items():
        previous = None
        for i, batch in enumerate(batches):
            folder, version = f"{scratch}/{name}/in{i}", f"{scratch}/{name}/v{i}"
            spark.createDataFrame(calendar_rows, CALENDAR).write.parquet(f"{folder}/calendar.parquet")
            _feed(spark, *batch).write.parquet(f"{folder}/availability_events.parquet")
            merged = events.calendar_with_events(spark, folder, version, previous)
            previous = version
        assert sorted(map(tuple, merged.collect())) == expected


def test_jobs_write_what_they_return(spark, data_root, scratch):
    folder = data_dir("odd")
    good = listings.ingest_listings(spark, folder, f"{scratch}/listings", f"{scratch}/bad_listings")
    assert spark.read.parquet(f"{scratch}/listings").count() == good.count()
    distinct = spark.read.parquet(f"{folder}/listings.parquet").select("id", "scrape_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/bad_listings").count() == distinct - good.count()
    days = calendar.ingest_calendar(spark, folder, f"{scratch}/calendar", f"{scratch}/bad_days")
    assert spark.read.parquet(f"{scratch}/calendar").count() == days.count()
    assert spark.read.parquet(f"{scratch}/bad_days").where("size(reasons) = 0").count() == 0


def test_an_existing_output_is_left_alone(spark, data_root, scratch):
    spark.range(3).write.parquet(f"{scratch}/taken")
    with pytest.raises(Exception, match="already exists"):
        listings.ingest_listings(spark, data_dir("sf0.001"), f"{scratch}/taken")
    assert spark.read.parquet(f"{scratch}/taken").count() == 3
