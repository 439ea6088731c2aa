"""Maintained word counts against one count over everything."""

import pytest

from lodgelens.plans.term_statistics import INCREMENTAL_DOCUMENT_FREQUENCY_SQL, incremental_document_frequency, merge_term_statistics, with_words
from oracle import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_merge_counts_everything(spark, data_root, folder):
    assert assert_same(incremental_document_frequency(spark, data_dir(folder)), INCREMENTAL_DOCUMENT_FREQUENCY_SQL, data_dir(folder))


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 2]])
def test_batches_in_any_order_and_twice(spark, data_root, scratch, order):
    """The scrapes in three lots, the newest first and again in one case."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/listings.parquet")
    scrapes = sorted(x.scrape_id for x in rows.select("scrape_id").distinct().collect())
    lots, previous = [scrapes[i::3] for i in range(3)], None
    for i, lot in enumerate(order):
        found = merge_term_statistics(spark, rows.where(rows["scrape_id"].isin(lots[lot])), f"{scratch}/{i}", previous)
        previous = f"{scratch}/{i}"
    assert_same(found, INCREMENTAL_DOCUMENT_FREQUENCY_SQL, data_dir("sf0.001"))


def test_words_of_an_older_row_are_taken_off(spark, scratch):
    # Invented scrapes of two listings.
    schema = "id string, last_scraped timestamp, scrape_id bigint, description string"
    scrape = lambda *rows: spark.createDataFrame(rows, "id string, at string, scrape_id bigint, description string").selectExpr("id", "cast(at as timestamp) last_scraped", "scrape_id", "description")
    first = scrape(("1", "2017-01-01", 1, "sunny sunny loft"), ("2", "2017-01-01", 1, None))
    merge_term_statistics(spark, first, f"{scratch}/a")
    second = scrape(("1", "2017-02-01", 2, "dark loft"), ("2", "2016-01-01", 0, "older words"))
    found = merge_term_statistics(spark, second, f"{scratch}/b", f"{scratch}/a")
    assert sorted(map(tuple, found.collect())) == [("dark", 1, 1, 2), ("loft", 1, 1, 2)]
    changed = spark.read.parquet(f"{scratch}/b/renewed")
    assert [x.id for x in changed.collect()] == ["1"]
    none = merge_term_statistics(spark, spark.createDataFrame([], schema), f"{scratch}/c", f"{scratch}/b")
    assert sorted(map(tuple, none.collect())) == sorted(map(tuple, found.collect()))


def test_words_are_counted_without_moving_tokens(spark):
    # Invented descriptions.
    rows = [("1", "loft, sunny loft (loft)"), ("2", None), ("3", " . "), ("4", "one")]
    counted = with_words(spark.createDataFrame(rows, "id string, description string"))
    found = {x.id: [tuple(w) for w in x.words] for x in counted.collect()}
    assert found == {"1": [("loft", 3), ("sunny", 1)], "2": [], "3": [], "4": [("one", 1)]}
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
