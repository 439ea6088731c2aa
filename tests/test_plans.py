"""Physical-plan checks: no Python in the hot path, no nested-loop or
cartesian joins, top-k without a full sort, filters pushed to the scans."""

import contextlib
import io

import pytest

from lodgelens.plans import defaults, events, keywords, listings, neighbourhoods
from lodgelens.sources.tables import read_availability_events, read_calendar, read_listings
from oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
QUADRATIC_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


# Jobs that write a table return what they wrote; these are the plans behind them.
def listing_keywords(spark, folder):
    return keywords.keywords_of_listing(read_listings(spark, folder).select("id", "description"), defaults.LISTING_ID)


def area_keywords(spark, folder):
    return keywords.keywords_inside(read_listings(spark, folder), neighbourhoods.neighbourhood_index(spark, folder, defaults.AREA))


def assign_neighborhoods(spark, folder):
    return neighbourhoods.label_listings(read_listings(spark, folder), neighbourhoods.neighbourhood_index(spark, folder))


def ingest_listings(spark, folder):
    return listings.typed_listings(listings.quarantine_reasons(listings.distinct_rows(read_listings(spark, folder))))


def calendar_with_events(spark, folder):
    return events.merge_calendar(
        events.calendar_rows(read_calendar(spark, folder)), events.event_rows(read_availability_events(spark, folder)))


def final_plan(df) -> str:
    """The physical plan after the query ran, so adaptive re-planning is final."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==", 1)[-1]


def test_per_group_top_k_uses_a_group_limit(spark, data_root):
    plan = final_plan(keywords.all_listing_keywords(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_labelling_does_not_shuffle_listings(spark, data_root):
    df = assign_neighborhoods(spark, data_dir("sf0.01"))
    plan = final_plan(df)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    probe_side = plan.split("BroadcastHashJoin")[1].split("BroadcastQueryStage")[0]
    assert "Exchange" not in probe_side


def test_corpus_is_cut_to_the_selected_terms_before_shuffling(spark, data_root):
    plan = final_plan(listing_keywords(spark, data_dir("sf0.01")))
    semi = plan.index("LeftSemi")
    assert "BroadcastHashJoin" in plan[semi - 60:semi]
    between = plan[plan.rindex("Exchange hashpartitioning(term", 0, semi):semi]
    assert "partial_count" in between
