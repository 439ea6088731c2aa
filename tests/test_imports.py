"""Imports of raw files against SQL over the same lines, and on documents made up for the tests."""

import glob
import json
import random

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.sequences import sums_before
from lodgelens.plans import imports
from lodgelens.plans.neighbourhoods import area_geometry_report
from lodgelens.sources.text_files import features
from oracle import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_imports_match_sql(spark, data_root, folder):
    for job, sql in ((imports.import_listing_file, imports.IMPORT_LISTING_FILE_SQL), (imports.import_calendar_file, imports.IMPORT_CALENDAR_FILE_SQL)):
        assert assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_rows_and_quarantine_are_all_lines(spark, data_root, scratch):
    folder = data_dir("sf0.01")
    for name in ("listing", "calendar"):
        rows = getattr(imports, f"import_{name}_file")(spark, folder, quarantine=f"{scratch}/{name}").count()
        short = spark.read.parquet(f"{scratch}/{name}").count()
        assert short > 0 and rows + short == spark.read.parquet(f"{folder}/{name}_lines.parquet").count() - 1


def test_area_file_equals_its_document(spark, data_root, scratch):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/area_lines.parquet").orderBy("line_no").collect()
    expected = json.loads("\n".join(x.line for x in lines))["features"]
    found = imports.import_area_file(spark, folder, output=f"{scratch}/neighbourhoods.parquet").orderBy("feature_pos").collect()
    assert [x.feature_pos for x in found] == list(range(len(expected)))
    for x, y in zip(found, expected):
        assert x.properties.neighbourhood == y["properties"]["neighbourhood"]
        assert x.properties.neighbourhood_group == y["properties"].get("neighbourhood_group")
        assert (x.type, x.geometry.type, x.geometry.coordinates) == (y["type"], y["geometry"]["type"], y["geometry"]["coordinates"])
    assert area_geometry_report(spark, scratch).count() == len(expected)


def shape(name, coordinates=None):
    square = [[[[0.0, 0.0], [1, 0.5], [1.0, 1.0]]], []]
    return {"type": "Feature", "id": {"features": [1]}, "properties": {"neighbourhood": name}, "geometry": {"type": "MultiPolygon", "coordinates": square if coordinates is None else coordinates}}


def lines_of(spark, text, seed):
    """The text with line breaks at random places between its tokens."""
    pick = random.Random(seed)
    pieces = json.dumps(text, indent=0, ensure_ascii=pick.random() < 0.5).split("\n")
    lines = [""]
    for x in pieces:
        if pick.random() < 0.3:
            lines.append("")
        lines[-1] += x
    rows = [(3 * i, x) for i, x in enumerate(lines)]
    pick.shuffle(rows)
    return spark.createDataFrame(rows, "line_no bigint, line string").repartition(5)


@pytest.mark.parametrize("seed", range(4))
def test_features_may_span_lines_and_share_them(spark, seed):
    names = ['a "quoted" ]}', "back\\slash\\", "é\n ", "", "{[", "features"]
    document = {"name": "features", "crs": {"features": [{"x": [1]}]}, "features": [shape(x) for x in names], "more": [{"y": [2]}, "features"]}
    found = features(lines_of(spark, document, seed)).orderBy("feature_pos").collect()
    assert [x.properties.neighbourhood for x in found] == names
    assert found[0].geometry.coordinates == [[[[0.0, 0.0], [1.0, 0.5], [1.0, 1.0]]], []]


@pytest.mark.parametrize("wrong", [shape("x", [[[0.0, 0.0], [1.0, 1.0]]]), shape("x") | {"geometry": None}, None, 7])
def test_another_form_fails(spark, wrong):
    with pytest.raises(Exception):
        features(lines_of(spark, {"features": [shape("a"), wrong]}, 1)).collect()


def test_no_features(spark):
    assert features(lines_of(spark, {"features": []}, 1)).count() == 0
    assert features(spark.createDataFrame([], "line_no bigint, line string")).count() == 0


def test_enriched_file_keeps_lines_and_order(spark, data_root, scratch):
    folder = data_dir("sf0.01")
    written = imports.enrich_listing_file(spark, folder, output=f"{scratch}/text", quarantine=f"{scratch}/short")
    source = {x.line_no: x.line for x in spark.read.parquet(f"{folder}/listing_lines.parquet").collect()}
    rows = sorted(map(tuple, written.collect()))
    assert all(line.startswith(source[n] + "\t") and line.count("\t") == source[n].count("\t") + 2 for n, line in rows)
    assert rows[0][1].endswith("\tneighborhood\tneighborhood_group")
    assert len(rows) + spark.read.parquet(f"{scratch}/short").count() == len(source)
    text = "".join(open(x, newline="").read() for x in sorted(glob.glob(f"{scratch}/text/part-*")))
    assert text == "".join(x + "\n" for _, x in rows)

    # The labels are those that the area jobs give the imported rows.
    imports.import_listing_file(spark, folder, output=f"{scratch}/tables/listings.parquet")
    imports.import_area_file(spark, folder, output=f"{scratch}/tables/neighbourhoods.parquet")
    from lodgelens.plans.neighbourhoods import assign_neighborhoods
    labels = assign_neighborhoods(spark, f"{scratch}/tables").select("id", "neighbourhood", F.coalesce("neighbourhood_group", F.lit("")))
    assert sorted(map(tuple, labels.collect())) == sorted((x.split("\t")[43], *x.split("\t")[-2:]) for _, x in rows[1:])
    assert len({x.split("\t")[-2] for _, x in rows}) > 5


def test_sums_before_cross_ranges(spark):
    values = [(i, (i * 7) % 5 - 2) for i in range(500)]
    found = sums_before(spark.createDataFrame(values, "n bigint, v int").repartition(4), ["n"], "v", width=60).orderBy("n").collect()
    assert [x.v for x in found] == [sum(v for _, v in values[:i]) for i in range(500)]
