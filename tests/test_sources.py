"""Readers and writers: raw text round trips and GeoJSON features in order."""

import glob
import json

import pytest
from pyspark.sql import functions as F
from lodgelens.plans.keywords import listing_keywords
from lodgelens.sources import schemas, text_files
from lodgelens.sources.sinks import write_table_tsv
from oracle import data_dir


def test_geojson_features_keep_file_order(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/neighbourhoods.parquet").orderBy("feature_pos").collect()
    doc = {"type": "FeatureCollection", "features": [
        {"type": r.type, "properties": r.properties.asDict(),
         "geometry": {"type": r.geometry.type, "coordinates": r.geometry.coordinates}} for r in rows]}
    path = f"{scratch}/areas.geojson"
    with open(path, "w") as f:
        json.dump(doc, f)
    back = text_files.read_geojson(spark, path).orderBy("feature_pos").collect()
    assert [(r.feature_pos, r.properties.neighbourhood) for r in back] == [(r.feature_pos, r.properties.neighbourhood) for r in rows]
    assert back[5].geometry.coordinates == rows[5].geometry.coordinates


def test_geojson_rejects_a_plain_polygon(spark, scratch):
    # An invented feature whose coordinates are one level too shallow.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighbourhood": "P"},
         "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]]]}}]}
    path = f"{scratch}/poly.geojson"
    with open(path, "w") as f:
        json.dump(doc, f)
    with pytest.raises(Exception):
        text_files.read_geojson(spark, path).collect()


def test_fields_are_cut_at_tabs_only(spark, scratch):
    # Invented calendar lines: a stray quote, padding, an empty field, a fifth field, a short line.
    lines = ["listing_id\tdate\tavailable\tprice", '"7\t2017-01-01\tt\t$1,000.00', " 8 \t\tf\t\t3", "9\t2017-01-03"]
    path = f"{scratch}/cal.tsv"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows, short = text_files.records(text_files.text_lines(spark, path), text_files.CALENDAR_FIELDS, text_files.CALENDAR_WIDTH)
    assert sorted(map(tuple, rows.collect())) == [(" 8 ", "", "f"), ('"7', "2017-01-01", "t")]
    assert [x.line for x in short.collect()] == ["9\t2017-01-03"]


def test_tsv_write_then_read_round_trip(spark, scratch):
    # Invented listing rows, one without labels' group and one with a leading space.
    df = spark.createDataFrame([("1", "a", "", "x"), ("2", " b", "G", "")], "id string, name string, grp string, nb string")
    write_table_tsv(df.repartition(2), f"{scratch}/out")
    assert len(glob.glob(f"{scratch}/out/part-*")) >= 1
    schema = "id string, name string, grp string, nb string"
    back = spark.read.options(sep="\t", header="true", quote="").schema(schema).csv(f"{scratch}/out").fillna("")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_declared_schema_fails_on_a_type_mismatch(spark, scratch):
    bad = spark.createDataFrame([("1", "x")], "feature_pos string, type string")
    bad.write.parquet(f"{scratch}/neighbourhoods.parquet")
    from lodgelens.sources.tables import read_neighbourhoods

    with pytest.raises(Exception):
        read_neighbourhoods(spark, scratch).select(F.col("feature_pos") + 1).collect()


def test_schemas_match_the_tables(spark, data_root):
    for name, schema in schemas.SCHEMAS.items():
        actual = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_keywords_from_raw_files_with_many_columns(spark, scratch):
    """An invented export of 82 columns, most of them unknown, becomes tables that the jobs can read."""
    header = [f"extra_{i}" for i in range(82)]
    lines = []
    for key, text in (("7", "sunny loft loft"), ("8", "dark sunny cellar")):
        fields = ["-"] * 82
        fields[19], fields[43], fields[65], fields[81] = text, key, "$50.00", "Private room"
        lines.append(fields)
    with open(f"{scratch}/listings.tsv", "w") as f:
        f.writelines("\t".join(x) + "\n" for x in [header, *lines])
    with open(f"{scratch}/calendar.tsv", "w") as f:
        f.write("listing_id\tdate\tavailable\tprice\n7\t2017-01-01\tt\t$50.00\n")
    with open(f"{scratch}/areas.geojson", "w") as f:
        json.dump({"type": "FeatureCollection", "features": []}, f)
    text_files.import_text_files(spark, f"{scratch}/tables", f"{scratch}/listings.tsv", f"{scratch}/calendar.tsv", f"{scratch}/areas.geojson")
    found = listing_keywords(spark, f"{scratch}/tables", "7", output=f"{scratch}/ranked")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, "loft", 2 / 3 * 2), (2, "sunny", 1 / 3)]
    (part,) = glob.glob(f"{scratch}/ranked/part-*")
    with open(part) as f:
        assert [x.split(",")[0] for x in f] == ["loft", "sunny"]
