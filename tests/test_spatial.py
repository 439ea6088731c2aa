"""Point-in-polygon join: hand-worked squares, geometry laws and DuckDB oracles."""

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import spatial
from lodgelens.plans import neighbourhoods as nb
from lodgelens.sources.schemas import NEIGHBOURHOODS
from oracle import assert_same, data_dir


def square(x1, y1, x2, y2, reverse=False, closed=True):
    x1, y1, x2, y2 = float(x1), float(y1), float(x2), float(y2)
    ring = [[x1, y1], [x2, y1], [x2, y2], [x1, y2]]
    if reverse:
        ring = ring[::-1]
    return ring + [ring[0]] if closed else ring


def _areas(spark, **ring_kw):
    # Three invented features in file order: A (group G) with a hole, B as two
    # polygons without a group, Z touching the zero meridian and equator.
    rows = [
        (0, "Feature", ("A", "G"), ("MultiPolygon", [[square(1, 1, 5, 5, **ring_kw), square(2, 2, 3, 3)]])),
        (1, "Feature", ("B", None), ("MultiPolygon", [[square(4, 4, 7, 7)], [square(8, 8, 9, 9, **ring_kw)]])),
        (2, "Feature", ("Z", None), ("MultiPolygon", [[square(-2, -2, 0, 0)]])),
        (3, "Feature", ("Empty", "G"), ("MultiPolygon", [])),
    ]
    return spark.createDataFrame(rows, NEIGHBOURHOODS)


POINTS = [
    ("interior", 1.5, 1.5, ["A"], "A"),
    ("hole", 2.5, 2.5, [], ""),
    ("overlap", 4.5, 4.5, ["A", "B"], "B"),
    ("island", 8.5, 8.5, ["B"], "B"),
    ("ray_through_vertices", 1.5, 2.0, ["A"], "A"),
    ("zero_vertices", -1.0, -1.0, ["Z"], "Z"),
    ("outside", 20.0, 20.0, [], ""),
    ("null", None, 1.0, [], ""),
]


def _points(spark):
    return spark.createDataFrame([(p[0], p[1], p[2]) for p in POINTS], "id string, longitude double, latitude double")


@pytest.mark.parametrize("ring_kw", [{}, {"reverse": True}, {"closed": False}])
def test_containment_and_last_feature_wins(spark, ring_kw):
    index = spatial.area_index(spatial.area_edges(_areas(spark, **ring_kw)))
    got = spatial.with_containing(_points(spark), index).collect()
    names = {r.id: [c.neighbourhood for c in r.containing] for r in got}
    assert names == {p[0]: p[3] for p in POINTS}
    labels = {r.id: r.neighbourhood for r in spatial.with_labels(_points(spark), index).collect()}
    assert labels == {p[0]: p[4] for p in POINTS}


@pytest.mark.parametrize("band,column", [(0.3, 0.3), (1.0, 0.25), (7.0, 7.0), (0.5, 20.0)])
def test_cell_size_does_not_change_result(spark, band, column):
    edges = spatial.area_edges(_areas(spark))
    want = {r.id: [c.feature_pos for c in r.containing]
            for r in spatial.with_containing(_points(spark), spatial.area_index(edges)).collect()}
    index = spatial.area_index(edges, band, column)
    got = spatial.with_containing(_points(spark), index, band=band, column=column).collect()
    assert {r.id: [c.feature_pos for c in r.containing] for r in got} == want


def test_cell_size_does_not_change_labels_of_real_areas(spark, data_root):
    folder = data_dir("sf0.01")
    edges = spatial.area_edges(spark.read.parquet(f"{folder}/neighbourhoods.parquet"))
    points = spatial.distinct_points(spark.read.parquet(f"{folder}/listings.parquet"))
    base = spatial.with_containing(points, spatial.area_index(edges))
    other = spatial.with_containing(points, spatial.area_index(edges, 0.003, 0.007), band=0.003, column=0.007)
    a = base.select("longitude", "latitude", "containing.feature_pos")
    b = other.select("longitude", "latitude", "containing.feature_pos")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_area_selection_uses_matching_features_only(spark):
    edges = spatial.matching_areas(spatial.area_edges(_areas(spark)), "a")
    got = spatial.with_containing(_points(spark), spatial.area_index(edges))
    inside = sorted(r.id for r in got.where(F.size("containing") > 0).collect())
    assert inside == ["interior", "overlap", "ray_through_vertices"]
    group = spatial.matching_areas(spatial.area_edges(_areas(spark)), "g")
    assert sorted(r.feature_pos for r in group.collect()) == [0, 3]


def test_edges_close_every_ring(spark):
    rows = {r.feature_pos: r for r in spatial.area_edges(_areas(spark, closed=False)).collect()}
    # Feature 1: a closed square (5 vertices, the last edge zero-length) and
    # an unclosed island of 4 vertices that gets its closing edge.
    assert len(rows[1].edges) == 9
    island = rows[1].edges[5:]
    assert (island[-1].x1, island[-1].y1, island[-1].x2, island[-1].y2) == (8.0, 9.0, 8.0, 8.0)
    z = rows[2]
    assert (z.min_lon, z.min_lat, z.max_lon, z.max_lat) == (-2, -2, 0, 0)
    assert rows[3].edges == [] and rows[3].n_vertices == 0


def test_assign_keeps_every_row(spark, data_root):
    folder = data_dir("odd")
    listings = spark.read.parquet(f"{folder}/listings.parquet")
    out = nb.assign_neighborhoods(spark, folder)
    assert out.count() == listings.count()
    assert out.columns == listings.columns + ["neighbourhood", "neighbourhood_group"]


def test_independent_of_partitioning(spark, data_root):
    folder = data_dir("sf0.01")
    index = nb.neighbourhood_index(spark, folder)
    listings = spark.read.parquet(f"{folder}/listings.parquet")
    a = nb.label_listings(listings.repartition(1), index)
    b = nb.label_listings(listings.repartition(13, "id"), index)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


ORACLES = [
    ("assign_neighborhoods", nb.assign_neighborhoods, nb.ASSIGN_NEIGHBORHOODS_SQL),
    ("containing_pairs", nb.containing_pairs, nb.CONTAINING_PAIRS_SQL),
    ("last_matching_area", nb.last_matching_area, nb.LAST_MATCHING_AREA_SQL),
    ("listings_in_area", nb.listings_in_area, nb.LISTINGS_IN_EASTMOOR_SQL),
    ("unmatched_listings", nb.unmatched_listings, nb.UNMATCHED_LISTINGS_SQL),
    ("multi_area_listings", nb.multi_area_listings, nb.MULTI_AREA_LISTINGS_SQL),
    ("area_overlap_pairs", nb.area_overlap_pairs, nb.AREA_OVERLAP_PAIRS_SQL),
    ("area_listing_counts", nb.area_listing_counts, nb.AREA_LISTING_COUNTS_SQL),
    ("area_geometry_report", nb.area_geometry_report, nb.AREA_GEOMETRY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb(spark, data_root, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def test_ingest_neighbourhoods_quarantines_empty_features(spark, data_root, scratch):
    folder = data_dir("sf0.01")
    good = nb.ingest_neighbourhoods(spark, folder, f"{scratch}/edges", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    total = spark.read.parquet(f"{folder}/neighbourhoods.parquet").count()
    assert good.count() + bad.count() == total
    assert spark.read.parquet(f"{scratch}/edges").count() == good.count()
    report = nb.area_geometry_report(spark, folder)
    assert bad.count() == report.where("vertices = 0").count()
