"""Nearest points of a kind against a comparison of all pairs."""

import random

from lodgelens.functions.geo import haversine_km
from lodgelens.operators.nearest import nearest_of_kind


def test_nearest_match_all_pairs(spark):
    draw = random.Random(7)
    # Invented positions: one shared by many, a dense block, the poles, both sides of the antimeridian, the rest anywhere.
    spots = [(40.7, -73.9)] * 60 + [(40.7 + draw.random() / 1000, -73.9 + draw.random() / 1000) for _ in range(120)]
    spots += [(89.5 + draw.random() / 2, draw.uniform(-180, 180)) for _ in range(12)] + [(-90.0, 0.0), (-90.0, 90.0)]
    spots += [(10.0, x) for x in (179.9999, -179.9999, 180.0, -180.0)] + [(draw.uniform(-88, 88), draw.uniform(-180, 180)) for _ in range(60)]
    rows = [(f"{i:03}", "flat" if i % 5 else "room", *x, i) for i, x in enumerate(spots)] + [("last", "tent", 1.0, 1.0, 0)]
    points = spark.createDataFrame(rows, "id string, kind string, latitude double, longitude double, price int")
    found = nearest_of_kind(points, points.where("price % 3 < 2"), 7, "kind")
    found = {(r.kind, r.latitude, r.longitude): [(x.id, x.price) for x in r.near] for r in found.collect()}

    a, b = points.alias("a"), points.where("price % 3 < 2").alias("b")
    distance = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    wanted: dict = {}
    for r in a.join(b, "kind").select("kind", "a.latitude", "a.longitude", distance.alias("km"), "b.id", "b.price").distinct().collect():
        wanted.setdefault((r.kind, r.latitude, r.longitude), []).append((r.km, r.id, r.price))
    assert found == {k: [x[1:] for x in sorted(v)[:7]] for k, v in wanted.items()}
    assert found["tent", 1.0, 1.0] == [("last", 0)]


def test_compared_pairs_are_never_sorted_or_shuffled(spark):
    """Invented positions on one street: hundreds of pairs per position are compared where they meet, not ranked as rows."""
    rows = [(f"{i:03}", "flat", 40.7, -73.9 + i / 10000) for i in range(200)]
    points = spark.createDataFrame(rows, "id string, kind string, latitude double, longitude double")
    found = nearest_of_kind(points, points, 3, "kind")
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    near = {round((r.longitude + 73.9) * 10000): {x.id for x in r.near} for r in found.collect()}
    assert near == {i: {f"{min(max(i, 1), 198) + x:03}" for x in (-1, 0, 1)} for i in range(200)}
