"""Pair jobs checked against brute force over the same rows."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from lodgelens.functions.text import tokens
from lodgelens.operators.current import current_listings
from lodgelens.operators.graph import connected_components
from lodgelens.plans import pairs
from oracle import assert_same, data_dir


def _hav(la1, lo1, la2, lo2):
    la1, lo1, la2, lo2 = map(math.radians, (la1, lo1, la2, lo2))
    a = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 6371 * (2 * math.asin(math.sqrt(a)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearby_pairs_match_duckdb(spark, data_root, scale):
    folder = data_dir(scale)
    assert_same(pairs.nearby_listing_pairs(spark, folder), pairs.NEARBY_LISTING_PAIRS_SQL, folder)


def test_grid_join_at_the_antimeridian_and_poles(spark):
    # Invented positions: across the antimeridian, near a pole, on the equator.
    pts = [("a", 10.0, 179.9995), ("b", 10.0, -179.9995), ("c", 89.9999, 0.0), ("d", 89.9999, 120.0),
           ("e", 0.0, 0.0), ("f", 0.0005, 0.0005), ("g", -45.0, 30.0), ("h", -45.0007, 30.0007)]
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    for radius in (0.05, 0.2, 15.0):
        got = {(r.id_a, r.id_b) for r in pairs.pairs_within(df, radius).collect()}
        want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _hav(a[1], a[2], b[1], b[2]) <= radius}
        assert got == want


def test_components_of_a_long_chain(spark):
    n = 40
    v = spark.createDataFrame([(f"{i:03d}",) for i in range(n)], "id string")
    e = spark.createDataFrame([(f"{i + 1:03d}", f"{i:03d}") for i in range(0, n - 1) if i != 20], "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert all(got[f"{i:03d}"] == ("000" if i <= 20 else "021") for i in range(n))


def test_near_duplicates_match_brute_force(spark, data_root):
    folder = data_dir("sf0.1")
    got = {(r.id_a, r.id_b): r.jaccard for r in pairs.near_duplicate_descriptions(spark, folder).collect()}
    cur = current_listings(spark.read.parquet(f"{folder}/listings.parquet"))
    sets = {r.id: set(r.w) for r in cur.select("id", F.array_distinct(tokens("description")).alias("w")).collect() if r.w}
    ids = sorted(sets)
    want = {}
    for i, a in enumerate(ids):
        sa = sets[a]
        for b in ids[i + 1:]:
            sb = sets[b]
            if min(len(sa), len(sb)) < 0.8 * max(len(sa), len(sb)):
                continue
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                want[(a, b)] = j
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_components_of_a_scrambled_long_chain_and_a_star(spark):
    import random

    rng = random.Random(7)
    ids = [f"v{i:04d}" for i in range(300)]
    order = ids[:200]
    rng.shuffle(order)
    chain = [(order[i], order[i + 1]) for i in range(199)]
    star = [("v0250", ids[i]) for i in range(200, 300) if ids[i] != "v0250"]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(chain + star, "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert all(got[i] == "v0000" for i in ids[:200])
    assert all(got[i] == "v0200" for i in ids[200:])


def _union_find_components(pts, radius):
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if _hav(a[1], a[2], b[1], b[2]) <= radius:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {i: min(ids) for ids in members.values() for i in ids}


def test_components_of_random_graphs_match_union_find(spark):
    import random

    rnd = random.Random(17)
    ids = [f"v{i:04d}" for i in range(600)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(450)]
    edges += [(ids[i], ids[i + 1]) for i in range(100, 300)]          # a long chain
    edges += [("v0599", ids[i]) for i in range(400, 500)]             # a hub of high degree
    edges += [("v0050", "v0050")]                                    # a self loop
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for v in ids}
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_host_networks_match_duckdb(spark, scale):
    folder = data_dir(scale)
    assert assert_same(pairs.host_networks(spark, folder), pairs.HOST_NETWORKS_SQL, folder) > 0


def test_hosts_are_linked_by_reused_descriptions(spark, scratch):
    words = [f"word{i}" for i in range(40)]
    texts = {  # made-up descriptions: 1, 2 and 3 form a chain; 4 is too short to count; 5 is unlike all others
        1: words[:30], 2: words[3:33], 3: words[6:36], 4: words[:19], 5: words[:15] + [f"other{i}" for i in range(15)],
    }
    rows = [(f"{h}", h, "Entire home/apt" if h == 3 else "Private room", " ".join(x)) for h, x in texts.items()]
    rows += [("1b", 1, "Entire home/apt", None), ("6", 6, "Private room", " ".join(texts[5][::-1]).upper()), ("7", 7, "Private room", " ".join(texts[4]))]
    listings = spark.createDataFrame([(*x, "2017-01-01", 1) for x in rows], "id string, host_id long, room_type string, description string, last_scraped string, scrape_id long")
    listings.withColumn("last_scraped", F.col("last_scraped").cast("timestamp")).write.parquet(f"{scratch}/listings.parquet")
    assert sorted(map(tuple, pairs.host_networks(spark, scratch).collect())) == [(1, 3, 4, 2, 0.5), (5, 2, 2, 0, 0.25)]
