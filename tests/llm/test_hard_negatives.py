"""Mined negatives against a comparison of all pairs, on vectors made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lodgelens.llm import hard_negatives as module
from lodgelens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def rows(n, common=0, seed=1):
    pick = random.Random(seed)
    alike = [0.5, 0.25, -0.125, 0.5]
    out = [(i, alike if i < common else [round(pick.gauss(0.3, 0.3), 1) for _ in range(4)], pick.randrange(3), "clash") for i in range(n)]
    pick.shuffle(out)
    return out


def brute(data, step=10):
    sane = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, *_ in data if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, y in (x for x in sane if x[0] % step == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, z) for j, w, z in sane if j != i)
        for p, j, _ in [x for x in scored if x[2] == y][:5]:
            near = [x for x in scored if x[2] != y and -80 * p <= -100 * x[0] <= -100 * p][:5]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("common", [0, 150])
def test_all_pairs_agree(spark, monkeypatch, common):
    monkeypatch.setattr(module, "ROWS", 64)  # several blocks, so that each anchor's rows come from many
    monkeypatch.setattr(module, "ANCHORS", 16)
    data = rows(400, common)
    found = hard_negatives(spark.createDataFrame(data, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    found = sorted(map(tuple, found.collect()))
    assert found == brute(data) and found


def test_odd_rows_take_no_part(spark):
    odd = [(10, None, 1, ""), (20, [1.0, None, 0.0, 0.0], 1, ""), (30, [math.nan] * 4, 1, ""), (40, [math.inf] * 4, 1, ""), (50, [1.0] * 4, None, ""), (None, [1.0] * 4, 1, ""), (60, [], 1, "")]
    sane = [x for x in rows(100) if x[0] not in {10, 20, 30, 40, 50, 60}]
    found = hard_negatives(spark.createDataFrame(sane + odd + sane[:20], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute(sane + odd)


def test_no_rows_no_anchors_and_one_label(spark):
    anchors = F.col("vec_id") % 10 == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), anchors).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA), anchors).count() == 0
    assert hard_negatives(spark.createDataFrame([(i, [1.0], 1, "") for i in range(30)], SCHEMA), anchors).count() == 0
