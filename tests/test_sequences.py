"""Successive changes per key, checked against a sequential count."""

import random

from pyspark.sql import functions as F

from lodgelens.operators.sequences import successive_changes


def _expected(rows):
    by_key = {}
    for key, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(key, []).append(v)
    out = {}
    for key, values in by_key.items():
        changes = sum(1 for a, b in zip(values, values[1:]) if a is not None and b is not None and a != b)
        out[key] = (len(values), changes, values[-1])
    return out


def test_hot_key_split_across_pieces_counts_like_one_pass(spark):
    rnd = random.Random(5)
    # Invented events: one key holds most rows and is cut into many pieces;
    # other keys are small, some with equal times broken by the id, one with
    # a null value.
    rows = [("hot", rnd.randrange(10_000), f"e{i:05d}", rnd.choice("tf")) for i in range(6000)]
    rows += [(f"k{j}", rnd.randrange(5), f"x{j}-{i}", rnd.choice("tf")) for j in range(40) for i in range(rnd.randrange(1, 9))]
    rows += [("nulls", 1, "n1", "t"), ("nulls", 2, "n2", None), ("nulls", 3, "n3", "f")]
    df = spark.createDataFrame(rows, "k string, t long, id string, v string")
    got = successive_changes(df, ["k"], ["t", "id"], "v", pieces=16)
    pieces = (
        df.repartitionByRange(16, "k", "t", "id").where(F.col("k") == "hot")
        .select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert pieces > 4
    assert {r.k: (r.rows, r.changes, r.last_value) for r in got.collect()} == _expected(rows)
