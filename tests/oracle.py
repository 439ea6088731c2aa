"""Comparison of a Spark result with a DuckDB statement over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["listings", "calendar", "availability_events", "neighbourhoods", "listing_lines", "calendar_lines", "area_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, folder: str) -> int:
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got), normalized(expected)
    missing = list((b - a).items())[:5]
    extra = list((a - b).items())[:5]
    assert a == b, f"rows differ: missing {missing} extra {extra} ({len(got)} vs {len(expected)})"
    return len(got)
