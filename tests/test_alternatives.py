"""Alternatives: the hand-worked anchor case, monotonicity and DuckDB oracles."""

import random

import pytest
from lodgelens.sources.schemas import CALENDAR, LISTINGS

DAY = "2017-01-05"


def _listing(i, price, lat, amenities, room="Entire home/apt"):
    return (str(i), f"https://x/{i}", 1, None, f"Place {i}", "", f"https://p/{i}", 7, lat, -74.0, "Apartment", room,
            2, 1.0, amenities, price, 1, 0, 90.0, "f")


def _fixture(spark):
    # Invented listings around one anchor; see the outcome column of each.
    import datetime as dt

    ts = dt.datetime(2017, 1, 1)
    rows = [
        _listing(1, "$100.00", 40.00, '{TV,Pool,"Fast Wifi"}'),   # anchor, 3 in common
        _listing(9, "$110.00", 40.01, "{TV,Pool}"),               # 2 in common
        _listing(10, "$20.00", 40.00, "{TV,TV}"),                 # repeats count
        _listing(11, "$100.00", 40.00, "{}"),                     # nothing shared, kept
        _listing(12, "$1,100.00", 40.00, "{TV}"),                 # too expensive
        _listing(13, "$100.00", 40.02, "{TV}"),                   # too far
        _listing(14, "$100.00", 40.00, "{TV}", "Private room"),   # other room type
        _listing(15, "$100.00", 40.00, "{TV}"),                   # calendar says f
        _listing(16, "$100.00", 40.00, "{TV}"),                   # no calendar row
    ]
    rows = [r[:3] + (ts,) + r[4:] for r in rows]
    listings = spark.createDataFrame(rows, LISTINGS)
    cal = [(str(i), DAY, "t", None, 1, 30) for i in (1, 9, 10, 11, 12, 13, 14)] + [("15", DAY, "f", None, 1, 30)]
    return listings, spark.createDataFrame(cal, CALENDAR)


def test_distance_label_rounds_half_up(spark):
    from lodgelens.functions.geo import distance_label

    # 1.005 * 100 is 100.49999999999999 in doubles, so half-up on the double
    # gives 1.0, as the map layer has always printed it.
    df = spark.createDataFrame([(1.005,), (1.5,), (2.0,), (0.333,), (0.125,)], "d double")
    got = [r.l for r in df.select(distance_label("d").alias("l")).collect()]
    assert got == ["1.0 km", "1.5 km", "2.0 km", "0.33 km", "0.13 km"]
