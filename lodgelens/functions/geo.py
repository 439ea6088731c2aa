"""Geometry column expressions: great-circle distance, polygon edges, extents.

Containment treats degrees as a plane: a point lies in a feature when an
eastward ray from it crosses an odd number of the feature's edges. Edges are
stored with their lower end first so the test needs no division.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.sources.schemas import EDGE

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; angles are converted before subtracting.

    6371 * 2 * asin(sqrt(sin²(Δφ/2) + cos φ1 * cos φ2 * sin²(Δλ/2))). The asin
    argument is not clamped, so a missing coordinate gives null and never a
    real distance.
    """
    la1, lo1 = F.radians(_col(lat1)), F.radians(_col(lon1))
    la2, lo2 = F.radians(_col(lat2)), F.radians(_col(lon2))
    dlat = la2 - la1
    dlon = lo2 - lo1
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.asin(F.sqrt(a)))


def distance_label(distance_km) -> Column:
    """Distance rounded half up to hundredths, as in '1.5 km' or '0.33 km'."""
    rounded = F.floor(_col(distance_km) * 100 + 0.5) / F.lit(100.0)
    return F.concat(rounded.cast("string"), F.lit(" km"))


def rings(coordinates) -> Column:
    """All rings of a MultiPolygon, polygon by polygon, as one array."""
    return F.flatten(F.coalesce(_col(coordinates), F.array().cast("array<array<array<array<double>>>>")))


def ring_edges(ring: Column) -> Column:
    """Edges between consecutive vertices of one ring, plus last-to-first."""
    n = F.size(ring)

    def edge(i):
        a = F.get(ring, i)
        b = F.get(ring, (i + 1) % n)
        return F.struct(
            F.get(a, 0).alias("x1"),
            F.get(a, 1).alias("y1"),
            F.get(b, 0).alias("x2"),
            F.get(b, 1).alias("y2"),
        )

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), edge)).otherwise(
        F.array().cast(T.ArrayType(EDGE))
    )


def edges(coordinates) -> Column:
    """Edge list of every ring of every polygon, in file order."""
    return F.flatten(F.transform(rings(coordinates), ring_edges))


def vertices(coordinates) -> Column:
    """Every coordinate entry [lon, lat] of a MultiPolygon."""
    return F.flatten(rings(coordinates))


def lower_end_first(edge: Column) -> Column:
    """The same edge with its lower latitude end as (x1, y1)."""
    keep = edge["y1"] <= edge["y2"]
    return F.when(keep, edge).otherwise(
        F.struct(
            edge["x2"].alias("x1"),
            edge["y2"].alias("y1"),
            edge["x1"].alias("x2"),
            edge["y1"].alias("y2"),
        )
    )


def crosses_eastward(edge: Column, lon: Column, lat: Column) -> Column:
    """Whether an eastward ray from (lon, lat) crosses a lower-end-first edge.

    Half-open in latitude (y1 <= lat < y2), so a ray through a vertex counts
    the vertex once and horizontal edges never count.
    """
    return (
        (edge["y1"] <= lat)
        & (lat < edge["y2"])
        & ((edge["x2"] - edge["x1"]) * (lat - edge["y1"]) > (edge["y2"] - edge["y1"]) * (lon - edge["x1"]))
    )
