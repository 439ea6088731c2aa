"""The k nearest points of the same kind, however far away they are.

Cells of a grid double in size from level to level, up to the whole globe. A
point searches at the finest level where its own cell holds k others: then
the k-th nearest is no farther than the cell's two farthest corners, and all
cells within that distance hold every point that can be among the nearest. As
a smaller cell would not do, few points search each cell at each level, and
the pairs compared grow with the points, not with their square, in crowded
places as in empty ones.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions.geo import EARTH_RADIUS_KM, haversine_km
from lodgelens.operators.proximity import home_cell, on_sphere, reach_cells
from lodgelens.operators.topk import top_k_per_group
from lodgelens.session import checkpoint_root

#: Levels of the grid. The cells of level 0 are 360 / 2**22 degrees wide, which is at most 10 metres.
LEVELS = 22
_FINEST = 360.0 / 2**LEVELS
#: Beyond this latitude, where cells become narrow slivers, the search begins at the level with 32 cells around.
_NARROW_FROM, _NARROW_LEVEL = 87.0, LEVELS - 5

#: Positions share a search if their cells are within one that is so many levels larger.
SHARED = 2
#: Distances that a task holds in memory.
PAIRS_AT_ONCE = 1 << 20

_POSITION = ["latitude", "longitude"]


def _cell() -> Column:
    cy, cx = home_cell(F.col("latitude"), F.col("longitude"), _FINEST)
    return F.struct(cy.alias("cy"), F.pmod(cx, F.lit(2**LEVELS)).alias("cx"))


def _above(level: Column) -> list[Column]:
    """Row and column, at this level, of a cell of level 0."""
    return [F.call_function("shiftright", F.col(f"cell.{x}"), level).alias(f"_{x}") for x in ("cy", "cx")]


def _at_levels(rows: DataFrame) -> DataFrame:
    """Each row once per level, with its cell there."""
    spread = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    return spread.select("*", *_above(F.col("level")))


def _searched(level: Column) -> Column:
    """All cells of this level that are near enough to hold one of the nearest."""
    width = F.lit(_FINEST) * F.pow(F.lit(2.0), level)
    across = F.least(F.lit(math.sqrt(2)) * F.sin(F.radians(F.least(width, F.lit(180.0))) / 2), F.lit(1.0))
    radius = F.when(level == LEVELS, F.lit(math.pi)).otherwise(2 * F.asin(across)) * EARTH_RADIUS_KM
    around = F.call_function("shiftright", F.lit(2**LEVELS).cast("bigint"), level)
    return reach_cells(F.col("latitude"), F.col("longitude"), radius, width, around)


def nearest_of_kind(points: DataFrame, others: DataFrame, k: int, kind: str) -> DataFrame:
    """(kind, latitude, longitude, near): for each position of ``points``, the ``k`` nearest of ``others``.

    ``others`` holds an id, a ``kind``, a position and further columns; ``near``
    is an array of their (distance_km, id, further columns) from the nearest on,
    ties by id. All are listed if there are fewer than ``k`` of the kind.
    Positions are searched once, however many points share them, and of the
    others at one position only the first ``k`` ids can be among the nearest.
    """
    checkpoint_root(points.sparkSession)
    further = [x for x in others.columns if x not in {"id", kind, *_POSITION}]
    first = top_k_per_group(others, [kind, *_POSITION], [F.col("id")], k).drop("rank").withColumn("cell", _cell()).checkpoint()
    spots = points.select(kind, *_POSITION).distinct().withColumn("cell", _cell())
    spots = spots.withColumn("least", F.when(F.abs(on_sphere(*map(F.col, _POSITION))[0]) > _NARROW_FROM, _NARROW_LEVEL).otherwise(0)).checkpoint()

    sizes = first.groupBy(kind, "cell").agg(F.count(F.lit(1)).alias("n"))
    place = [kind, "level", "_cy", "_cx"]
    full = _at_levels(sizes).groupBy(place).agg(F.sum("n").alias("n")).where(F.col("n") >= k).drop("n")
    homes = _at_levels(spots.select(kind, "cell", "least").distinct()).where("level >= least")
    levels = homes.join(full, place, "left_semi").groupBy(kind, "cell", "least").agg(F.min("level").alias("level"))
    searching = spots.join(levels, [kind, "cell", "least"], "left").withColumn("level", F.coalesce("level", F.lit(LEVELS)))
    home = [kind, "level", "home_cy", "home_cx"]
    searching = searching.select(kind, "level", *(x.alias(f"home{y}") for x, y in zip(_above(F.col("level") + SHARED), ("_cy", "_cx"))), *_POSITION)
    # Each position reaches dozens of cells, so that small rows still need many tasks.
    spread = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searching = searching.repartition(spread, kind, *_POSITION).checkpoint()
    # Positions close together search nearly the same cells, whose points therefore travel once for all of them.
    searched = searching.select(*home, F.explode(_searched(F.col("level"))).alias("at")).distinct()
    searched = searched.select(*home, F.col("at.cy").alias("_cy"), F.col("at.cx").alias("_cx"))
    around = searched.join(_at_levels(first), place).select(*(F.col(x).alias(f"of_{x}") for x in home), "id", *_POSITION, *further)

    point = T.StructType([first.schema[x] for x in ("id", *_POSITION, *further)])
    schema = T.StructType([*(searching.schema[x] for x in (kind, *_POSITION)), T.StructField("near", T.ArrayType(point))])
    near = searching.groupBy(home).cogroup(around.groupBy([f"of_{x}" for x in home])).applyInArrow(_nearest(k, kind, point.names), schema)
    distance = F.transform("near", lambda x: F.struct(
        haversine_km(F.col("latitude"), F.col("longitude"), x["latitude"], x["longitude"]).alias("distance_km"), x["id"].alias("id"), *(x[y].alias(y) for y in further)))
    return near.withColumn("near", F.slice(F.array_sort(distance), 1, k))


def _nearest(k: int, kind: str, names: list[str]):
    """A function that lists, for each position of a cell, the ``k`` nearest points around and those as far as the last of them."""

    def radians(table: pa.Table) -> list[np.ndarray]:
        return [np.radians(table.column(x).to_numpy()) for x in _POSITION]

    def run(spots: pa.Table, around: pa.Table) -> pa.Table:
        points = around.select(names).combine_chunks()
        lat, lon = radians(points)
        rows, sizes = [np.empty(0, "int64")], [np.zeros(1, "int64")]
        step = max(1, PAIRS_AT_ONCE // max(1, len(lat)))
        own_lat, own_lon = radians(spots)
        for at in range(0, len(own_lat), step):
            y, x = own_lat[at:at + step, None], own_lon[at:at + step, None]
            # Grows with the distance, which is computed for the few points that stay.
            far = np.sin((lat - y) / 2) ** 2 + np.cos(y) * np.cos(lat) * np.sin((lon - x) / 2) ** 2
            last = np.partition(far, k - 1, axis=1)[:, k - 1:k] if len(lat) > k else np.full((len(y), 1), np.inf)
            near = far <= last * (1 + 1e-9) + 1e-18
            rows.append(np.nonzero(near)[1])
            sizes.append(near.sum(axis=1))
        chosen = points.take(pa.array(np.concatenate(rows))).to_struct_array()
        chosen = pa.concat_arrays(chosen.chunks) if chosen.num_chunks else pa.array([], chosen.type)
        near = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype("int32")), chosen)
        found = spots.select([kind, *_POSITION]).append_column("near", near)
        return found.filter(pc.greater(pc.list_value_length(near), 0))

    return run
