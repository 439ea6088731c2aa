"""Point-in-polygon join of listing positions against neighbourhood features.

Features are cut into cells: latitude bands split into longitude columns. An
eastward ray from a point crosses only edges that span the point's latitude
and reach east of it, so for every cell a feature's bounding box overlaps the
index keeps only the feature's edges that meet the cell's band and do not lie
wholly west of the cell. Those edges decide containment exactly. A point then
equi-joins the one cell row of its position and tests the few features and
edges listed there:

* the join is an equi-join on the cell, never a nested loop or cross join;
* a point meets only features whose bounding box covers its cell, so a large
  area file (many features along one latitude) does not slow every point;
* with a small area file (the usual case: city neighbourhoods) the index is
  broadcast after a size check and labelling needs no shuffle at all;
* beyond the bound it is a shuffle join on the cell, and adaptive execution
  splits a cell that holds a large share of the points.

Containing features come back as an array sorted by ``feature_pos``, so "last
feature in file order wins" is the array's last element and one output row
stays one input row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions import geo
from lodgelens.operators.joins import BROADCAST_BYTES, size_in_bytes

# Height of one latitude band in degrees (about 1.1 km).
BAND_DEGREES = 0.01
# Width of one longitude column in degrees.
COLUMN_DEGREES = 0.05

LABEL = T.StructType(
    [
        T.StructField("feature_pos", T.LongType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("neighbourhood_group", T.StringType()),
    ]
)


def area_edges(areas: DataFrame) -> DataFrame:
    """One row per feature: labels, edge list, extent and vertex count.

    ``neighbourhood_group`` is '' when absent. Edges follow every ring of
    every polygon in order, each ring closed by a last-to-first edge; vertices
    with a coordinate of 0 are ordinary.
    """
    coords = F.col("geometry.coordinates")
    verts = geo.vertices(coords)
    lons = F.transform(verts, lambda v: F.get(v, 0))
    lats = F.transform(verts, lambda v: F.get(v, 1))
    return areas.select(
        "feature_pos",
        F.col("properties.neighbourhood").alias("neighbourhood"),
        F.coalesce(F.col("properties.neighbourhood_group"), F.lit("")).alias("neighbourhood_group"),
        geo.edges(coords).alias("edges"),
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
        F.size(verts).alias("n_vertices"),
    )


def matching_areas(edges: DataFrame, area: str) -> DataFrame:
    """Features whose name or group equals ``area`` ignoring case, untrimmed."""
    wanted = F.lower(F.lit(area))
    return edges.where(
        (F.lower(F.coalesce(F.col("neighbourhood"), F.lit(""))) == wanted)
        | (F.lower(F.col("neighbourhood_group")) == wanted)
    )


def _edge_cells(edges: DataFrame, band: float, column: float) -> DataFrame:
    e = edges.select(
        "feature_pos",
        "neighbourhood",
        "neighbourhood_group",
        "min_lon",
        "max_lon",
        F.explode("edges").alias("edge"),
    ).select(
        "feature_pos", "neighbourhood", "neighbourhood_group", "min_lon", "max_lon",
        geo.lower_end_first(F.col("edge")).alias("edge"),
    )
    # Horizontal edges and edges with a missing coordinate are never crossed.
    e = e.where(F.col("edge.y1") < F.col("edge.y2"))
    lo = F.floor(F.col("edge.y1") / band)
    hi = F.floor(F.col("edge.y2") / band)
    e = e.withColumn("band", F.explode(F.sequence(lo, hi)))
    # Columns of the feature's extent that the edge reaches: those whose west
    # boundary lies at or west of the edge's eastern end (with a small margin,
    # so rounding can only keep an edge, never drop one).
    first = F.floor(F.col("min_lon") / column)
    east = F.greatest(F.col("edge.x1"), F.col("edge.x2"))
    last = F.least(F.floor(F.col("max_lon") / column), F.floor(east / column + 1e-9) + 1)
    return e.withColumn("col", F.explode(F.sequence(first, F.greatest(first, last)))).where(
        F.col("col") <= F.floor(F.col("max_lon") / column)
    )


def area_index(
    edges: DataFrame, band: float = BAND_DEGREES, column: float = COLUMN_DEGREES
) -> tuple[DataFrame, bool]:
    """(index, small): one row per cell with its features, and whether the
    index passed the broadcast size check."""
    ec = _edge_cells(edges, band, column)
    small = size_in_bytes(ec) <= BROADCAST_BYTES
    per_feature = ec.groupBy(
        "band", "col", "feature_pos", "neighbourhood", "neighbourhood_group", "min_lon", "max_lon"
    ).agg(F.collect_list("edge").alias("edges"))
    index = per_feature.groupBy("band", "col").agg(
        F.array_sort(
            F.collect_list(
                F.struct("feature_pos", "neighbourhood", "neighbourhood_group", "min_lon", "max_lon", "edges")
            )
        ).alias("features")
    )
    return index.withColumnRenamed("band", "_area_band").withColumnRenamed("col", "_area_col"), small


def _inside(f: Column, lon: Column, lat: Column) -> Column:
    crossings = F.size(F.filter(f["edges"], lambda e: geo.crosses_eastward(e, lon, lat)))
    return (lon >= f["min_lon"]) & (lon <= f["max_lon"]) & (crossings % 2 == 1)


def with_containing(
    points: DataFrame,
    index: tuple[DataFrame, bool],
    lon: str = "longitude",
    lat: str = "latitude",
    out: str = "containing",
    band: float = BAND_DEGREES,
    column: float = COLUMN_DEGREES,
) -> DataFrame:
    """Adds ``out``: the features containing (lon, lat), by ``feature_pos``.

    Every input row is kept exactly once; a null coordinate gives [].
    """
    idx, small = index
    if small:
        idx = F.broadcast(idx)
    lon_c, lat_c = F.col(lon), F.col(lat)
    p = points.withColumn("_point_band", F.floor(lat_c / band)).withColumn("_point_col", F.floor(lon_c / column))
    on = (F.col("_point_band") == F.col("_area_band")) & (F.col("_point_col") == F.col("_area_col"))
    joined = p.join(idx, on, "left")
    inside = F.filter(F.col("features"), lambda f: _inside(f, lon_c, lat_c))
    labels = F.transform(
        inside,
        lambda f: F.struct(
            f["feature_pos"].alias("feature_pos"),
            f["neighbourhood"].alias("neighbourhood"),
            f["neighbourhood_group"].alias("neighbourhood_group"),
        ),
    )
    labels = F.coalesce(labels, F.array().cast(T.ArrayType(LABEL)))
    return joined.withColumn(out, labels).drop("_point_band", "_point_col", "_area_band", "_area_col", "features")


def with_labels(
    points: DataFrame, index: tuple[DataFrame, bool], lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Adds neighbourhood and neighbourhood_group of the last containing feature.

    '' and '' when no feature contains the point or a coordinate is null.
    """
    c = with_containing(points, index, lon, lat, "_containing")
    last = F.element_at(F.col("_containing"), -1)
    found = F.size("_containing") > 0
    return (
        c.withColumn("neighbourhood", F.when(found, F.coalesce(last["neighbourhood"], F.lit(""))).otherwise(F.lit("")))
        .withColumn("neighbourhood_group", F.when(found, last["neighbourhood_group"]).otherwise(F.lit("")))
        .drop("_containing")
    )


def distinct_points(listings: DataFrame) -> DataFrame:
    """Distinct (longitude, latitude) of rows where both are non-null."""
    return (
        listings.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .select("longitude", "latitude")
        .distinct()
    )
