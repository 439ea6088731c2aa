"""Connected components of an undirected graph held as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once, as (src, dst) with src > dst; self loops dropped."""
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest of itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))
    moved = both.join(smallest, "src").where(F.col("dst") > F.col("src"))
    return _undirected(moved.select(F.col("dst").alias("src"), F.col("_m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are handed to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = edges.join(smallest, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return _undirected(moved.unionByName(smallest.select("src", F.col("_m").alias("dst"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour, which has none."""
    centres = edges.select(F.col("src").alias("dst")).distinct()
    chained = edges.join(centres, "dst", "left_semi").limit(1).count()
    forked = edges.groupBy("src").count().where(F.col("count") > 1).limit(1).count()
    return chained == 0 and forked == 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id of the vertex's component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which keep the components and
    end in one star per component centred on its smallest id, within
    O(log^2 n) rounds. Every step is an aggregation per node (combined
    map-side, so a node of huge degree never gathers in one task) and a join.
    Edges are checkpointed into the session's checkpoint folder every round,
    which cuts the lineage and lets a lost executor be recovered from the last
    round rather than the start.
    """
    current = _undirected(edges.select("src", "dst")).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    ids = vertices.select("id").distinct()
    return ids.join(current, ids["id"] == current["src"], "left").select(
        "id", F.coalesce(F.col("dst"), F.col("id")).alias("component")
    )
