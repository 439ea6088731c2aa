"""Sums and changes along an order, without gathering all rows of a key, or of a table, in one task.

A window partitioned by the key alone sorts all of a key's rows in one task,
so a key holding a large share of the rows becomes one long straggler. Here
the rows are first range-partitioned on (key, order): Spark samples the sort
keys to pick the boundaries, so a hot key is cut into contiguous pieces that
land in different partitions. Successive changes are counted inside each
piece with a window over (key, piece), and the changes across the boundary
between neighbouring pieces are added by comparing the last value of one
piece with the first value of the next. Pieces per key are at most the number
of partitions, so the stitching step is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def successive_changes(df: DataFrame, keys: list[str], order: list[str], value: str, pieces: int | None = None) -> DataFrame:
    """Per key: rows, how often ``value`` differs from the previous row by ``order``, and the last value.

    ``order`` must order the rows of a key totally (end it with a unique
    column). Null values never count as a change. Columns: the keys, rows,
    changes and last_value.
    """
    n = pieces or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(*keys, *order, value).repartitionByRange(n, *keys, *order)
    ranged = ranged.withColumn("_piece", F.spark_partition_id())
    prev = F.lag(value).over(Window.partitionBy(*keys, "_piece").orderBy(*order))
    within = ranged.withColumn("_prev", prev)
    position = F.struct(*order)
    per_piece = within.groupBy(*keys, "_piece").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("_prev") != F.col(value), F.lit(1))).alias("_changes"),
        F.min_by(value, position).alias("_first"),
        F.max_by(value, position).alias("_last"),
    )
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))
    stitched = per_piece.withColumn("_across", F.when(before != F.col("_first"), 1).otherwise(0))
    return stitched.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_changes") + F.sum("_across")).alias("changes"),
        F.max_by("_last", "_piece").alias("last_value"),
    )


def sums_before(df: DataFrame, order: list[str], value: str, width: int = 100_000) -> DataFrame:
    """``df`` with ``value`` replaced by its sum over all rows before, by ``order``.

    The first column of ``order`` is a whole number. Rows are summed within
    ranges of ``width`` of it, each range in one task, and only one total per
    range is summed along the whole table.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order[0]) / width))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(totals, "_range").withColumn(value, F.col("_offset") + F.col("_within")).select(df.columns)
