"""Join helpers that keep broadcasts behind an explicit size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its rows as text, that a job broadcasts without asking the planner.
BROADCAST_BYTES = 128 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Bytes of all rows as text. Every partition adds up its own; only the sums move."""
    return df.agg(F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0))).first()[0]


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` for a shuffle join.

    Beyond the bound the join stays a shuffle join on its keys; adaptive query
    execution then splits skewed partitions instead of one task taking them.
    """
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df
