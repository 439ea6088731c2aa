"""Keyed upserts from streaming micro-batches into a plain Parquet table.

Each micro-batch writes the rows it changed into its own ``batch_id=<n>``
folder. A batch replayed after a failure adds the same rows to that folder
again, which readers don't notice: they keep one row per key, of the newest
batch. The streaming state itself lives in the query's checkpoint.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(table: str):
    """A ``foreachBatch`` function that stores each batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table}/updates/batch_id={batch_id}")

    return write


def read_upserted(spark: SparkSession, table: str, keys: list[str], empty: DataFrame) -> DataFrame:
    """The table as of the newest batch: one row per key.

    ``empty`` gives the schema when no batch has been written yet.
    """
    try:
        rows = spark.read.parquet(f"{table}/updates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty.limit(0)
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select("_r.*").select(*empty.columns)
