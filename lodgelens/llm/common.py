"""Reading the documents and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def keep(frame: DataFrame) -> DataFrame:
    """Store the rows in the shared checkpoint folder and go on from there.

    Later steps read the stored rows instead of computing them again, also
    after the loss of an executor.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


#: Bits that tell which rows may have a key: 8 MB at most.
MARKS = 1 << 26


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose bigint `key` may be among `keys`, and those where it certainly isn't.

    Only the first need a join with what belongs to the keys, so that the texts
    of the others are not shuffled. Of the first, few have no key in `keys`
    unless these are very many.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_place": F.bitmap_bit_position(bit)})
    byte = "cast(conv(hex(substring(_bits, cast(_place div 8 + 1 as int), 1)), 16, 10) as int)"
    marked = placed.join(F.broadcast(keep(marks)), "_bucket", "left").withColumn("_some", F.expr(f"coalesce({byte} & shiftleft(1, cast(_place % 8 as int)) > 0, false)"))
    return marked.where("_some").select(rows.columns), marked.where("not _some").select(rows.columns)
