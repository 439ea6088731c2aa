"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before it wrote. The first four return documents
with their columns as they were; the last writes the token store and returns
where each document lies in it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read
from lodgelens.llm.languages import identify_documents
from lodgelens.llm.mixing import mix_sources
from lodgelens.llm.near_duplicates import near_duplicates
from lodgelens.llm.phrases import overlaps
from lodgelens.llm.token_store import token_ids
from lodgelens.operators.joins import checked_broadcast
from lodgelens.session import work_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each different row, and its column's name: ids may be null or repeat."""
    name = next(x for x in (f"row_{i}" for i in range(len(docs.columns) + 1)) if x not in docs.columns)
    return docs.withColumn(name, F.xxhash64(*docs.columns)), name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is certain; others, such as those without letters, go. Each row is judged alone, whatever its id."""
    rows, row = _numbered(docs)
    rejected = identify_documents(rows, row).where("not accepted").select(F.col("key").alias(row)).distinct()
    return rows.join(rejected, row, "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id; those without an id of their own come after all others.

    Rows that are equal in all columns are one document, which stays or goes as a whole.
    """
    rows, row = _numbered(docs)
    repeated = keep(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("again")))
    rows = rows.join(checked_broadcast(repeated), F.col("doc_id") == F.col("again"), "left")
    # Near duplicates are compared with the first of their group, which is the likeliest to be the original.
    late = F.col(row).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = rows.withColumn(row, F.when(F.col("again").isNull() & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(late)).drop("again")
    others = near_duplicates(rows, row).where(F.col(row) != F.col("component_id")).select(row).distinct()
    return rows.join(others, row, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Each row is judged alone, whatever its id."""
    rows, row = _numbered(docs)
    leaked = overlaps(rows, read(spark, data_dir, "benchmark"), row).where("n_hit > 0").select(row).distinct()
    return rows.join(leaked, row, "left_anti").select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the source weights ask for, which may be never. Rows without an id or with the same one count each."""
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = mix_sources(rows, carried=("_row",)).where("copies > 0").select("_row", F.col("copies").cast("int").alias("_copies"))
    repeated = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token store of the documents: where each one lies, and a checksum of its ids."""
    return token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", weighted_mix),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a folder; what each returns is written and read again."""
    docs, folder = read(spark, data_dir, "documents"), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
