"""Readers for the Parquet tables, always with a declared schema.

``data_dir`` is any Hadoop-compatible folder (local path, ``hdfs://``,
``s3a://``...) holding ``<table>.parquet``. Reading through the declared schema
keeps column pruning and filter pushdown intact: Catalyst only asks the scan for
the columns and predicates a plan uses.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar")


def read_availability_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "availability_events")


def read_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "neighbourhoods")
