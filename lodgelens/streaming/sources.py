"""Streaming reads of the tables: a landing folder, or one file of it."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.sources import schemas
from lodgelens.sources.tables import table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder: the files Spark lists under it are not the path itself."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    first = spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    return not first or not first[0].path.rstrip("/").endswith("/" + name)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet`` read as a stream with the declared schema.

    A folder is the usual landing zone: every new file in it is a new piece of
    the stream. A single file is read through its folder with a name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
