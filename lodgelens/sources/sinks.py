"""Writers for the files the jobs hand to people and map tools.

Every writer passes fields through untouched: no quoting, no escaping, no
trimming, and empty text stays empty. Ranked outputs are small (at most k
rows) and go to one part file in rank order; table outputs are written in
parallel, one part file per task. A path that already exists is left alone and
the write fails, unless ``mode`` says otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_TEXT_OPTIONS = {
    "quote": "",
    "escapeQuotes": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _raw_writer(df: DataFrame, sep: str, header: bool, mode: str):
    return df.write.mode(mode).options(**RAW_TEXT_OPTIONS).option("sep", sep).option(
        "header", "true" if header else "false"
    )


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Writes ``df`` as a Parquet table and returns that table, so that nothing is computed again."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_ranked(df: DataFrame, path: str, columns: list[str], sep: str, mode: str = "errorifexists") -> None:
    """One part file of ``columns`` in ``rank`` order, no header."""
    ordered = df.coalesce(1).sortWithinPartitions("rank").select(*columns)
    _raw_writer(ordered, sep, False, mode).csv(path)


def write_keywords(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``term,score`` lines in rank order, comma-separated, as one file."""
    write_ranked(df, path, ["term", "score"], ",", mode)


def write_alternatives(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``id, name, common_count, distance_km, price`` tab-separated, one file."""
    write_ranked(df, path, ["id", "name", "common_count", "distance_km", "price"], "\t", mode)


def write_table_tsv(df: DataFrame, path: str, header_names: list[str] | None = None, mode: str = "errorifexists") -> None:
    """A tab-separated table with a header line, written in parallel.

    ``header_names`` renames the columns for the header only, so a map tool
    sees its own spelling while the DataFrame keeps plain names.
    """
    out = df
    if header_names is not None:
        out = df.select(*[F.col(c).alias(h) for c, h in zip(df.columns, header_names)])
    _raw_writer(out, "\t", True, mode).csv(path)


def write_single_tsv(df: DataFrame, path: str, header_names: list[str] | None = None, mode: str = "errorifexists") -> None:
    """As ``write_table_tsv`` but as one part file, for small map layers."""
    write_table_tsv(df.coalesce(1), path, header_names, mode)
