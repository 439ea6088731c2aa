"""Raw export files as rows: tab-separated listings and calendar, and a GeoJSON
file of neighbourhoods.

All work starts from a table of lines (line_no, line), ``text_lines`` of a file
or a stored one. The tab-separated files are not quoted and have no names to
rely on: fields are found by position, and the first line is a header.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.operators.sequences import sums_before
from lodgelens.session import checkpoint_root
from lodgelens.sources import schemas
from lodgelens.sources.tables import table_path

#: Fields of the listing file by position, counted from 0, and how many a line has at least.
LISTING_FIELDS = {"id": 43, "name": 60, "description": 19, "picture_url": 64, "latitude": 51, "longitude": 54, "room_type": 81, "amenities": 2, "price": 65}
LISTING_WIDTH = 82
CALENDAR_FIELDS = {"listing_id": 0, "date": 1, "available": 2}
CALENDAR_WIDTH = 3
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]')


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of one text file; line_no grows along the file, with gaps."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spark.read.text(path).select((F.col("_metadata.file_block_start") + row).alias("line_no"), F.col("value").alias("line"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields``, the pieces between tabs, and ``is_header``, true for the first line."""
    first = lines.agg(F.min("line_no")).scalar()
    return lines.withColumns({"fields": F.split("line", "\t", -1), "is_header": F.col("line_no") == first})


def decimal_number(text: Column) -> Column:
    """Text as a double; null unless it is a decimal number."""
    return F.when(text.rlike(DECIMAL), text.cast("double"))


def records(lines: DataFrame, positions: dict[str, int], width: int) -> tuple[DataFrame, DataFrame]:
    """The named fields of each line after the header, and the lines with fewer than ``width`` fields."""
    rows = with_fields(lines).where("not is_header")
    picked = [F.get("fields", F.lit(at)) for at in positions.values()]
    picked = [decimal_number(x) if name in ("latitude", "longitude") else x for name, x in zip(positions, picked)]
    return (
        rows.where(F.size("fields") >= width).select(*(x.alias(name) for name, x in zip(positions, picked))),
        rows.where(F.size("fields") < width).select("line_no", "line"),
    )


def _parts(line: str, depth: int) -> Iterator[tuple[str | None, bool, str | None]]:
    """(root, opens, text) for what a line holds of a document's outline.

    ``depth`` is how many brackets are open where the line begins. ``root`` is an
    opening bracket or a string (after a quote) directly under the document; ``text`` is a piece
    of an entry two levels down, the first piece if ``opens``.
    """
    start, opens, free = 0, False, 0
    for token in _TOKEN.finditer(line):
        mark, at, end = token[0], token.start(), token.end()
        if depth == 2 and (loose := line[free:at].strip(" \t\r,")):
            yield None, True, loose
        free = end
        if mark[0] == '"':
            if depth == 1:
                yield '"' + json.loads(mark), False, None
            elif depth == 2:
                yield None, True, mark
        elif mark in "[{":
            depth += 1
            if depth == 2:
                yield mark, False, None
            elif depth == 3:
                start, opens = at, True
        else:
            depth -= 1
            if depth == 2:
                yield None, opens, line[start:end]
                opens = False
    if depth > 2:
        yield None, opens, line[start:]
    elif depth == 2 and (loose := line[free:].strip(" \t\r,")):
        yield None, True, loose


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(line_no, part, *x) for line_no, line, depth in batch.itertuples(index=False) for part, x in enumerate(_parts(line, int(depth)))]
        yield pd.DataFrame(found, columns=["line_no", "part", "root", "opens", "text"])


def features(lines: DataFrame) -> DataFrame:
    """Features of one GeoJSON FeatureCollection, in file order, from its lines.

    The document is cut into features where its brackets say so: each line's
    balance of brackets is summed over the lines before it, so that every task
    knows how deep its lines begin without seeing the others, and only the lines
    of one feature are put together. A feature whose geometry hasn't the lists of
    a MultiPolygon, or an entry that is no feature, fails the job.
    """
    bare = F.regexp_replace("line", STRING, "")
    balance = F.length(F.regexp_replace(bare, r"[^\[{]", "")) - F.length(F.regexp_replace(bare, r"[^\]}]", ""))
    deep = sums_before(lines.select("line_no", "line", balance.alias("depth")), ["line_no"], "depth")
    parts = deep.select("line_no", "line", "depth").mapInPandas(_outline, "line_no bigint, part int, root string, opens boolean, text string")
    checkpoint_root(lines.sparkSession)
    parts = parts.withColumn("place", F.struct("line_no", "part")).checkpoint()

    # The list is the bracket after the name "features", and ends before the next thing on its level.
    along = Window.orderBy("place")  # a document has few things on its first level
    roots = parts.where("root is not null").select("place", "root", F.lag("root").over(along).alias("name"), F.lead("place").over(along).alias("end"))
    listed = roots.where("name = '\"features' and root = '['").agg(F.max(F.struct("place", "end")).alias("x"))
    begin, end = listed.select("x.place").scalar(), listed.select("x.end").scalar()
    inside = parts.where(F.col("text").isNotNull() & (F.col("place") > begin) & (end.isNull() | (F.col("place") < end)))

    numbered = sums_before(inside.withColumn("before", F.col("opens").cast("int")), ["line_no", "part"], "before")
    whole = numbered.groupBy((F.col("before") + F.col("opens").cast("int") - 1).alias("feature_pos")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "part", "text"))), lambda x: x["text"]), "\n").alias("text"))
    read = whole.select("feature_pos", "text", F.from_json("text", schemas.GEOJSON_FEATURE, {"mode": "FAILFAST"}).alias("f"))
    geometry = F.when(F.col("f.geometry.coordinates").isNull(), F.raise_error(F.concat(F.lit("not a MultiPolygon feature: "), F.left("text", F.lit(200)))))
    return read.select("feature_pos", "f.type", "f.properties", F.coalesce(geometry.cast(schemas.AREA_GEOMETRY), F.col("f.geometry")).alias("geometry"))


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    return features(text_lines(spark, path))


def import_text_files(spark: SparkSession, data_dir: str, listings: str, calendar: str, neighbourhoods: str) -> None:
    """Writes the raw export files as the Parquet tables in ``data_dir`` that all jobs read.

    Lines with too few fields go to ``listings_quarantine`` and ``calendar_quarantine`` beside them.
    """
    for name, path, fields, width in (("listings", listings, LISTING_FIELDS, LISTING_WIDTH), ("calendar", calendar, CALENDAR_FIELDS, CALENDAR_WIDTH)):
        rows, short = records(text_lines(spark, path), fields, width)
        rows.write.parquet(table_path(data_dir, name))
        short.write.parquet(table_path(data_dir, f"{name}_quarantine"))
    read_geojson(spark, neighbourhoods).write.parquet(table_path(data_dir, "neighbourhoods"))
