"""Imports of the raw export files, as stored line by line.

Each job reads a table of lines (``listing_lines``, ``calendar_lines``,
``area_lines``) and writes the table that the other jobs read. Lines that are no
record, such as the halves of one with a line break in its text, are set aside.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.operators import spatial
from lodgelens.session import work_dir
from lodgelens.sources import text_files
from lodgelens.sources.sinks import stored
from lodgelens.sources.tables import read_table


def _import(spark: SparkSession, data_dir: str, table: str, fields: dict[str, int], width: int, output: str | None, quarantine: str | None) -> DataFrame:
    rows, short = text_files.records(read_table(spark, data_dir, f"{table}_lines"), fields, width)
    folder = work_dir(spark, f"import_{table}")
    short.write.parquet(quarantine or f"{folder}/quarantine")
    return stored(rows, output or f"{folder}/table")


def import_listing_file(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Listings from a tab-separated file, fields by position, text unchanged.

    Latitude and longitude are null where they are no decimal number. Lines with
    fewer than 82 fields go to ``quarantine``, so that rows and quarantined lines
    together are all lines after the header.
    """
    return _import(spark, data_dir, "listing", text_files.LISTING_FIELDS, text_files.LISTING_WIDTH, output, quarantine)


def import_calendar_file(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Calendar rows from the first three fields of each line; shorter lines go to ``quarantine``."""
    return _import(spark, data_dir, "calendar", text_files.CALENDAR_FIELDS, text_files.CALENDAR_WIDTH, output, quarantine)


def import_area_file(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Neighbourhoods from a GeoJSON file, in file order. A feature that is no MultiPolygon fails the job."""
    return stored(text_files.features(read_table(spark, data_dir, "area_lines")), output or work_dir(spark, "import_areas"))


def enrich_listing_file(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The listing file with two more fields, neighbourhood and group, on every line.

    For programs that read fields by position: all others stay where they are.
    The text file at ``output`` begins with the header and keeps the order of
    lines over its parts. Lines with too few fields go to ``quarantine``. The
    returned table has the number of each line written.
    """
    lines = text_files.with_fields(read_table(spark, data_dir, "listing_lines"))
    folder = work_dir(spark, "enriched_file")
    whole = F.col("is_header") | (F.size("fields") >= text_files.LISTING_WIDTH)
    lines.where(~whole).select("line_no", "line").write.parquet(quarantine or f"{folder}/quarantine")

    areas = text_files.features(read_table(spark, data_dir, "area_lines"))
    position = {x: text_files.decimal_number(F.get("fields", F.lit(text_files.LISTING_FIELDS[x]))) for x in ("latitude", "longitude")}
    points = lines.where(whole).select("line_no", "line", "is_header", *(x.alias(name) for name, x in position.items()))
    labelled = spatial.with_labels(points, spatial.area_index(spatial.area_edges(areas)))
    labels = {"neighbourhood": "neighborhood", "neighbourhood_group": "neighborhood_group"}
    added = [F.when(F.col("is_header"), F.lit(title)).otherwise(F.regexp_replace(F.coalesce(name, F.lit("")), r"[\t\r\n]", " ")) for name, title in labels.items()]
    table = stored(labelled.select("line_no", F.concat_ws("\t", "line", *added).alias("line")), f"{folder}/table")
    table.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.text(output or f"{folder}/text")
    return table


# What the imports return, in DuckDB SQL.
_LISTING_RECORDS_SQL = """
records AS (SELECT line_no, line, string_split(line, chr(9)) AS f, line_no = (SELECT min(line_no) FROM listing_lines) AS head FROM listing_lines)"""


def _number_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({field} AS DOUBLE) END"


IMPORT_LISTING_FILE_SQL = f"""WITH {_LISTING_RECORDS_SQL}
SELECT f[44] AS id, f[61] AS name, f[20] AS description, f[65] AS picture_url, {_number_sql('f[52]')} AS latitude,
       {_number_sql('f[55]')} AS longitude, f[82] AS room_type, f[3] AS amenities, f[66] AS price
FROM records WHERE NOT head AND len(f) >= 82
"""

IMPORT_CALENDAR_FILE_SQL = """
SELECT f[1] AS listing_id, f[2] AS date, f[3] AS available
FROM (SELECT string_split(line, chr(9)) AS f FROM calendar_lines WHERE line_no > (SELECT min(line_no) FROM calendar_lines))
WHERE len(f) >= 3
"""
