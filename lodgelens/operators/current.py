"""Latest-row-per-key selection for scraped listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_cols``, in order.

    Only ``columns`` of it, when given, are read and shuffled.

    Written as ``max_by`` over a struct, a declarative aggregate that Spark
    combines map-side, so a key held by a third of the rows is collapsed
    before the shuffle instead of being sorted in one task.
    """
    cols = columns or df.columns
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_row")
    )
    return picked.select("_row.*")


def current_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Per id, the listings row with the latest last_scraped, then largest scrape_id; of it, only ``columns`` if named."""
    return latest_per_key(listings, "id", ["last_scraped", "scrape_id"], columns)
