"""Word counts of current listings, kept up to date as listings are scraped again.

A version of the statistics is a folder with two tables: ``listings``, each
current listing's scrape and words, and ``terms``, the sums over them. A merge
takes a batch of scrape rows, finds the listings that it renews, takes their old
words off the sums and puts the new ones on. Other listings are not read again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.text import tokens
from lodgelens.operators.current import current_listings
from lodgelens.plans.keywords import TOKENS_SQL
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL
from lodgelens.session import work_dir
from lodgelens.sources.tables import read_listings

WORDS = "array<struct<term:string,n:bigint>>"
LISTING_WORDS = f"id string, last_scraped timestamp, scrape_id bigint, words {WORDS}"
TERM_SUMS = "term string, doc_freq bigint, term_count bigint"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once per row, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def with_words(listings: DataFrame) -> DataFrame:
    """The rows with ``words``, each listing's distinct tokens with their number, in place of the description.

    Equal tokens are neighbours once sorted, so that each row is counted by itself and no token is shuffled.
    """
    ordered = F.sort_array(tokens("description"))

    def counted(words: Column) -> Column:
        starts = F.filter(F.transform(words, lambda x, i: F.when((i == 0) | (x != F.get(words, i - 1)), i)), lambda i: i.isNotNull())
        ends = lambda at: F.transform(at, lambda i, k: F.struct(F.get(words, i).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(words)) - i).cast("bigint").alias("n")))
        return _once(starts, ends)

    return listings.withColumn("words", _once(ordered, counted).cast(WORDS)).drop("description")


def renewed(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The listings of a batch that are new or scraped later than the stored ones, with their words and ``old_words``."""
    newest = current_listings(batch, "id", "last_scraped", "scrape_id", "description")
    old = stored.select("id", F.struct("last_scraped", "scrape_id").alias("_version"), F.col("words").alias("old_words"))
    joined = newest.join(old, "id", "left")
    later = F.col("_version").isNull() | (F.struct("last_scraped", "scrape_id") > F.col("_version"))
    return with_words(joined.where(later)).select("id", "last_scraped", "scrape_id", "words", "old_words")


def _sums(words: Column, sign: int) -> list[Column]:
    return [F.explode(words).alias("w"), F.lit(sign).cast("bigint").alias("sign")]


def merge_term_statistics(spark: SparkSession, batch: DataFrame, output: str, previous: str | None = None) -> DataFrame:
    """Writes the statistics after ``batch`` to ``output`` and returns (term, doc_freq, term_count, n_docs).

    ``previous`` is the version to start from, which stays as it is. Merging in
    any order, in pieces or twice gives the same sums.
    """
    stored = spark.read.schema(LISTING_WORDS).parquet(f"{previous}/listings") if previous else spark.createDataFrame([], LISTING_WORDS)
    sums = spark.read.schema(TERM_SUMS).parquet(f"{previous}/terms") if previous else spark.createDataFrame([], TERM_SUMS)
    renewed(batch, stored).write.parquet(f"{output}/renewed")
    changed = spark.read.schema(f"{LISTING_WORDS}, old_words {WORDS}").parquet(f"{output}/renewed")

    moved = changed.select(*_sums(F.col("words"), 1)).union(changed.select(*_sums(F.col("old_words"), -1)))
    moved = moved.select("w.term", F.col("sign").alias("doc_freq"), (F.col("sign") * F.col("w.n")).alias("term_count"))
    total = sums.union(moved).groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("term_count").alias("term_count"))
    total.where("doc_freq > 0").write.parquet(f"{output}/terms")
    kept = stored.join(changed.select("id"), "id", "left_anti")
    kept.unionByName(changed.drop("old_words")).write.parquet(f"{output}/listings")

    n_docs = spark.read.schema(LISTING_WORDS).parquet(f"{output}/listings").agg(F.count(F.lit(1))).scalar()
    return spark.read.schema(TERM_SUMS).parquet(f"{output}/terms").withColumn("n_docs", n_docs)


def incremental_document_frequency(spark: SparkSession, data_dir: str, output: str | None = None, previous: str | None = None) -> DataFrame:
    """Merges the scrape rows in ``data_dir`` into the word counts of current listings.

    ``previous`` is the last version's folder, none to begin with. The new
    version goes to ``output``, or else to a fresh work folder.
    """
    return merge_term_statistics(spark, read_listings(spark, data_dir), output or work_dir(spark, "term_statistics"), previous)


INCREMENTAL_DOCUMENT_FREQUENCY_SQL = "WITH " + CURRENT_LISTINGS_SQL + f""",
docs AS (SELECT id, {TOKENS_SQL} AS tokens FROM current)
SELECT term, count(DISTINCT id) AS doc_freq, count(*) AS term_count, (SELECT count(*) FROM docs) AS n_docs
FROM (SELECT id, unnest(tokens) AS term FROM docs) GROUP BY term
"""
