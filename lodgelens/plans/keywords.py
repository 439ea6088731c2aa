"""Keyword jobs: the words that characterise a listing or an area.

Each job reads the listings (and, for areas, the neighbourhood features),
scores terms by unlogged TF-IDF against every listings row and returns the
100 best as ``(rank, term, score)``. The ranked ``term,score`` lines are also
written as one file: to ``output``, or else to a fresh work folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import logging

from lodgelens.operators import spatial
from lodgelens.operators.current import current_listings
from lodgelens.operators.keywords import (
    corpus_size,
    document_frequency as df_of_terms,
    keyed_keywords,
    selection_keywords,
    term_counts,
    with_tokens,
)
from lodgelens.operators.similarity import nearest_texts
from lodgelens.plans import defaults
from lodgelens.plans.neighbourhoods import CONTAINMENT_SQL, label_listings, neighbourhood_index
from lodgelens.plans.sql_text import CURRENT_LISTINGS_SQL
from lodgelens.session import checkpoint_root, work_dir
from lodgelens.sources.schemas import LISTINGS
from lodgelens.sources.sinks import stored, write_keywords
from lodgelens.sources.tables import read_listings

log = logging.getLogger(__name__)


def _finish(result: DataFrame, output: str | None) -> DataFrame:
    folder = work_dir(result.sparkSession, "keywords")
    ranked = stored(result, f"{folder}/table")
    write_keywords(ranked, output or f"{folder}/ranked")
    return ranked


def keywords_of_listing(docs: DataFrame, listing_id: str, k: int = 100) -> DataFrame:
    """Top terms of the rows whose id equals ``listing_id`` ignoring case."""
    docs = with_tokens(docs)
    selected = docs.where(F.lower(F.col("id")) == F.lower(F.lit(listing_id)))
    return selection_keywords(docs, selected, k)


def listing_keywords(
    spark: SparkSession,
    data_dir: str,
    listing_id: str = defaults.LISTING_ID,
    k: int = defaults.KEYWORDS_K,
    output: str | None = None,
) -> DataFrame:
    """The k words that best characterise one listing against all listings."""
    docs = read_listings(spark, data_dir).select("id", "description")
    return _finish(keywords_of_listing(docs, listing_id, k), output)


def keywords_inside(listings: DataFrame, index, k: int = 100) -> DataFrame:
    """Top terms of the rows that lie in any feature of ``index``."""
    inside = spatial.with_containing(listings, index).where(F.size("containing") > 0)
    return selection_keywords(with_tokens(listings), with_tokens(inside), k)


def area_keywords(
    spark: SparkSession,
    data_dir: str,
    area: str = defaults.AREA,
    k: int = defaults.KEYWORDS_K,
    output: str | None = None,
) -> DataFrame:
    """Top words of the listings inside any feature named ``area`` (name or group).

    Membership comes from the geometry of the matching features only, so a
    listing in two overlapping matching features counts once, and one that a
    later non-matching feature also contains still counts.
    """
    listings = read_listings(spark, data_dir).select("id", "description", "longitude", "latitude")
    return _finish(keywords_inside(listings, neighbourhood_index(spark, data_dir, area), k), output)


def write_enriched(spark: SparkSession, data_dir: str, path: str) -> str:
    """Writes the labelled listings table (Parquet) and returns its path.

    Parquet keeps descriptions that hold tabs and newlines intact, which a
    line-based text file cannot.
    """
    labelled = label_listings(read_listings(spark, data_dir), neighbourhood_index(spark, data_dir))
    labelled.write.parquet(path)
    return path


ENRICHED = T.StructType(
    LISTINGS.fields + [T.StructField("neighbourhood", T.StringType()), T.StructField("neighbourhood_group", T.StringType())]
)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENRICHED).parquet(path)


def keywords_of_labelled_area(enriched: DataFrame, area: str, k: int = 100) -> tuple[DataFrame, DataFrame]:
    """(keywords, selected rows) of rows labelled ``area`` as name or group."""
    docs = with_tokens(enriched.select("id", "description", "neighbourhood", "neighbourhood_group"))
    wanted = F.lower(F.lit(area))
    selected = docs.where(
        (F.lower(F.col("neighbourhood")) == wanted) | (F.lower(F.col("neighbourhood_group")) == wanted)
    )
    return selection_keywords(docs, selected, k), selected


def labeled_area_keywords(
    spark: SparkSession,
    data_dir: str,
    area: str = defaults.AREA,
    k: int = defaults.KEYWORDS_K,
    enriched_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Top words of the listings the enrichment job labelled ``area``.

    Reads the enriched table (written first when no path is given) and logs
    how many rows the label selects.
    """
    path = enriched_path or write_enriched(spark, data_dir, work_dir(spark, "enriched"))
    result, selected = keywords_of_labelled_area(read_enriched(spark, path), area, k)
    log.info("listings labelled %r: %d", area, selected.count())
    return _finish(result, output)


def enriched_listing_keywords(
    spark: SparkSession,
    data_dir: str,
    listing_id: str = defaults.LISTING_ID,
    k: int = defaults.KEYWORDS_K,
    enriched_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Top words of one listing, read from the enriched table."""
    path = enriched_path or write_enriched(spark, data_dir, work_dir(spark, "enriched"))
    docs = read_enriched(spark, path).select("id", "description")
    return _finish(keywords_of_listing(docs, listing_id, k), output)


def all_listing_keywords(spark: SparkSession, data_dir: str, k: int = defaults.KEYWORDS_K) -> DataFrame:
    """Top words of every listing key (id lower-cased) in one batch."""
    docs = with_tokens(read_listings(spark, data_dir).select("id", "description"))
    keyed = docs.withColumn("listing_key", F.lower("id"))
    return keyed_keywords(docs, keyed, "listing_key", k)


def similar_listings(spark: SparkSession, data_dir: str, k: int = 10, least: float = 0.1) -> DataFrame:
    """The ``k`` other listings whose descriptions are most like each current listing's.

    Words weigh what the keyword jobs score them within current listings.
    Similarities below ``least`` say little and are left out.
    """
    checkpoint_root(spark)
    current = current_listings(read_listings(spark, data_dir), "id", "description")
    return nearest_texts(with_tokens(current), k, least)


def _labelled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_listings(spark, data_dir).select("id", "description", "price", "longitude", "latitude")
    return with_tokens(label_listings(listings, neighbourhood_index(spark, data_dir)))


def all_neighbourhood_keywords(spark: SparkSession, data_dir: str, k: int = defaults.KEYWORDS_K) -> DataFrame:
    """Top words of every neighbourhood label (lower-cased), in one batch."""
    docs = _labelled_docs(spark, data_dir)
    areas = docs.where(F.col("neighbourhood") != "").withColumn("area", F.lower("neighbourhood"))
    return keyed_keywords(docs, areas, "area", k)


def all_group_keywords(spark: SparkSession, data_dir: str, k: int = defaults.KEYWORDS_K) -> DataFrame:
    """Top words of every neighbourhood group label (lower-cased), in one batch."""
    docs = _labelled_docs(spark, data_dir)
    areas = docs.where(F.col("neighbourhood_group") != "").withColumn("area", F.lower("neighbourhood_group"))
    return keyed_keywords(docs, areas, "area", k)


def listing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listings row's word tokens, as all keyword jobs see them."""
    docs = with_tokens(read_listings(spark, data_dir).select("id", "scrape_id", "description"))
    return docs.select("id", "scrape_id", "tokens", F.size("tokens").alias("n_tokens"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows containing each term, its occurrences and the corpus size.

    Both aggregates are hash-partitioned on the term, so joining them needs
    no further shuffle.
    """
    docs = with_tokens(read_listings(spark, data_dir).select("description"))
    counts = term_counts(docs)
    return df_of_terms(docs).join(counts, "term").select(
        "term", "doc_freq", "term_count", corpus_size(docs).alias("n_docs")
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tokens, distinct words, token-less rows and distinct ids."""
    docs = with_tokens(read_listings(spark, data_dir).select("id", "description"))
    n_terms = docs.select(F.explode("tokens").alias("term")).agg(F.countDistinct("term")).scalar()
    return docs.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.when(F.size("tokens") == 0, F.lit(1))).alias("empty_docs"),
        F.countDistinct("id").alias("distinct_ids"),
    ).select("n_docs", "n_tokens", n_terms.alias("n_terms"), "empty_docs", "distinct_ids")


def area_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term occurrences per (neighbourhood, group) label, with the label's totals."""
    docs = _labelled_docs(spark, data_dir)
    keys = ["neighbourhood", "neighbourhood_group"]
    counts = term_counts(docs, keys)
    totals = docs.groupBy(*keys).agg(
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("total_terms"),
        F.count(F.lit(1)).alias("listings"),
    )
    return counts.join(totals, keys).select(*keys, "term", "term_count", "total_terms", "listings")


def term_search(spark: SparkSession, data_dir: str, term: str = defaults.TERM) -> DataFrame:
    """Rows whose tokens contain ``term`` (tokenised the same way), with its tf."""
    from lodgelens.functions.text import tokens

    wanted = tokens(F.lit(term))
    docs = with_tokens(read_listings(spark, data_dir).select("id", "scrape_id", "description"))
    hits = F.size(F.filter("tokens", lambda t: t == F.get(wanted, 0)))
    found = docs.where((F.size(wanted) == 1) & F.array_contains("tokens", F.get(wanted, 0)))
    return found.select(
        "id",
        "scrape_id",
        hits.alias("occurrences"),
        F.size("tokens").alias("n_tokens"),
        (hits.cast("double") / F.size("tokens").cast("double")).alias("tf"),
    )


# Terms that the frequent-items sketch tracks. With about a hundred words a row
# this finds every term whose document frequency differs from the k-th by more
# than 0.001 * N.
TRACKED_TERMS = 1 << 19


def approx_document_frequency_top(
    spark: SparkSession, data_dir: str, k: int = 1000, tracked: int = TRACKED_TERMS
) -> DataFrame:
    """The k terms in the most rows, with their document frequency.

    A sketch of bounded size over all rows proposes twice as many terms; only
    these are then counted, so no aggregation covers the whole vocabulary.
    """
    docs = with_tokens(read_listings(spark, data_dir).select("description"))
    terms = docs.select(F.explode(F.array_distinct("tokens")).alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {2 * k}, {tracked})").alias("top"))
    proposed = top.select(F.explode("top.item").alias("term"))
    counted = df_of_terms(docs, proposed).withColumnRenamed("doc_freq", "doc_freq_estimate")
    return counted.orderBy(F.col("doc_freq_estimate").desc(), F.col("term").desc()).limit(k)


def approx_distinct_terms_by_area(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Vocabulary size of each label's listings by HyperLogLog++, plus exact row counts.

    One aggregation: each row explodes its tokens with positions, the first
    position (or the null of a token-less row) counts the listing once.
    """
    docs = _labelled_docs(spark, data_dir)
    exploded = docs.select("neighbourhood", "neighbourhood_group", F.posexplode_outer("tokens").alias("pos", "term"))
    return exploded.groupBy("neighbourhood", "neighbourhood_group").agg(
        F.approx_count_distinct("term", rsd).alias("distinct_terms_estimate"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("listings"),
    )


# DuckDB statement of the tokenizer; 'İ' is mapped first because DuckDB's
# lower() maps it to a plain 'i' where full Unicode case mapping gives 'i̇'.
TOKENS_SQL = """list_filter(string_split(regexp_replace(lower(replace(coalesce(description, ''), 'İ', 'i̇')),
                                         '[,.!?:)(/"]', ' ', 'g'), ' '), lambda x: x <> '')"""

# Labelled listings with tokens: the enriched table as DuckDB sees it.
LABELLED_DOCS_SQL = CONTAINMENT_SQL + f""",
labels AS (
  SELECT longitude, latitude, arg_max(coalesce(neighbourhood, ''), feature_pos) AS neighbourhood,
         arg_max(neighbourhood_group, feature_pos) AS neighbourhood_group
  FROM contains GROUP BY longitude, latitude),
docs AS (
  SELECT l.id, l.scrape_id, {TOKENS_SQL} AS tokens,
         coalesce(b.neighbourhood, '') AS neighbourhood, coalesce(b.neighbourhood_group, '') AS neighbourhood_group
  FROM listings l LEFT JOIN labels b ON l.longitude = b.longitude AND l.latitude = b.latitude)"""

# Scores and top 100 of (key, term) counts in ``counts`` against ``docs``.
KEYED_SCORES_SQL = """
totals AS (SELECT key, sum(term_count) AS total_terms FROM counts GROUP BY key),
n AS (SELECT count(*) AS n_docs FROM docs),
df AS (SELECT term, count(*) AS doc_freq
       FROM (SELECT unnest(list_distinct(tokens)) AS term FROM docs) GROUP BY term),
scored AS (
  SELECT c.key, c.term,
         (CAST(c.term_count AS DOUBLE) / CAST(t.total_terms AS DOUBLE))
           * (CAST(n.n_docs AS DOUBLE) / CAST(d.doc_freq AS DOUBLE)) AS score
  FROM counts c JOIN df d ON c.term = d.term JOIN totals t ON c.key = t.key, n),
ranked AS (
  SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, term DESC) AS INTEGER) AS rank,
         term, score FROM scored)
"""

AREA_KEYWORDS_SQL = "WITH " + CONTAINMENT_SQL + f""",
docs AS (SELECT id, longitude, latitude, {TOKENS_SQL} AS tokens FROM listings),
sel AS (
  SELECT d.tokens FROM docs d
  WHERE EXISTS (SELECT 1 FROM contains c
                WHERE c.longitude = d.longitude AND c.latitude = d.latitude
                  AND (lower(coalesce(c.neighbourhood, '')) = lower('Eastmoor')
                       OR lower(c.neighbourhood_group) = lower('Eastmoor')))),
counts AS (SELECT 1 AS key, term, count(*) AS term_count
           FROM (SELECT unnest(tokens) AS term FROM sel) GROUP BY term),
""" + KEYED_SCORES_SQL + """
SELECT rank, term, score FROM ranked WHERE rank <= 100
"""

LABELED_AREA_KEYWORDS_SQL = "WITH " + LABELLED_DOCS_SQL + """,
counts AS (SELECT 1 AS key, term, count(*) AS term_count
           FROM (SELECT unnest(tokens) AS term FROM docs
                 WHERE lower(neighbourhood) = lower('Eastmoor') OR lower(neighbourhood_group) = lower('Eastmoor'))
           GROUP BY term),
""" + KEYED_SCORES_SQL + """
SELECT rank, term, score FROM ranked WHERE rank <= 100
"""

ALL_LISTING_KEYWORDS_SQL = f"""
WITH docs AS (SELECT id, {TOKENS_SQL} AS tokens FROM listings),
counts AS (SELECT key, term, count(*) AS term_count
           FROM (SELECT lower(replace(id, 'İ', 'i̇')) AS key, unnest(tokens) AS term FROM docs) GROUP BY ALL),
""" + KEYED_SCORES_SQL + """
SELECT key AS listing_key, rank, term, score FROM ranked WHERE rank <= 100
"""

ALL_NEIGHBOURHOOD_KEYWORDS_SQL = "WITH " + LABELLED_DOCS_SQL + """,
counts AS (SELECT key, term, count(*) AS term_count
           FROM (SELECT lower(replace(neighbourhood, 'İ', 'i̇')) AS key, unnest(tokens) AS term FROM docs
                 WHERE neighbourhood <> '') GROUP BY ALL),
""" + KEYED_SCORES_SQL + """
SELECT key AS area, rank, term, score FROM ranked WHERE rank <= 100
"""

ALL_GROUP_KEYWORDS_SQL = "WITH " + LABELLED_DOCS_SQL + """,
counts AS (SELECT key, term, count(*) AS term_count
           FROM (SELECT lower(replace(neighbourhood_group, 'İ', 'i̇')) AS key, unnest(tokens) AS term FROM docs
                 WHERE neighbourhood_group <> '') GROUP BY ALL),
""" + KEYED_SCORES_SQL + """
SELECT key AS area, rank, term, score FROM ranked WHERE rank <= 100
"""

LISTING_TOKENS_SQL = f"""
SELECT id, scrape_id, {TOKENS_SQL} AS tokens, CAST(len({TOKENS_SQL}) AS INTEGER) AS n_tokens FROM listings
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH docs AS (SELECT {TOKENS_SQL} AS tokens FROM listings),
tc AS (SELECT term, count(*) AS term_count FROM (SELECT unnest(tokens) AS term FROM docs) GROUP BY term),
df AS (SELECT term, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(tokens)) AS term FROM docs) GROUP BY term)
SELECT term, doc_freq, term_count, (SELECT count(*) FROM docs) AS n_docs FROM df JOIN tc USING (term)
"""

CORPUS_STATS_SQL = f"""
WITH docs AS (SELECT id, {TOKENS_SQL} AS tokens FROM listings)
SELECT count(*) AS n_docs, CAST(coalesce(sum(len(tokens)), 0) AS BIGINT) AS n_tokens,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM docs)) AS n_terms,
       count(*) FILTER (WHERE len(tokens) = 0) AS empty_docs, count(DISTINCT id) AS distinct_ids
FROM docs
"""

AREA_TERM_COUNTS_SQL = "WITH " + LABELLED_DOCS_SQL + """,
totals AS (SELECT neighbourhood, neighbourhood_group, CAST(sum(len(tokens)) AS BIGINT) AS total_terms,
                  count(*) AS listings FROM docs GROUP BY ALL)
SELECT neighbourhood, neighbourhood_group, term, count(*) AS term_count,
       any_value(total_terms) AS total_terms, any_value(listings) AS listings
FROM (SELECT neighbourhood, neighbourhood_group, unnest(tokens) AS term FROM docs)
JOIN totals USING (neighbourhood, neighbourhood_group)
GROUP BY neighbourhood, neighbourhood_group, term
"""

TERM_SEARCH_SQL = f"""
WITH docs AS (SELECT id, scrape_id, {TOKENS_SQL} AS tokens FROM listings)
SELECT id, scrape_id, CAST(len(list_filter(tokens, lambda t: t = 'quiet')) AS INTEGER) AS occurrences,
       CAST(len(tokens) AS INTEGER) AS n_tokens,
       len(list_filter(tokens, lambda t: t = 'quiet')) / len(tokens) AS tf
FROM docs WHERE list_contains(tokens, 'quiet')
"""

LISTING_KEYWORDS_SQL = """
WITH docs AS (
  SELECT id,
         list_filter(string_split(regexp_replace(lower(replace(coalesce(description, ''), 'İ', 'i̇')),
                                                 '[,.!?:)(/"]', ' ', 'g'), ' '), lambda x: x <> '') AS tokens
  FROM listings),
sel AS (SELECT unnest(tokens) AS term FROM docs WHERE lower(id) = lower('880451')),
counts AS (SELECT term, count(*) AS term_count FROM sel GROUP BY term),
total AS (SELECT sum(term_count) AS total_terms FROM counts),
n AS (SELECT count(*) AS n_docs FROM docs),
df AS (SELECT term, count(*) AS doc_freq
       FROM (SELECT unnest(list_distinct(tokens)) AS term FROM docs) GROUP BY term),
scored AS (
  SELECT c.term,
         (CAST(c.term_count AS DOUBLE) / CAST(t.total_terms AS DOUBLE))
           * (CAST(n.n_docs AS DOUBLE) / CAST(d.doc_freq AS DOUBLE)) AS score
  FROM counts c JOIN df d ON c.term = d.term, total t, n)
SELECT CAST(row_number() OVER (ORDER BY score DESC, term DESC) AS INTEGER) AS rank, term, score
FROM scored ORDER BY score DESC, term DESC LIMIT 100
"""

SIMILAR_LISTINGS_SQL = "WITH " + CURRENT_LISTINGS_SQL + f""",
docs AS (SELECT id, {TOKENS_SQL} AS tokens FROM current),
df AS (SELECT term, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(tokens)) AS term FROM docs) GROUP BY term),
counts AS (SELECT id, term, count(*) AS n, any_value(total) AS total
           FROM (SELECT id, len(tokens) AS total, unnest(tokens) AS term FROM docs) GROUP BY id, term),
weights AS (SELECT id, term, (CAST(n AS DOUBLE) / total) * (CAST((SELECT count(*) FROM docs) AS DOUBLE) / doc_freq) AS w
            FROM counts JOIN df USING (term)),
units AS (SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS w FROM weights),
pairs AS (SELECT a.id, b.id AS similar_id, sum(a.w * b.w) AS similarity
          FROM units a JOIN units b ON a.term = b.term AND a.id <> b.id GROUP BY ALL),
ranked AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY round(similarity, 12) DESC, similar_id) AS INTEGER) AS rank,
                  similar_id, similarity FROM pairs WHERE similarity >= 0.1)
SELECT * FROM ranked WHERE rank <= 10
"""
