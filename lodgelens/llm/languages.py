"""Language of texts, by adding up independent pieces of evidence.

The text speaks through the likelihood of its letter triples. What its markup
declares and how its address ends are believed as far as texts with the same
value bear them out. The host gives the prior: its own languages, smoothed with
those of its domain, and these with those of the whole collection. All of it is
counted by grouped aggregations over the collection itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read
from lodgelens.llm.words import Texts, map_texts, pieces, running

#: Labelled texts of each language that the likelihoods are fitted on, at most.
TRAINING_ROWS = 1_000
#: Cells that letter triples are counted in.
CELLS = 1 << 15
#: Triples that a text's evidence counts as, at most; those of a text depend on each other.
EVIDENCE = 60
#: Texts' worth of the wider group's languages in those of a host or domain.
SMOOTHING = 10.0
#: Posterior probability from which a language is accepted.
SURE = 0.5


_LETTERS = np.array([x >= 128 or chr(x).isalpha() for x in range(256)])


def _triples(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the byte triples with a letter in the middle, and the number before each text."""
    data = texts.lower().data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    middle = np.zeros(len(data), bool)
    middle[1:-1] = letter[1:-1]
    ends = texts.bounds[1:-1]
    middle[ends[(ends > 0) & (ends < len(data))]] = False
    middle[ends[ends > 0] - 1] = False
    at = np.flatnonzero(middle)
    code = (data[at - 1] << np.uint32(16)) | (data[at] << np.uint32(8)) | data[at + 1]
    return ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64), running(middle)[texts.bounds]


def fit_likelihoods(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each cell in each of them, from rows (language, text) of a bounded sample."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch.column("text")):
                cells, bounds = _triples(piece)
                for i, language in enumerate(batch.column("language").slice(piece.first, len(piece)).to_pylist()):
                    totals[language] = totals.get(language, 0) + np.bincount(cells[bounds[i] : bounds[i + 1]], minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([x.astype(np.int64).tobytes() for x in totals.values()], pa.binary())], names=["language", "total"])

    totals: dict[str, np.ndarray] = {}
    for row in labelled.mapInArrow(count, "language string, total binary").toLocalIterator():
        totals[row.language] = totals.get(row.language, 0) + np.frombuffer(row.total, np.int64)
    names = sorted(totals)
    table = np.array([totals[x] for x in names], float).reshape(len(names), CELLS) + 0.5
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _best(values: list[Column]) -> Column:
    """Number of the greatest value, the first of equal ones."""
    return -F.array_max(F.array(*(F.struct(x.alias("value"), F.lit(-i).alias("number")) for i, x in enumerate(values))))["number"]


def identify(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of each row of (key, text, declared, suffix, host), learned from rows (language, text).

    Returns key, language, confidence (its posterior probability), text_language
    (what the text alone says) and accepted. Evidence that is null says nothing.
    A text without letters is never accepted; its language is what the other
    evidence says. Every input row gives one row, repeated keys included.
    Without labelled texts no language is known and no row accepted.
    """
    sample = labelled.where(F.col("language").isNotNull() & F.col("text").isNotNull())
    names, table = fit_likelihoods(sample)
    if not names:
        return rows.select("key", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"), F.lit(False).alias("accepted"))
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def score(texts: Texts) -> list:
        cells, bounds = _triples(texts)
        counts = np.diff(bounds)
        weight = np.minimum(counts, EVIDENCE) / np.maximum(counts, 1)
        sums = [np.diff(np.concatenate([[0.0], np.cumsum(x[cells], dtype=np.float64)])[bounds]) * weight for x in shared.value]
        return [texts.per_text(_LETTERS[texts.data]), *sums]

    number = range(len(names))
    scored = map_texts(rows.select("key", "text", "declared", "suffix", "host"), score, ", ".join(["letters bigint", *(f"t{i} double" for i in number)]))
    scored = scored.withColumns({"seen": F.when(F.col("letters") > 0, _best([F.col(f"t{i}") for i in number])), "domain": F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)})
    scored = keep(scored)
    seen = [F.count_if(F.col("seen") == i).cast("double").alias(f"n{i}") for i in number]
    overall = scored.agg(*seen).first()
    total = sum(overall) or 1.0
    share = [(n + 1) / (total + len(names)) for n in overall]

    def counted(column: str, *more: Column) -> DataFrame:
        return scored.where(F.col(column).isNotNull()).groupBy(column).agg(*seen, *more)

    def smoothed(wider: list[Column]) -> list[Column]:
        size = sum((F.col(f"n{i}") for i in number), F.lit(0.0))
        return [((F.col(f"n{i}") + SMOOTHING * wider[i]) / (size + SMOOTHING)) for i in number]

    domains = counted("domain").select("domain", *(x.alias(f"d{i}") for i, x in enumerate(smoothed([F.lit(x) for x in share]))))
    hosts = counted("host", F.first("domain").alias("domain")).join(domains, "domain").select("host", *(F.log(x).alias(f"h{i}") for i, x in enumerate(smoothed([F.col(f"d{i}") for i in number]))))
    found = scored.join(hosts, "host", "left")
    for column, mark in (("declared", "m"), ("suffix", "s")):
        likely = [F.log((F.col(f"n{i}") + 0.5) / (overall[i] + 1)).alias(f"{mark}{i}") for i in number]
        found = found.join(counted(column).select(column, *likely), column, "left")
    sums = [F.col(f"t{i}") + F.coalesce(f"h{i}", F.lit(float(np.log(share[i])))) + F.coalesce(f"m{i}", F.lit(0.0)) + F.coalesce(f"s{i}", F.lit(0.0)) for i in number]
    found = found.select("key", "letters", "seen", *(x.alias(f"p{i}") for i, x in enumerate(sums)))
    best = _best([F.col(f"p{i}") for i in number])
    top = F.greatest(*(F.col(f"p{i}") for i in number)) if len(names) > 1 else F.col("p0")
    confidence = 1 / sum((F.exp(F.col(f"p{i}") - top) for i in number), F.lit(0.0))
    named = F.array(*map(F.lit, names))
    found = found.select("key", "letters", F.get(named, best).alias("language"), confidence.alias("confidence"), F.get(named, F.col("seen")).alias("text_language"))
    return found.select("key", "language", "confidence", "text_language", ((F.col("letters") > 0) & (F.col("confidence") >= SURE)).alias("accepted"))


def training_sample(rows: DataFrame) -> DataFrame:
    """Language and text of TRAINING_ROWS rows (key, language, text) of each language, chosen by a hash of their keys."""
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key"))
    labelled = rows.where("language is not null and text is not null")
    chosen = labelled.select("language", "key").withColumn("rank", rank).where(F.col("rank") <= TRAINING_ROWS)
    return labelled.join(F.broadcast(chosen.select("language", "key").distinct()), ["language", "key"]).select("language", "text")


def identify_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """`identify` for documents: `lang` is what each declares, `source` is its host.

    The likelihoods are fitted on up to TRAINING_ROWS documents of every declared language.
    """
    labelled = training_sample(documents.select(F.col(key).alias("key"), F.col("lang").alias("language"), "text"))
    nothing = F.lit(None).cast("string")
    return identify(documents.select(F.col(key).alias("key"), "text", F.col("lang").alias("declared"), nothing.alias("suffix"), F.col("source").alias("host")), labelled)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is sure enough to keep the document."""
    found = identify_documents(read(spark, data_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), "language", "confidence", "text_language", F.col("accepted").alias("kept"))


def _filled(value: Column) -> Column:
    return F.when(value != "", value)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup's lang attribute, and its address."""
    pages = read(spark, data_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[^:]*://([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    rows = pages.select(F.col("page_id").alias("key"), plain.alias("text"), _filled(declared).alias("declared"), _filled(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"), _filled(host).alias("host"))
    labelled = training_sample(rows.select("key", F.col("declared").alias("language"), "text"))
    return identify(rows, labelled).withColumnRenamed("key", "page_id")
