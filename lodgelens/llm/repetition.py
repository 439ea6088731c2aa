"""Quality rules on how much of a text repeats itself.

Rolling hashes of word runs of several lengths and of whole lines find what a
text says more than once; the rules compare the characters inside these repeats
with all characters of the text. The rules follow those of a large web
collection (Rae et al., "Scaling Language Models", 2021, table A1) with limits
wide enough for a short text that says one template line twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read
from lodgelens.llm.words import BLANK_SEPARATED, SpanHashes, Texts, find_words, line_spans, map_texts, ngrams, repeats, running

#: Largest share of a text's characters inside repeated runs of so many words.
RUN_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Largest share of a text's characters inside repeated lines.
LINE_LIMIT = 0.25
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def measure(texts: Texts) -> list[np.ndarray]:
    """For each text: words, characters in words, symbols, repeated lines, words in repeated runs
    of three, characters, characters in repeated lines, and in repeated runs of each length."""
    hashes = SpanHashes(texts.data)
    words = find_words(texts, hashes=hashes)
    characters = running((texts.data & 0xC0) != 0x80)
    in_word = BLANK_SEPARATED[texts.data]

    starts, ends = line_spans(texts)
    filled = np.diff(running(in_word)[np.stack([starts, ends])], axis=0)[0] > 0
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(texts.bounds, starts, "right") - 1
    again, _ = repeats(line_text, hashes.of(starts, ends))
    line_text, starts, ends = line_text[again], starts[again], ends[again]

    def total(text: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, minlength=len(texts)).astype(np.int64)

    def covered(at: np.ndarray, n: int) -> np.ndarray:
        marks = np.zeros(len(words.starts), bool)
        for k in range(n):
            marks[at + k] = True
        return np.flatnonzero(marks)

    at, triples = ngrams(words, 3)
    _, either = repeats(words.text[at], triples)
    at = at[either]
    repeated = covered(at, 3)
    sizes = np.diff(characters[np.stack([words.starts, words.ends])], axis=0)[0]
    out = [
        words.counts,
        total(words.text, sizes),
        texts.per_text(_SYMBOLS[texts.data]),
        np.bincount(line_text, minlength=len(texts)),
        np.bincount(words.text[repeated], minlength=len(texts)),
        np.diff(characters[texts.bounds]),
        total(line_text, characters[ends] - characters[starts]),
    ]
    in_runs = []
    for n in RUN_LIMITS:  # a longer run repeats only where a shorter one does
        at, runs = ngrams(words, n, at)
        later, either = repeats(words.text[at], runs)
        marked = covered(at[later], n)
        in_runs.append(total(words.text[marked], sizes[marked]))
        at = at[either]
    return [*out, *in_runs]


def repetition(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures of repetition for every row, and the verdict `repetitive`.

    Words are runs of anything but blanks. Returns the key, n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in runs of three that the text has twice or
    more), n_chars, dup_line_chars, dup_run_chars (by length of the run) and
    repetitive. Null and empty texts have zeros and aren't repetitive. Every
    input row gives one row, repeated keys included; other columns are ignored.
    """
    runs = [f"run_{n}" for n in RUN_LIMITS]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "dup_line_chars", *runs]
    measured = map_texts(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), measure, ", ".join(f"{x} bigint" for x in names))
    beyond = F.col("dup_line_chars") > LINE_LIMIT * F.col("n_chars")
    for name, limit in zip(runs, RUN_LIMITS.values(), strict=True):
        beyond |= F.col(name) > limit * F.col("word_chars")
    return measured.select(F.col("key").alias(key), *names[:7], F.array(*runs).alias("dup_run_chars"), beyond.alias("repetitive"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: those of 50 words or more that repeat little of themselves."""
    measured = repetition(read(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "n_chars", "dup_line_chars", "dup_run_chars",
    )
