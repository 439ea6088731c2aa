"""Toxicity scores from a learned lexicon, misspellings and quotations included.

The lexicon comes from labelled texts: word beginnings that toxic texts have far
more often than others, and the full words behind them. A word counts as exact
if it begins like that, or as misspelled if it lies within one edit of a full
word. The latter is found by a Levenshtein automaton that runs over the trie of
the lexicon; its states are made when first needed. Hits inside quotation marks
weigh less than plain ones. A logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read

#: Labelled texts that the lexicon and the model are fitted on, at most.
TRAINING_ROWS = 20_000
#: Lengths of word beginnings in the lexicon, texts that an entry must mark, and how much more often toxic ones.
STEMS, LEAST_TEXTS, LEAST_RATIO = range(4, 9), 4, 30
#: Only words this long may be misspelled.
MISSPELLED = 5
#: Tokens before and after a hit searched for quotation marks, and what a quoted hit counts.
CONTEXT, QUOTED = 8, 0.3
REMEMBERED = 1 << 19
TOKEN = re.compile(r"\w+|[\"“”„«»]")
_MARKS = frozenset("\"“”„«»")
_EXACT, _NEAR, _MARK = 1, 2, 3


class Lexicon(dict):
    """What kind of token a word is: 0 (no hit), exact, near or a quotation mark."""

    def __init__(self, stems: list[str], words: list[str]) -> None:
        super().__init__()
        self.stems = frozenset(stems)
        self.children: list[dict[str, int]] = [{}]
        self.ends: set[int] = set()
        for word in words:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends.add(node)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The automaton's state of being at these (trie node, edits), missing letters allowed for."""
        closed = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        state = frozenset(closed - {(node, 1) for node, edits in closed if not edits})
        if state not in self.states:
            self.states[state] = len(self.members)
            self.members.append(state)
            self.steps.append({})
        return self.states[state]

    def _step(self, state: int, letter: str) -> int:
        """The state after one more letter: as spelled, in place of another, or too many."""
        after = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        self.steps[state][letter] = out = self._state(after)
        return out

    def near(self, word: str) -> bool:
        """Whether the word is a lexicon word but for one letter put in, left out or changed."""
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.members[state]:
                return False
        return any(node in self.ends for node, _ in self.members[state])

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if word in _MARKS:
            kind = _MARK
        elif any(word[:n] in self.stems for n in STEMS):
            kind = _EXACT
        else:
            kind = _NEAR if len(word) >= MISSPELLED and self.near(word) else 0
        self[word] = kind
        return kind


def hits(text: str, lexicon: Lexicon) -> tuple[float, float, int]:
    """Weight of exact hits and of misspelled ones, and the number of tokens."""
    kinds = [lexicon[x] for x in TOKEN.findall(text.lower())]
    exact = near = 0.0
    if any(kinds):
        for i, kind in enumerate(kinds):
            if kind in (_EXACT, _NEAR):
                quoted = _MARK in kinds[max(0, i - CONTEXT) : i] and _MARK in kinds[i + 1 : i + 1 + CONTEXT]
                weight = QUOTED if quoted else 1.0
                exact, near = (exact + weight, near) if kind == _EXACT else (exact, near + weight)
    return exact, near, len(kinds)


def fit_lexicon(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Word beginnings and full words that tell toxic texts, from rows (text, toxic) of a bounded sample."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set(TOKEN.findall((text or "").lower()))
                found[toxic].update({x[:n] for x in words for n in STEMS if len(x) >= n} | {f"{x}$" for x in words if len(x) >= min(STEMS)} | {""})
        terms = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([x[t] for t in terms], pa.int64()) for x in found)], names=["term", "clean", "toxic"])

    counts = texts.mapInArrow(count, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rows = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") > F.col("clean"))).unionAll(counts.where("term = ''")).distinct().collect()
    clean, toxic = next(((x.clean, x.toxic) for x in rows if not x.term), (0, 0))
    telling = {x.term for x in rows if x.term and x.toxic * (clean + 1) >= LEAST_RATIO * (x.clean + 0.5) * (toxic + 1)}
    stems = [x for x in telling if x[-1] != "$" and len(x) in STEMS and not any(x[:n] in telling for n in range(min(STEMS), len(x)))]
    return sorted(stems), sorted(x[:-1] for x in telling if x[-1] == "$" and len(x) > MISSPELLED)


def _measure(texts: DataFrame, lexicon: tuple[list[str], list[str]]) -> DataFrame:
    """The rows with their text replaced by exact, near and size."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    names = [x for x in texts.columns if x != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Lexicon(*shared.value)
        for batch in batches:
            found = [hits(x.as_py() or "", words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, *(pa.array([x[i] for x in found], pa.float64()) for i in range(3))], names=[*names, "exact", "near", "size"])

    kept = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in texts.schema if x.name != "text")
    return texts.mapInArrow(run, f"{kept}, exact double, near double, size double")


def features() -> list[Column]:
    """What the score depends on."""
    return [F.lit(1.0), F.least("exact", F.lit(1.0)), F.log1p("exact"), F.log1p("near"), F.log1p(100 * F.col("near") / (F.col("size") + 20))]


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton steps."""
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
    return weights


def toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Per row: the key, score (0 to 1), exact, near (weights of the hits) and size (tokens).

    Learns from the labelled documents, at most TRAINING_ROWS of them, chosen by
    a hash of their keys; labels other than 0 and 1 are left out. Without any
    label all scores are 0. Null and empty texts score as texts without a hit.
    Every input row gives one row; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).orderBy(F.xxhash64("key"), "toxic").limit(TRAINING_ROWS)
    sample = rows.join(F.broadcast(chosen), "key")
    lexicon = fit_lexicon(sample.select("text", "toxic"))
    known = _measure(sample.select("toxic", "text"), lexicon).select("toxic", F.array(*features()).alias("x")).toPandas()
    weights = fit_weights(np.stack(known["x"]), known["toxic"].to_numpy(float)) if len(known) else None
    total = sum((float(w) * x for w, x in zip(weights, features(), strict=True)), F.lit(0.0)) if weights is not None else None
    score = F.lit(0.0) if total is None else 1 / (1 + F.exp(-total))
    return _measure(rows, lexicon).select(F.col("key").alias(key), score.alias("score"), "exact", "near", "size")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "exact", "near")
