"""Passages of a test set in a text collection, by a positional inverted index.

The collection is indexed once, in segments: each stores, for every word, the
sorted positions at which it stands. A phrase is looked up from its rarest word
in the segment: that word's positions, shifted by its place in the phrase, are
intersected with the lists of the others, next rarest first. Segments are
independent of each other, so no word gathers in one task however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read
from lodgelens.llm.words import ALPHANUMERIC, combine, find_words, pieces, ragged, repeats

#: Words in a phrase of a test item; shorter items are one phrase.
WINDOW = 10
#: Words of test items that one pass over the index looks up.
BLOCK_WORDS = 1_000_000
#: Positions compared at a time, unless a single word of a segment has more.
POSITIONS = 1 << 20
_SHIFT = np.uint64(32)


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment of about 2 MB of text: keys, and the word positions of these texts.

    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z count as a-z. `terms` holds the sorted hashes of the words, `starts`
    where each one's `positions` begin, and `firsts` the number of words before
    each text. Null and empty texts have no words.
    """
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = find_words(piece.lower(), ALPHANUMERIC)
                order = np.argsort(words.hashes, kind="stable")
                terms, starts = np.unique(words.hashes[order], return_index=True)
                parts = [terms, np.append(starts, len(order)).astype(np.uint32), order.astype(np.uint32), words.firsts.astype(np.uint32)]
                keys = batch.column("key").slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(keys)], keys), *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                    names=["keys", "terms", "starts", "positions", "firsts"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    index = rows.mapInArrow(run, f"keys array<{kind}>, terms binary, starts binary, positions binary, firsts binary")
    return keep(index.withColumn("segment", F.monotonically_increasing_id()))


@dataclass
class Phrases:
    """Phrases to look up: a row of word hashes for each, the number of its words, and its item."""

    terms: np.ndarray
    sizes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], window: int) -> Phrases:
        """Every different run of `window` words of each text, or all its words if they are fewer."""
        terms, sizes, items, before = [], [], [], 0
        for piece in pieces(pa.array(texts, pa.string())):
            words = find_words(piece.lower(), ALPHANUMERIC)
            counts = np.maximum(words.counts - window + 1, words.counts > 0)
            at = ragged(words.firsts[:-1], counts)
            item = np.repeat(np.arange(len(piece)), counts)
            size = np.minimum(words.counts, window)[item]
            if len(at):
                padded = np.append(words.hashes, np.zeros(window - 1, np.uint64))
                new = ~repeats(item, combine(padded, window, 1)[at])[0]
                at, item, size = at[new], item[new], size[new]
            columns = np.minimum(at[:, None] + np.arange(window), max(0, len(words.hashes) - 1))
            terms.append(words.hashes[columns] if len(at) else np.zeros((0, window), np.uint64))
            sizes.append(size)
            items.append(item + before)
            before += len(piece)
        return cls(np.concatenate(terms), np.concatenate(sizes), np.concatenate(items))


class Segment:
    """The positional lists of one row of the index."""

    def __init__(self, terms: bytes, starts: bytes, positions: bytes, firsts: bytes) -> None:
        self.terms = np.frombuffer(terms, np.uint64)
        self.starts = np.frombuffer(starts, np.uint32).astype(np.int64)
        self.positions = np.frombuffer(positions, np.uint32)
        self.firsts = np.frombuffer(firsts, np.uint32).astype(np.int64)
        ranks = np.repeat(np.arange(len(self.terms), dtype=np.uint64), np.diff(self.starts))
        self._entries = (ranks << _SHIFT) | self.positions  # ascending: lists in order of their words

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """First entry of the word's list at or after the position, or a later list's."""
        wanted = (term.astype(np.uint64) << _SHIFT) | np.maximum(position, 0).astype(np.uint64)
        at = np.searchsorted(self._entries, wanted)
        return np.append(self._entries, np.uint64(2**64 - 1))[at]

    def find(self, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, position of its first word, and whether it stands there word by word.

        The others have all words of the phrase within `reach` words of its rarest one.
        """
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases.sizes):
            return none, none, none.astype(bool)
        term = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        used = np.arange(phrases.terms.shape[1]) < phrases.sizes[:, None]
        known = ((self.terms[term] == phrases.terms) | ~used).all(axis=1)
        term, used, phrase = term[known], used[known], np.flatnonzero(known)
        count = np.where(used, self.starts[term + 1] - self.starts[term], np.iinfo(np.int64).max)
        rarest_first = np.argsort(count, axis=1, kind="stable")
        # Phrases are taken in lots, so that common words don't fill the memory.
        lot = np.cumsum(count[np.arange(len(phrase)), rarest_first[:, 0]]) // POSITIONS
        found = [
            self._find(phrase[a:b], phrases.sizes[phrase[a:b]], term[a:b], used[a:b], rarest_first[a:b], reach)
            for a, b in pairwise([*np.flatnonzero(np.diff(lot, prepend=-1)), len(phrase)])
        ]
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (none, none, none.astype(bool))

    def _find(self, phrase: np.ndarray, size: np.ndarray, term: np.ndarray, used: np.ndarray, rarest_first: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As `find`, for phrases of which all words are in the segment."""
        row = np.arange(len(phrase))
        lead = rarest_first[:, 0]
        own = term[row, lead]
        listed = self.starts[own + 1] - self.starts[own]
        position = self.positions[ragged(self.starts[own], listed)].astype(np.int64)
        row = np.repeat(row, listed)
        exact = np.ones(len(row), bool)
        text = np.searchsorted(self.firsts, position, "right") - 1
        for k in range(1, term.shape[1]):
            place = rarest_first[row, k]
            needed = used[row, place]
            shifted = position + place - lead[row]
            own = term[row, place]
            exact &= ~needed | ((shifted >= 0) & (self._next(own, shifted) == ((own.astype(np.uint64) << _SHIFT) | np.maximum(shifted, 0).astype(np.uint64))))
            left, right = np.maximum(position - reach, self.firsts[text]), np.minimum(position + reach, self.firsts[text + 1] - 1)
            near = ~needed | (self._next(own, left) <= ((own.astype(np.uint64) << _SHIFT) | right.astype(np.uint64)))
            stays = exact | near
            row, position, exact, text = row[stays], position[stays], exact[stays], text[stays]
        start = position - lead[row]
        last = start + size[row] - 1
        exact &= (start >= self.firsts[text]) & (last < self.firsts[text + 1])
        return phrase[row], np.where(exact, start, position), exact


def find_phrases(index: DataFrame, items: list[tuple], window: int = WINDOW, reach: int = 2 * WINDOW) -> DataFrame:
    """Where phrases of the items (id, text) stand in the indexed texts.

    Returns segment, number (of the text in it), key, n_words, `matches` (item,
    first and last word of each stretch that phrases of one item cover) and
    `near` (items of which a phrase has all its words close together, in any
    order), one row for every indexed text.
    """
    phrases = index.sparkSession.sparkContext.broadcast(Phrases.of([x[1] for x in items], window))
    names = pa.array([None if x[0] is None else str(x[0]) for x in items], pa.string())
    match = pa.struct([("item", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looked_up = phrases.value
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            segment = Segment(*(row.column(x)[0].as_py() for x in ("terms", "starts", "positions", "firsts")))
            keys = row.column("keys").flatten()
            found, start, exact = segment.find(looked_up, reach)
            text = np.searchsorted(segment.firsts, start, "right") - 1

            close = np.unique(np.stack([text, looked_up.items[found]]), axis=1)
            start, text, found = start[exact], text[exact], found[exact]
            item = looked_up.items[found]
            order = np.lexsort((start, item, text))
            start, text, item, last = start[order], text[order], item[order], (start + looked_up.sizes[found] - 1)[order]
            new = np.ones(len(start), bool)
            new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > last[:-1] + 1)
            head = np.flatnonzero(new)
            tail = np.append(head[1:], len(start))[: len(head)] - 1
            own = text[head]
            spans = pa.StructArray.from_arrays([names.take(pa.array(item[head])), pa.array(start[head] - segment.firsts[own]), pa.array(last[tail] - segment.firsts[own])], fields=list(match))

            def grouped(of: np.ndarray, values: pa.Array, size: int = len(keys)) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(size + 1)).astype(np.int32)), values)

            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), row.column("segment")[0].as_py())), pa.array(np.arange(len(keys))), keys, pa.array(np.diff(segment.firsts)), grouped(own, spans), grouped(close[0], names.take(pa.array(close[1])))],
                names=["segment", "number", "key", "n_words", "matches", "near"])

    kind = index.schema["keys"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"segment bigint, number bigint, key {kind}, n_words bigint, matches array<struct<item: string, first: bigint, last: bigint>>, near array<string>")


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in lists of a bounded number of words, or of one longer item."""
    block, size = [], 0
    for row in items.toLocalIterator():
        words = len(row[1] or "") // 2 + 1
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += words
    yield block


def overlaps(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """What each document shares with test items.

    Returns the key, n_words, n_hit (words inside any phrase of an item),
    `items` (ids, as text, of items of which a phrase occurs, sorted) and `near`
    (ids of items that come close). Every document gives a row, repeated keys
    included. Null and empty texts share nothing, and neither do items without
    words; items that repeat an id count once. The words of items without an id
    are hit, but `items` and `near` can't name them. Other columns are ignored. The items are looked up in blocks.
    """
    index = build_index(documents, key, text)
    blocks = [find_phrases(index, block, window) for block in _blocks(items.select(item, item_text))]
    found = blocks[0]
    if len(blocks) > 1:
        for block in blocks[1:]:
            found = found.unionByName(block.where("size(near) > 0 or size(matches) > 0"))
        found = found.groupBy("segment", "number").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), *(F.flatten(F.collect_list(x)).alias(x) for x in ("matches", "near")))
    spans = F.array_sort(F.transform("matches", lambda x: F.struct(x["first"], x["last"])))
    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    hit = F.aggregate(
        spans, start,
        lambda a, x: F.struct(F.greatest(a["last"], x["last"]).alias("last"), (a["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(a["last"], x["first"] - 1))).alias("n")),
        lambda a: a["n"])
    return found.select(F.col("key").alias(key), "n_words", hit.alias("n_hit"), F.array_sort(F.array_compact(F.array_distinct("matches.item"))).alias("items"), F.array_sort(F.array_compact(F.array_distinct("near"))).alias("near"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and the number of words."""
    found = overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))
