"""Removal of passages that a collection holds more than once.

A word goes if it lies in a stretch of SPAN words that stands earlier in the
collection, wherever lines break. The mark of a stretch is the least hash among
the shorter runs of words in it. Equal stretches have equal marks, and
neighbours mostly share theirs. So groups of neighbours are compared first, and
single stretches only where different groups have the same mark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read, split_by_keys
from lodgelens.llm.words import Texts, Words, combine, find_words, mix, pieces

#: Words that a repeated passage has at least; a multiple of 10.
SPAN = 50
#: Stretches that can share one run of words, and so the most in a group.
GROUP = SPAN // 2 + 1
#: Bits of a filter for each value in it, and at most. A fuller one only lets more be compared.
BITS_EACH, MOST_BITS = 16, 1 << 30


def _words(texts: Texts) -> Words:
    """Words between blanks; in scripts without blanks (Chinese, Japanese, Thai, Lao) every letter begins one."""
    lead = texts.data
    alone = (lead >= 0xE3) & (lead <= 0xE9)
    alone[:-1] |= (lead[:-1] == 0xE0) & (lead[1:] >= 0xB8) & (lead[1:] <= 0xBB)
    return find_words(texts, cuts=alone)


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, mark and hash of every stretch of SPAN words within one text."""
    last = len(words.hashes) - SPAN + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    half = SPAN // 2
    runs = combine(combine(words.hashes, 5, 1), half // 5, 5)
    least, width = runs, 1
    while width < half + 1:
        step = min(width, half + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = np.flatnonzero(words.text[:last] == words.text[SPAN - 1 :])
    return at, least[at], combine(runs, 2, half)[at]


def _groups(words: Words, at: np.ndarray, marks: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First stretch, number of stretches and hash of every group of neighbours with one mark."""
    new = np.ones(len(at), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (words.text[at[1:]] != words.text[at[:-1]])
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % GROUP == 0
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(at)))
    return head, size, mix(mix(hashes[head] + size.astype(np.uint64)) + hashes[head + size - 1])


def _place(own: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(own.view(np.uint64) + mix(at.astype(np.uint64)))


def _filter(values: DataFrame) -> np.ndarray:
    """Bits that are set for all values of a bigint column, and for few others."""
    size = min(MOST_BITS, 1 << (BITS_EACH * values.count() + 64).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0).to_numpy().view(np.uint64) & np.uint64(size - 1)
            yield pa.RecordBatch.from_arrays([pa.array([cells.astype(np.uint32).tobytes()], pa.binary())], names=["cells"])

    bits = np.zeros(size // 8, np.uint8)
    for row in values.mapInArrow(pack, "cells binary").toLocalIterator():
        cells = np.frombuffer(row.cells, np.uint32)
        np.bitwise_or.at(bits, cells >> 3, np.uint8(1) << (cells & 7).astype(np.uint8))
    return bits


def _among(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    cells = values & np.uint64(8 * len(bits) - 1)
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _scan(rows: DataFrame, function: Callable[[Words, np.ndarray], list[np.ndarray]], schema: str) -> DataFrame:
    """What `function` makes of the words of each piece and the `own` of each word; a first column `key` is made from the word it names."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("own").to_numpy()
            for piece in pieces(batch.column("text")):
                words = _words(piece)
                columns = function(words, own[words.text + piece.first])
                if names[0] == "key":
                    columns = [batch.column("key").take(pa.array(words.text[columns[0]] + piece.first)), *columns[1:]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=names)

    return rows.mapInArrow(run, schema)


def _copies(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those that stand earlier, unless they overlap their first occurrence."""
    overlaps = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("own") == F.col("first.own")) & (F.col("at") < F.col("first.at") + SPAN)
    return found.join(firsts.where("many > 1").select("hash", "first"), "hash").where(~overlaps).select("key", "own", "at", "size")


def _repeated(rows: DataFrame) -> DataFrame:
    """Key, own, number of the first word and number of stretches, of all that stand earlier."""
    context, key = rows.sparkSession.sparkContext, f"key {rows.schema['key'].dataType.simpleString()}"

    def marked(words: Words, own: np.ndarray) -> list[np.ndarray]:
        at, marks, hashes = _stretches(words)
        head, _, group = _groups(words, at, marks, hashes)
        return [marks[head].view(np.int64), group.view(np.int64)]

    marks = _scan(rows, marked, "mark bigint, hash bigint").groupBy("mark").agg(F.count("*").alias("many"), (F.min("hash") != F.max("hash")).alias("differ"))
    marks = keep(marks.where("many > 1").select("mark", "differ"))
    shared = context.broadcast((_filter(marks.select("mark")), _filter(marks.where("differ").select("mark"))))

    def grouped(words: Words, own: np.ndarray) -> list[np.ndarray]:
        at, marks, hashes = _stretches(words)
        head, size, group = _groups(words, at, marks, hashes)
        again = _among(shared.value[0], marks[head])
        head, size, group = head[again], size[again], group[again]
        first = at[head]
        number = first - words.firsts[words.text[first]]
        return [first, own[first], number.astype(np.int32), size.astype(np.int32), group.view(np.int64), _place(own[first], number).view(np.int64), _among(shared.value[1], marks[head])]

    groups = _scan(rows, grouped, f"{key}, own bigint, at int, size int, hash bigint, place bigint, differ boolean")
    firsts = keep(groups.groupBy("hash").agg(F.min(F.struct("key", "own", "at", "place", "differ")).alias("first"), F.count("*").alias("many")).where("many > 1 or first.differ"))
    places = context.broadcast(_filter(firsts.where("first.differ").select("first.place")))

    def single(words: Words, own: np.ndarray) -> list[np.ndarray]:
        at, marks, hashes = _stretches(words)
        head, size, _ = _groups(words, at, marks, hashes)
        first = at[head]
        chosen = np.repeat(_among(places.value, _place(own[first], first - words.firsts[words.text[first]])), size)
        at, hashes = at[chosen], hashes[chosen]
        return [at, own[at], (at - words.firsts[words.text[at]]).astype(np.int32), np.ones(len(at), np.int32), hashes.view(np.int64)]

    singles = _scan(rows, single, f"{key}, own bigint, at int, size int, hash bigint")
    return _copies(groups, firsts).union(_copies(singles, singles.groupBy("hash").agg(F.min(F.struct("key", "own", "at")).alias("first"), F.count("*").alias("many"))))


def remove_repeated(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, its text without repeated passages, n_removed (passages) and n_bytes (their length).

    A passage is SPAN words or more, equal whatever blanks are between them. The
    first occurrence, in order of keys, stays; so do the blanks around a passage.
    Within one text, only what follows the first occurrence goes. Rows equal in
    key and text are treated alike. Null texts stay null. Other columns are
    ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("own", F.xxhash64("text", "key"))
    spans = _repeated(rows).groupBy("key", "own").agg(F.array_sort(F.collect_set(F.struct("at", "size"))).alias("spans")).withColumnsRenamed({"key": "_key", "own": "_own"})
    spans = keep(spans)
    some, rest = split_by_keys(rows, spans.select(F.col("_own").alias("own")), "own")
    found = some.join(spans, some["key"].eqNullSafe(spans["_key"]) & (some["own"] == spans["_own"]), "left").select("key", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, sizes = [], [], []
            for piece in pieces(batch.column("text")):
                words = _words(piece)
                for i, first in enumerate(words.firsts[:-1]):
                    own = batch.column("spans")[piece.first + i].values
                    at = own.field("at").to_numpy()
                    end = np.maximum.accumulate(at + own.field("size").to_numpy() + SPAN - 2)
                    apart = np.flatnonzero(at[1:] > end[:-1] + 1)
                    starts, ends = words.starts[first + at[np.append(0, apart + 1)]], words.ends[first + end[np.append(apart, len(at) - 1)]]
                    kept = zip([piece.bounds[i], *ends], [*starts, piece.bounds[i + 1]], strict=True)
                    texts.append(b"".join(piece.data[a:b].tobytes() for a, b in kept).decode("utf-8", "replace"))
                    removed.append(len(starts))
                    sizes.append(int((ends - starts).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(sizes, pa.int64())], names=["key", "text", "n_removed", "n_bytes"])

    kind = rows.schema["key"].dataType.simpleString()
    changed = found.where("spans is not null").mapInArrow(cut, f"key {kind}, text string, n_removed bigint, n_bytes bigint")
    same = found.where("spans is null").select("key", "text").union(rest.select("key", "text")).select("*", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_bytes"))
    return same.unionByName(changed).withColumnsRenamed({"key": key, "text": text})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    return remove_repeated(read(spark, data_dir, "documents"))
