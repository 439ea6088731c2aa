"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors and rows are scored against each other in blocks, and each pair of
blocks passes on only what its anchors can still use: the best rows of the same
label, then the best of other labels within reach of a positive. What is left is
shuffled under the key (anchor, descending score, id) and sorted on the way.
One pass over each partition then opens a window at every positive and gives
out negatives until it is full, without holding an anchor's rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.common import keep

#: Rows and anchors in a block, at most. A pair of blocks takes about 100 MB.
ROWS, ANCHORS = 4096, 512


def _packed(frame: DataFrame, size: int) -> DataFrame:
    """The rows in blocks of up to `size`, each one an Arrow stream."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), size):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write_batch(batch.slice(first, size))
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block"])

    return keep(frame.mapInArrow(pack, "block binary"))


def _whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """One row per vector, each component multiplied by `scale` and rounded down; short vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of a with those of b."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


class _Pair:
    """Scores of a block of anchors with a block of rows, which are in order of their keys."""

    def __init__(self, rows: bytes, anchors: bytes, scale: int) -> None:
        rows, self.anchors = (pa.ipc.open_stream(x).read_all().combine_chunks() for x in (rows, anchors))
        rows = rows.sort_by("key")
        self.keys, self.own = rows["key"].to_pylist(), self.anchors["key"].to_pylist()
        vectors = [_whole_numbers(x["vector"].combine_chunks(), scale) for x in (self.anchors, rows)]
        self.scores = _products(*vectors)
        self.same = self.anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()

    def ranked(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of the chosen pairs: by anchor, then from the highest score, then by key."""
        anchor, row = np.nonzero(chosen)
        score = self.scores[anchor, row]
        order = np.lexsort((row, -score, anchor))
        return anchor[order], row[order], score[order]

    def positives(self, most: int) -> Iterator[tuple]:
        """(anchor, [(-score, key), ...]) with the best rows of each anchor's label."""
        place = {x: i for i, x in enumerate(self.keys)}
        for i, x in enumerate(self.own):
            if x in place:
                self.same[i, place[x]] = False
        least = np.where(self.same, self.scores, np.iinfo(np.int64).min)
        if least.shape[1] > most:
            self.same &= self.scores >= np.partition(least, -most, axis=1)[:, -most, None]
        anchor, row, score = self.ranked(self.same)
        starts = np.searchsorted(anchor, np.arange(len(self.own) + 1))
        for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
            if a < b:
                b = min(b, a + most)
                yield self.own[i], [(-s, self.keys[r]) for s, r in zip(score[a:b].tolist(), row[a:b].tolist(), strict=True)]

    def negatives(self, most: int, percent: int) -> Iterator[tuple]:
        """((anchor, -score, 1, key), None) of all rows that are among the first ones below some positive."""
        reach = [sorted(x) for x in self.anchors["reach"].to_pylist()]
        highest = np.array([x[-1] for x in reach])[:, None]
        lowest = np.array([x[0] for x in reach])[:, None]
        anchor, row, score = self.ranked(~self.same & (self.scores <= highest) & (100 * self.scores >= percent * lowest))
        starts = np.searchsorted(anchor, np.arange(len(self.own) + 1)).tolist()
        for i, positives in enumerate(reach):
            below, used = -score[starts[i] : starts[i + 1]], set()
            for positive in set(positives):
                first = int(np.searchsorted(below, -positive))
                used.update(k for k in range(first, min(first + most, len(below))) if -100 * below[k] >= percent * positive)
            for k in used:
                yield (self.own[i], int(below[k]), 1, self.keys[row[starts[i] + k]]), None


def _mined(records: Iterator[tuple], most: int, percent: int) -> Iterator[tuple]:
    """Negatives of each positive, from records sorted by anchor, descending score, positives first, and key."""
    anchor, windows = None, []
    for (own, score, negative, key), _ in records:
        if own != anchor:
            anchor, windows = own, []
        if not negative:
            windows.append([key, -score, 0])
            continue
        windows = [x for x in windows if x[2] < most and -100 * score >= percent * x[1]]
        for window in windows:
            window[2] += 1
            yield own, window[0], window[2], key, window[1], -score


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `anchors` says which rows are anchors. A score is the inner product of two
    vectors whose components are multiplied by `scale` and rounded down; it must
    fit a bigint. Higher scores come first, then smaller keys. An anchor's
    positives are its first rows with the same label, without itself. Each
    positive gets the first rows of other labels that score no higher than it
    and at least `percent` of its score, so that a negative score has none.

    Rows without a key, label or vector, or with a component that is null or not
    finite, take no part. Of several rows with one key, the one with the smallest
    label and vector counts. The shorter of two vectors decides how many
    components count. Other columns are ignored.
    """
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.withColumn("_anchor", anchors).select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"), "_anchor")
    rows = rows.where("key is not null and label is not null and vector is not null").where(~broken)
    rows = keep(rows.groupBy("key").agg(F.min(F.struct("label", "vector", "_anchor")).alias("row")).select("key", "row.*"))
    chosen = rows.where("_anchor").drop("_anchor")
    lots = max(1, -(-chosen.count() // ANCHORS))
    blocks = _packed(rows.drop("_anchor"), ROWS).rdd.map(lambda x: bytes(x.block))

    def pairs(some: DataFrame):
        queries = _packed(some.repartition(lots), ANCHORS).rdd.map(lambda x: bytes(x.block))
        return blocks.cartesian(queries).map(lambda x: _Pair(*x, scale))

    best = pairs(chosen).flatMap(lambda x: x.positives(positives)).reduceByKey(lambda a, b: heapq.nsmallest(positives, a + b))
    kind = rows.schema["key"].dataType.simpleString()
    found = keep(rows.sparkSession.createDataFrame(best, f"key {kind}, found array<struct<score: bigint, key: {kind}>>"))
    reach = chosen.join(found.select("key", F.transform("found", lambda x: -x["score"]).alias("reach")), "key")
    opened = found.rdd.flatMap(lambda x: [((x.key, score, 0, other), None) for score, other in x.found])
    records = opened.union(pairs(reach).flatMap(lambda x: x.negatives(negatives, percent)))
    ordered = records.repartitionAndSortWithinPartitions(records.getNumPartitions(), lambda x: hash(x[0]))
    names = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score bigint, negative_score bigint"
    return rows.sparkSession.createDataFrame(ordered.mapPartitions(lambda x: _mined(x, negatives, percent)), names)
