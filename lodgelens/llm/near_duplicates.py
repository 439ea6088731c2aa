"""Exact similarity join of texts on their word shingles, and the classes it forms.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. All sets follow one global order of shingles, rare
ones first, so that linked sets share much of their first fifth. An index lists,
for each shingle there, the sets that have it and at which position.

Relations between sets save most comparisons. Each list first compares its sets
with one of them, its leader. A set that proves similar to the leader inherits
the leader's links, so that a group of n near copies costs n comparisons. Only
sets of different classes are then compared with each other: each class is a
block of the list, skipped where its sizes and positions rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read
from lodgelens.llm.words import Texts, find_words, map_texts, mix, ngrams, pieces
from lodgelens.operators.graph import connected_components

SHINGLE = 5
#: Cells of the table of shingle frequencies: a fixed size, as it only sets the order.
CELLS = 1 << 20
_CHUNK = 1 << 12
#: Lists longer than this are cut into slices.
SLICE = 50_000
#: Bits of the filter that finds the texts of candidates: 8 MB at most.
MARKS = 1 << 26


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts in order, repeats included, and where each text's begin.

    A text of fewer words has all of them as its only shingle.
    """
    words = find_words(texts.lower())
    at, hashes = ngrams(words, SHINGLE)
    text = words.text[at]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            _, whole = ngrams(words, n, words.firsts[short])
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole + np.uint64(n)])
    if len(text) > len(at):
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def _sets(texts: Texts) -> list[np.ndarray]:
    hashes, bounds = shingles(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _frequencies(documents: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur in all texts. Its size doesn't depend on theirs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.float32)
        for piece in (x for batch in batches for x in pieces(batch.column("text"))):
            total += np.bincount((shingles(piece)[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        parts = total.reshape(-1, _CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts])], names=["chunk", "total"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"chunk": rows["chunk"][:1], "total": [sum(np.frombuffer(x, np.float32) for x in rows["total"]).tobytes()]})

    counted = documents.select("text").mapInArrow(count, "chunk int, total binary").withColumn("lane", F.spark_partition_id() % 64)
    lanes = counted.groupBy("chunk", "lane").applyInPandas(add, "chunk int, total binary")
    rows = lanes.groupBy("chunk").applyInPandas(add, "chunk int, total binary").collect()
    return np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(x.total, np.float32) for x in sorted(rows))]) if rows else np.zeros(CELLS, np.float32)


def _least(n: Column) -> Column:
    """Shingles that a set of n must share with any set linked to it: 4n/5, rounded up."""
    return F.floor((4 * n + 4) / 5)


def _shared(n: Column, m: Column) -> Column:
    """Shingles that linked sets of n and m share at least: 4(n + m)/9, rounded up."""
    return F.floor((4 * (n + m) + 8) / 9)


def _describe(documents: DataFrame) -> DataFrame:
    """key, n (size of the set), a 128-bit digest of the set, and its first shingles in the global order.

    The lowest six bits of a shingle say into how many slices its list is cut, as a power of two.
    """
    frequencies = documents.sparkSession.sparkContext.broadcast(_frequencies(documents))

    def describe(texts: Texts) -> list:
        table, sizes, first, second, starts = frequencies.value, [], [], [], []
        for own in _sets(texts):
            count = table[(own % np.uint64(CELLS)).astype(np.int64)]
            start = np.argsort(count, kind="stable")[: len(own) - -(-4 * len(own) // 5) + 1] if len(own) else np.zeros(0, np.int64)
            slices = np.ceil(np.log2(np.maximum(count[start] / SLICE, 1))).astype(np.uint64)
            sizes.append(len(own))
            first.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(~own).sum(dtype=np.uint64).view(np.int64)))
            starts.append((own[start] & ~np.uint64(63) | slices).view(np.int64))
        return [np.array(sizes, np.int64), np.array(first, np.int64), np.array(second, np.int64), pa.array(starts, pa.list_(pa.int64()))]

    return keep(map_texts(documents, describe, "n bigint, first bigint, second bigint, start array<bigint>"))


def _overlapping(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs (src, dst) whose sets are linked, by comparing the whole sets."""
    bit = F.pmod(F.xxhash64("key"), F.lit(MARKS)) + 1
    keys = pairs.select(F.col("src").alias("key")).union(pairs.select(F.col("dst").alias("key")))
    marks = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = documents.withColumns({"bucket": F.bitmap_bucket_number(bit), "place": F.bitmap_bit_position(bit)})
    marked = F.expr("cast(conv(hex(substring(bits, cast(place div 8 + 1 as int), 1)), 16, 10) as int) & shiftleft(1, cast(place % 8 as int)) > 0")
    some = place.join(F.broadcast(marks), "bucket").where(marked).select("key", "text")
    sets = map_texts(some, lambda texts: [pa.array([x.view(np.int64) for x in _sets(texts)], pa.list_(pa.int64()))], "all array<bigint>")
    both = pairs.join(sets.select(F.col("key").alias("src"), F.col("all").alias("a")), "src").join(sets.select(F.col("key").alias("dst"), F.col("all").alias("b")), "dst")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(100 * common >= 80 * (F.size("a") + F.size("b") - common)).select("src", "dst")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, n_shingles (size of its set) and component_id.

    component_id is the smallest key that links reach from the row. Words are
    lower-cased (A-Z) runs of anything but blanks. Null and empty texts have no
    shingle and no link. Rows that share a key count as one document: what
    reaches one of them reaches all. Rows without a key have no component.
    Other columns are ignored; an empty table gives an empty one.
    """
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = _describe(documents)
    sets = described.where("n > 0 and key is not null")
    groups = sets.groupBy("first", "second").agg(F.min("key").alias("id"))
    equal = sets.select("key", "first", "second").join(groups, ["first", "second"]).where("key <> id").select(F.col("key").alias("src"), F.col("id").alias("dst"))

    # The index: one row for each set and shingle of its start, with the leader of the list.
    listed = sets.join(groups, [sets["key"] == groups["id"], sets["first"] == groups["first"], sets["second"] == groups["second"]], "left_semi")
    listed = listed.select("key", "n", "first", F.posexplode("start").alias("position", "shingle"))
    slot = F.expr("first & (shiftleft(1L, cast(shingle & 63 as int)) - 1)")
    own_list = Window.partitionBy("shingle", "slice")
    lists = listed.select("key", F.col("n").cast("int").alias("n"), "position", "shingle", slot.alias("slice"))
    lists = lists.withColumns({"leader": F.min(F.struct("key", "n")).over(own_list), "many": F.count("*").over(own_list)})
    lists = keep(lists.where("many > 1 or shingle & 63 > 0").select("shingle", "key", "n", "position", "leader"))

    # Leaders against the sets of their lists, then against the leaders of other slices.
    slices = lists.where("shingle & 63 > 0").select("shingle", "leader").distinct()
    heads = slices.groupBy("shingle").agg(F.min("leader").alias("head"))
    led = lists.select("leader", "key", "n").union(slices.join(heads, "shingle").select("head", "leader.key", "leader.n"))
    led = led.where("key <> leader.key").groupBy(F.col("key").alias("src"), F.col("leader.key").alias("dst")).agg(F.count("*").alias("common"), F.max("n").alias("n"), F.max("leader.n").alias("m"))
    tried = keep(led.where(_enough(F.col("common"), F.col("n"), F.col("m"))).select("src", "dst"))
    links = keep(_overlapping(tried, documents))

    # Sets of one list that are still in different classes.
    classes = connected_components(links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))), links)
    lists = lists.join(classes.withColumnRenamed("id", "key"), "key", "left").withColumn("class", F.coalesce("component", "key")).drop("component", "leader")
    mixed = lists.groupBy("shingle").agg(F.min("class").alias("main"), F.max("class").alias("last")).where("main <> last").drop("last")
    lists = keep(lists.join(mixed, "shingle"))  # `main` is the list's smallest class, which no other needs to look up

    # A class's sets in a list are a block, skipped as a whole where no size and position in it allows a link.
    # Sets always look up the blocks of smaller classes, so that all shingles two sets share count for the same of them.
    blocks = lists.groupBy("shingle", "class").agg(
        F.min("n").alias("fewest"), F.max("n").alias("most"), F.min("position").alias("from"), F.max("position").alias("to"))
    a, b = lists.where("class <> main").alias("a"), blocks.alias("b")
    n, i = F.col("a.n"), F.col("a.position")
    reach = F.least(i, F.col("b.to")) + F.least(n - i, F.col("b.most") - F.col("b.from"))  # shingles that both can share, given this one
    fits = (F.col("b.most") >= _least(n)) & (n >= _least(F.col("b.fewest"))) & (reach >= _shared(n, F.greatest(F.col("b.fewest"), _least(n))))
    near = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") > F.col("b.class")) & fits)
    near = near.groupBy(F.col("a.key").alias("one"), F.col("a.n").alias("n"), F.col("b.class").alias("class")).agg(F.count("*").alias("common"), F.min("b.fewest").alias("fewest"), F.max("b.most").alias("most"))
    ends = [F.greatest("fewest", _least(F.col("n"))), F.least(F.col("most"), F.floor(5 * F.col("n") / 4))]
    # Rounding can ask one shingle more of the greatest size than of one below it.
    near = near.where(_enough(F.col("common"), F.col("n"), ends[0]) | _enough(F.col("common") + 1, F.col("n"), ends[1]))

    members = lists.select("class", F.col("key").alias("other"), F.col("n").alias("m")).distinct()
    pairs = near.join(members, "class").where(_enough(F.col("common"), F.col("n"), F.col("m")))
    pairs = pairs.select(F.greatest("one", "other").alias("src"), F.least("one", "other").alias("dst")).distinct()
    rest = keep(pairs.join(tried, ["src", "dst"], "left_anti"))
    links = links.union(_overlapping(rest, documents)).union(equal)

    components = connected_components(sets.select(F.col("key").alias("id")), links)
    found = described.join(components.withColumnRenamed("id", "key"), "key", "left")
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def _enough(common: Column, n: Column, m: Column) -> Column:
    """Whether sets can be linked that have so many shingles in common among their first ones."""
    return (F.least(n, m) >= _least(F.greatest(n, m))) & (common + F.greatest(_least(n), _least(m)) - 1 >= _shared(n, m))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))
