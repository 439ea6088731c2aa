"""Token ids of a text collection in binary files with keyed access.

The documents are encoded and written in order of their keys. A shard is two
files: NAME.ids holds the raw ids of its documents one after another, as
little-endian unsigned integers of 16 bits where the vocabulary allows it and
else of 32, and NAME.index says where each document begins. The index is a minimal perfect hash of the keys: every key has a slot of its own,
found in constant time, with a fingerprint that tells apart keys that the shard
doesn't hold.

The folder may be on any store that pyarrow's file systems reach from the
executors, such as file:// on a shared mount, hdfs:// or s3://.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read
from lodgelens.llm.words import Texts, find_words, mix, pieces, ragged
from lodgelens.session import work_dir

#: Ids after which a shard ends, unless one key has more.
SHARD_IDS = 8 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 200_000
_LETTER_OR_DIGIT = np.array([chr(x).isalnum() and x < 128 for x in range(256)])
_ASCII_MARK = np.array([32 < x < 127 and not chr(x).isalnum() for x in range(256)])


class Encoder:
    """Ids of texts, each distinct word encoded once.

    For tokenizers that ignore case and drop blanks, with tokens that hold
    either letters and digits or other marks, but for a mark before letters.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[int, np.ndarray] = {}
        self._model = self.tokenizer.model

    def _words(self, words: list[str]) -> list[np.ndarray]:
        plain = [x.isascii() and x.isalpha() for x in words]  # needs no normalising or splitting
        others = iter(self._others([x for x, ready in zip(words, plain, strict=True) if not ready]))
        return [np.array([x.id for x in self._model.tokenize(word)], np.uint32) if ready else next(others) for word, ready in zip(words, plain, strict=True)]

    def _others(self, words: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)) if len(ids) else np.zeros(len(words), np.int64)
        ends = np.cumsum(counts)
        return [ids[a:b] for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]

    def encode(self, texts: Texts) -> list[np.ndarray]:
        lower = texts.lower()
        cuts = np.zeros(len(texts.data), bool)
        cuts[1:] = _LETTER_OR_DIGIT[texts.data[:-1]] & _ASCII_MARK[texts.data[1:]]
        words = find_words(lower, cuts=cuts)
        distinct, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        hashes = distinct.tolist()
        new = [i for i, x in enumerate(hashes) if x not in self._known]
        if new:
            raw = lower.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._known.update(zip(distinct[new].tolist(), self._words([raw[a:b].decode("utf-8", "replace") for a, b in spans]), strict=True))
        found = [self._known[x] for x in hashes]
        counts = np.array([len(x) for x in found], np.int64)
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        ids = ids[ragged((np.cumsum(counts) - counts)[word], counts[word])]
        ends = np.concatenate([[0], np.cumsum(counts[word])])[words.firsts]
        out = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

        raw = texts.data.tobytes()
        if any(x in raw for x in self._special):  # such a token may join letters and marks
            for i, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)):
                if any(x in raw[a:b] for x in self._special):
                    out[i] = np.array(self.tokenizer.encode(raw[a:b].decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class PerfectHash:
    """Gives n distinct 64-bit keys the slots 0 to n - 1.

    Keys that meet no other in a table of twice their number are placed; the
    rest go on to a smaller table. A key's slot is the number of placed keys
    before it.
    """

    def __init__(self, tables: list[np.ndarray]) -> None:
        self.tables = tables
        self._before = np.concatenate([[0], np.cumsum(np.concatenate([*tables, np.zeros(0, bool)]))])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        tables = []
        while len(keys):
            place = cls._place(keys, len(tables), 2 * len(keys) + 1)
            tables.append(np.bincount(place, minlength=2 * len(keys) + 1) == 1)
            keys = keys[~tables[-1][place]]
        return cls(tables)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot, or -1, for others than those given to `of`."""
        out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, table in enumerate(self.tables):
            place = self._place(keys[left], level, len(table))
            here = table[place]
            out[left[here]] = self._before[before + place[here]]
            left, before = left[~here], before + len(table)
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Which ids of a shard belong to a key. Rows that share a key follow each other."""

    def __init__(self, content: bytes) -> None:
        with np.load(io.BytesIO(content)) as parts:
            self.keys, self.keyed, self.bounds = parts["keys"], parts["keyed"], parts["bounds"]
            self._prints, self._rows, self._copies = parts["prints"], parts["rows"], parts["copies"]
            self.width, sizes = int(parts["width"]), parts["sizes"]
            bits = np.unpackbits(parts["bits"], count=int(sizes.sum())).astype(bool)
        self._hash = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])

    @staticmethod
    def pack(keys: np.ndarray, keyed: np.ndarray, counts: np.ndarray, width: int) -> bytes:
        """`keyed` is false for rows without a key; `counts` has the number of ids of each row, `width` the bytes of an id."""
        at = np.flatnonzero(keyed)
        distinct, rows, copies = np.unique(keys[at], return_index=True, return_counts=True)
        distinct = distinct.astype(np.uint64)
        hashed = PerfectHash.of(distinct)
        order = np.argsort(hashed.slots(distinct))
        out = io.BytesIO()
        np.savez(
            out, width=width, keys=keys, keyed=keyed, bounds=np.concatenate([[0], np.cumsum(counts)]).astype(np.int64),
            prints=_fingerprints(distinct)[order], rows=at[rows][order], copies=copies[order],
            bits=np.packbits(np.concatenate([*hashed.tables, np.zeros(0, bool)])), sizes=np.array([len(x) for x in hashed.tables], np.int64))
        return out.getvalue()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of each key and how many rows have it; 0 rows where the shard doesn't hold it."""
        keys = keys.astype(np.uint64)
        slots = self._hash.slots(keys)
        held = slots >= 0
        held[held] = self._prints[slots[held]] == _fingerprints(keys[held])
        rows, copies = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        rows[held], copies[held] = self._rows[slots[held]], self._copies[slots[held]]
        return rows, copies


def _write(store: pyarrow.fs.FileSystem, path: str, content: Iterable[np.ndarray] | bytes) -> None:
    """Write a file that appears only when complete, whichever attempt of the task ends first."""
    own = f"{path}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(own) as out:
        for part in [content] if isinstance(content, bytes) else content:
            out.write(part if isinstance(part, bytes) else part.tobytes())
    store.move(own, path)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode the texts and write them, each followed by the id `end`, in order of their integer keys.

    `tokenizer` is a file that every executor can read. Returns the shards:
    shard (number), name, first and last key, n_documents, n_ids and start (ids
    before it). Null and empty texts have the end id alone. Rows that repeat a
    key are all stored, next to each other. Those with a null key come first;
    a scan returns them, keys don't reach them. Other columns are ignored. An
    empty table gives no shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if max(end, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else "<u4")
        ids: list[np.ndarray] = []
        keys: list[int | None] = []
        size = number = 0

        def shard() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:04d}"
            keyed = np.array([x is not None for x in keys])
            _write(store, f"{root}/{name}.ids", ids)
            _write(store, f"{root}/{name}.index", ShardIndex.pack(np.array([x or 0 for x in keys], np.int64), keyed, np.array([len(x) for x in ids]), kind.itemsize))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name, "first": keys[0], "last": keys[-1], "n_documents": len(keys), "n_ids": size}], schema)

        for batch in batches:
            column = batch.column("key")
            for piece in pieces(batch.column("text")):
                for own, found in zip(column.slice(piece.first, len(piece)).to_pylist(), encoder.encode(piece), strict=True):
                    if size >= SHARD_IDS and own != keys[-1]:
                        yield shard()
                        ids, keys, size, number = [], [], 0, number + 1
                    ids.append(np.append(found, np.uint32(end)).astype(kind))
                    keys.append(own)
                    size += len(ids[-1])
        if keys:
            yield shard()

    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("name", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    written = keep(rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, "part bigint, number bigint, name string, first bigint, last bigint, n_documents bigint, n_ids bigint"))
    order = Window.orderBy("part", "number")  # a row for each shard, not for each document
    return written.select(
        (F.row_number().over(order) - 1).alias("shard"), "name", "first", "last", "n_documents", "n_ids",
        (F.sum("n_ids").over(order) - F.col("n_ids")).alias("start"))


def read_tokens(shards: DataFrame, folder: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of the shards, or those with the given keys: key, start (ids before it in all shards), ids.

    `ids` is binary: little-endian unsigned 32-bit integers. Each row is found by its key in the
    shard's index. Keys that no shard holds give no row. Only shards whose range of keys
    holds one of those asked for are opened.
    """
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for shard in (x for batch in batches for x in batch.to_pylist()):
            if wanted is not None:
                asked = wanted[(wanted >= (-(1 << 63) if shard["first"] is None else shard["first"])) & (shard["last"] is not None and wanted <= shard["last"])]
                if not len(asked):
                    continue
            with store.open_input_stream(f"{root}/{shard['name']}.index") as file:
                index = ShardIndex(file.read())
            if wanted is None:
                asked = np.unique(index.keys[index.keyed])
            first, copies = index.find(asked)
            rows, named = ragged(first, copies), np.repeat(asked, copies)
            without = np.flatnonzero(~index.keyed) if wanted is None else np.zeros(0, np.int64)
            with store.open_input_file(f"{root}/{shard['name']}.ids") as file:
                for key, row in [*((None, x) for x in without.tolist()), *zip(named.tolist(), rows.tolist(), strict=True)]:
                    a, b = index.bounds[row : row + 2].tolist()
                    ids = np.frombuffer(file.read_at(index.width * (b - a), index.width * a), f"<u{index.width}")
                    yield key, shard["start"] + a, ids.astype("<u4").tobytes()

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for row in run(batches):
            block.append(row)
            size += len(row[2])
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*block, strict=True), kinds, strict=True)], names=["key", "start", "ids"])
                block, size = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*block, strict=True), kinds, strict=True)], names=["key", "start", "ids"])

    kinds = [pa.int64(), pa.int64(), pa.binary()]
    return shards.select("name", "start", "first", "last").repartition("name").mapInArrow(batched, "key bigint, start bigint, ids binary")


def token_ids(documents: DataFrame, tokenizer: str, folder: str | None = None, end: int = 1) -> DataFrame:
    """Write the documents' token ids, then read back where each one lies and a checksum of its ids."""
    folder = folder or work_dir(documents.sparkSession, "tokens")
    found = read_tokens(write_tokens(documents, folder, tokenizer, end), folder)
    return found.select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token store of all documents, for the tokenizer file in the folder TOKENIZER_DIR."""
    return token_ids(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
