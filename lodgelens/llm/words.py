"""Words of many texts at once: numpy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text that one piece holds, unless a single text is longer.
PIECE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Bytes that belong to words: all but blanks.
BLANK_SEPARATED = _table(bytes([0x20, *range(0x09, 0x0E)]))
#: Bytes that belong to words: digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = _table(bytes(x for x in range(128) if not chr(x).isdigit() and not chr(x).islower()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Texts:
    """Consecutive texts of one column. Text i is data[bounds[i]:bounds[i + 1]]; a null is empty."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.bounds, self.first)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        return np.diff(running(flags)[self.bounds])


def running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each byte, then in all."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


class SpanHashes:
    """64-bit polynomial hashes of any spans of the bytes."""

    def __init__(self, data: np.ndarray) -> None:
        size = PIECE_BYTES if len(data) <= PIECE_BYTES else 1 << len(data).bit_length()
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hashes of all spans of `size` bytes, in order; not comparable with those of `of`."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count])


@dataclass
class Words:
    """All words of some texts, in order: byte span, number of the text, and hash of each word."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Number of words before each text, then of all."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def find_words(texts: Texts, inside: np.ndarray = BLANK_SEPARATED, hashes: SpanHashes | None = None, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes marked in `inside`; no word reaches into the next text.

    `cuts` marks further bytes at which a new word begins.
    """
    word = inside[texts.data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    if cuts is not None:
        begins |= cuts & word
    heads = texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]
    begins[heads] = word[heads]
    stops = word.copy()
    stops[:-1] &= ~word[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    return Words(starts, ends, text, (hashes or SpanHashes(texts.data)).of(starts, ends), np.bincount(text, minlength=len(texts)))


def line_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of all lines, without their line breaks; those of length 0 at a text's end are left out."""
    heads = texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]
    starts = np.union1d(heads, np.flatnonzero(texts.data == ord("\n")) + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    return starts, ends - (texts.data[ends - 1] == ord("\n"))


def ngrams(words: Words, n: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of n words within one text.

    `among` limits the runs to those that begin at the given words.
    """
    last = len(words.hashes) - n + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(last) if among is None else among[among < last]
    at = at[words.text[at] == words.text[at + n - 1]]
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words.hashes[at + k]
    return at, mix(total)


def combine(hashes: np.ndarray, n: int, step: int) -> np.ndarray:
    """Hash of every n items that lie `step` apart, at the place of the first."""
    size = max(0, len(hashes) - (n - 1) * step)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k * step : k * step + size]
    return mix(total)


def repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier item of the same text, and which equal any other."""
    key = mix(hashes + text.astype(np.uint64) * np.uint64(_BASE_INVERSE))
    order = np.argsort(key, kind="stable")
    equal = key[order[1:]] == key[order[:-1]]
    later = np.zeros(len(key), bool)
    later[order[1:]] = equal
    either = later.copy()
    either[order[:-1]] |= equal
    return later, either


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices starts[0], starts[0] + 1, ... for counts[0] items, then those of the next, and so on."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about `size` bytes, so that memory stays bounded."""
    column = column.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None and len(column) else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        bounds = offsets[begin : end + 1].astype(np.int64)
        yield Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0], begin)
        begin = end


def map_texts(frame: DataFrame, function: Callable[[Texts], list], added: str, text: str = "text") -> DataFrame:
    """`frame` with its text column replaced by the columns `added` that `function` makes of each piece."""
    names = [x for x in frame.columns if x != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(text)):
                kept = batch.select(names).slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, function(piece))], names=[*names, *made])

    made = [x.split()[0] for x in added.split(", ")]
    schema = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in frame.schema if x.name != text), added])
    return frame.mapInArrow(run, schema)
