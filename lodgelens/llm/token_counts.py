"""Number of word pieces of each text, by greedy longest match in linear time.

The vocabulary becomes a trie with failure links. Each link knows how many
pieces end when it is followed, so that one pass over a word's characters
counts its pieces without building them (Song et al., "Fast WordPiece
Tokenization", 2021).
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read

#: Words are runs of letters, digits and underscores; any other visible character is a word of its own.
WORD = re.compile(r"\w+|[^\w\s]")
#: Words whose counts a worker remembers.
REMEMBERED = 1 << 19


class PieceCounter(dict):
    """Pieces of a word by greedy longest match; 0 where the vocabulary can't spell it."""

    def __init__(self, starts: Iterable[str], continuations: Iterable[str], by_bytes: bool = False) -> None:
        """`starts` may begin a word, `continuations` may follow.

        An empty start is a piece of its own, after which any continuation may
        come. With `by_bytes`, letters without a piece count one for each byte.
        """
        super().__init__()
        self.by_bytes = by_bytes
        self.steps: list[dict[str, int]] = [{}, {}]  # of node 0 a word begins, of node 1 it goes on
        starts, continuations = list(starts), list(continuations)
        ends = {}
        if by_bytes:
            for letter in set().union(*starts, *continuations):
                self.steps[1][letter] = len(self.steps)
                ends[len(self.steps)] = len(letter.encode())
                self.steps.append({})
        for root, words in enumerate((starts, continuations)):
            for word in filter(None, words):
                node = root
                for letter in word:
                    if letter not in self.steps[node]:
                        self.steps[node][letter] = len(self.steps)
                        self.steps.append({})
                    node = self.steps[node][letter]
                ends[node] = 1
        self.link: list[int | None] = [None] * len(self.steps)
        self.popped = [0] * len(self.steps)
        if "" in starts:
            self.link[0], self.popped[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for letter, node in self.steps[parent].items():
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = 1, ends[node]
                    continue
                back, popped = self.link[parent], self.popped[parent]
                while back is not None and letter not in self.steps[back]:
                    back, popped = self.link[back], popped + self.popped[back]
                if back is not None:
                    self.link[node], self.popped[node] = self.steps[back][letter], popped

    def count(self, word: str) -> int:
        node, pieces = 0, 0
        for letter in word:
            while (onward := self.steps[node].get(letter)) is None:
                if node == 1 and self.by_bytes:
                    pieces += len(letter.encode())
                    break
                if self.link[node] is None:
                    return 0
                pieces += self.popped[node]
                node = self.link[node]
            else:
                node = onward
        while node != 1:
            if self.link[node] is None:
                return 0
            pieces += self.popped[node]
            node = self.link[node]
        return pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.count(word)
        return found


def read_pieces(path: str) -> tuple[list[str], list[str], bool]:
    """Pieces that begin a word, pieces that continue one, and whether bytes have pieces, from a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [x[1:] for x in pieces if x[0] == "▁"], [x for x in pieces if x[0] != "▁"], any(map(model.is_byte, range(model.get_piece_size())))


def token_counts(documents: DataFrame, starts: list[str], continuations: list[str], by_bytes: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, n_words, n_tokens and n_unknown.

    A word that the vocabulary can't spell is one token and counts as unknown.
    Null and empty texts have zeros. Every input row gives one row, repeated
    keys included; other columns are ignored. The vocabulary, a list of fixed
    size, goes to every executor.
    """
    shared = documents.sparkSession.sparkContext.broadcast((starts, continuations, by_bytes))
    counters: list[PieceCounter] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = (counters or [PieceCounter(*shared.value)])[0]
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                pieces = [counter[word] for word in WORD.findall(value.as_py() or "")]
                unknown = pieces.count(0)
                rows.append((len(pieces), sum(pieces) + unknown, unknown))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([row[i] for row in rows], pa.int64()) for i in range(3))], names=["key", "n_words", "n_tokens", "n_unknown"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counted = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_words bigint, n_tokens bigint, n_unknown bigint")
    return counted.withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word-piece lengths of all documents, to plan batches and budgets before encoding them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read(spark, data_dir, "documents"), *read_pieces(path))
