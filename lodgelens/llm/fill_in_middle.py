"""Texts cut in three and reordered, so that a model learns to fill in a middle.

A text is a sequence of units: runs of Latin letters, and every other character
on its own. Both cuts are drawn as numbers of units. An indexable skip list over
the text finds where they lie: its lowest lane links runs of letters and runs of
other characters, each link with its width in units and in characters, and each
link of an express lane spans several of the lane below. The search adds widths
on its way down, so that a cut costs a few steps however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens.llm.common import read
from lodgelens.llm.words import Texts, pieces, running

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of one lane that a link of the next lane spans.
SPAN = 8
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


@dataclass
class Lane:
    """Links in order: how many units and how many characters each one spans."""

    units: np.ndarray
    chars: np.ndarray


class SkipList:
    """Finds characters by units in consecutive texts.

    `units` and `chars` are the widths of runs. A run is one unit, or as many
    as it has characters.
    """

    def __init__(self, units: np.ndarray, chars: np.ndarray) -> None:
        self.lanes = [Lane(units, chars)]
        while len(self.lanes[-1].units) > SPAN:
            below = self.lanes[-1]
            heads = np.arange(0, len(below.units), SPAN)
            self.lanes.append(Lane(np.add.reduceat(below.units, heads), np.add.reduceat(below.chars, heads)))

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Number of characters before the unit of each rank, counted from 0."""
        left, chars, link = ranks.astype(np.int64), np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for lane in reversed(self.lanes):
            link *= SPAN
            going = np.flatnonzero(link < len(lane.units))
            while len(going):
                going = going[lane.units[link[going]] <= left[going]]
                left[going] -= lane.units[link[going]]
                chars[going] += lane.chars[link[going]]
                link[going] += 1
                going = going[link[going] < len(lane.units)]
        return chars + left


def _runs(texts: Texts) -> tuple[SkipList, np.ndarray, np.ndarray]:
    """The skip list of some texts; how many units and characters lie before each text, then in all."""
    letter = _LETTER[texts.data]
    begins = np.ones(len(letter), bool)
    begins[1:] = letter[1:] != letter[:-1]
    begins[texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]] = True
    heads = np.flatnonzero(begins)
    before = running((texts.data & 0xC0) != 0x80)
    chars = np.diff(before[np.append(heads, len(letter))])
    units = np.where(letter[heads], 1, chars)
    return SkipList(units, chars), np.append(0, np.cumsum(units))[np.searchsorted(heads, texts.bounds)], before[texts.bounds]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Per row: its other columns, then n (units), form, prefix_chars, middle_chars and output.

    Both cuts, and with them the form, are drawn from a hash of the seed and the
    key, so that they are the same in every run; rows with one key are drawn
    alike, and a null key counts as ''. The form is 'plain' for `plain_percent`
    of the texts, for empty ones, and for those that contain a mark; they stay as
    they are. Of the rest, `suffix_first_percent` put the suffix first ('spm'),
    the others the prefix ('psm'). A null text is empty. Columns with the names
    of new ones are replaced.
    """
    added = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    names = [x for x in documents.columns if x != text and x not in added or x == key]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)))
    rows = documents.select(F.struct(*names).alias("row"), F.coalesce(text, F.lit("")).alias("text"), draws.alias("draws"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            for piece in pieces(batch.column("text")):
                skip, units, chars = _runs(piece)
                n = np.diff(units)
                h = draws[piece.first : piece.first + len(piece)]
                cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1) + units[:-1, None]
                at = skip.chars_before(cuts.ravel()).reshape(-1, 2) - chars[:-1, None]
                forms, outputs = [], []
                for i, (a, b) in enumerate(at.tolist()):
                    whole = piece.data[piece.bounds[i] : piece.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                    form = "spm" if h[i, 3] % 100 < suffix_first_percent else "psm"
                    if not whole or h[i, 2] % 100 >= 100 - plain_percent or any(x in whole for x in (PREFIX, SUFFIX, MIDDLE)):
                        form, output = "plain", whole
                    elif form == "psm":
                        output = f"{PREFIX}{whole[:a]}{SUFFIX}{whole[b:]}{MIDDLE}{whole[a:b]}"
                    else:
                        output = f"{SUFFIX}{whole[b:]}{PREFIX}{whole[:a]}{MIDDLE}{whole[a:b]}"
                    forms.append(form)
                    outputs.append(output)
                plain = np.array(forms) == "plain"
                widths = [pa.array(x, pa.int64(), mask=plain) for x in (at[:, 0], at[:, 1] - at[:, 0])]
                row = batch.column("row").slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays([row, pa.array(n), pa.array(forms), *widths, pa.array(outputs, pa.string())], names=["row", *added])

    schema = StructType([rows.schema["row"]])
    for name, kind in added.items():
        schema.add(name, kind)
    return rows.mapInArrow(cut, schema).select("row.*", *added)


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    rest = F.substr(front, F.lit(4))
    prefix_first = F.concat(F.substring_index(rest, SUFFIX, 1), middle, F.substring_index(front, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(front, PREFIX, -1), middle, F.substring_index(rest, PREFIX, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def document_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with checksums of the output and of the text restored from it."""
    made = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
