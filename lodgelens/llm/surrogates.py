"""Replacement of personal data by surrogates of the same kind and form.

A surrogate is drawn from a keyed hash of what it replaces, so that the same
person, address or number gets the same surrogate in all texts. It keeps the
form: digits stay digits, letters keep their case and script, card numbers
stay valid, and given names keep the gender of their title. A check over all
texts finds surrogates that two entities share, or that some text really holds,
and draws them again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import keep, read

#: Draws after which a surrogate may be longer than its entity, for forms that have too few values.
TIGHT = 8
_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
_MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
_TITLE = re.compile(rf"\b({'|'.join([*_FEMALE, *_MALE, 'Dr', 'Prof'])})\b\.? +(?=[^\W\d_a-zà-ÿ])")
_NAME = r"(?:[^\W\d_]')?[^\W\d_]{2,}(?:[-'](?!s\b)[^\W\d_]+)*"
_NAMES = re.compile(rf"({_NAME})(?: ({_NAME}))?")
_WORD, _PART = re.compile(_NAME), re.compile(r"[^\W\d_]{2,}")
#: Kind, characters of which the pattern needs one, if any, and the pattern; its first group is the entity.
_PATTERNS = (
    ("email", "@", re.compile(r"(?<![\w.+-])([\w.+-]+@[\w-]+(?:\.[\w-]+)+)")),
    ("secret", "=", re.compile(r"(?i)\b(?:password|passwd|pwd|token|secret|api_?key|access_?key)\b\s*=\s*[\"']?([^\s\"']{8,})")),
    ("secret", "", re.compile(r"\b((?:AKIA|ASIA)[0-9A-Z]{16})\b")),
    ("phone", "+", re.compile(r"(\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\d)")),
    ("card", "", re.compile(r"(?<![\d.-])(\d{4}([ -]?)\d{4}\2\d{4}\2\d{1,7})(?![\d-])")),
    ("address", ".", re.compile(r"(?<![\d.])(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?!\.?\d)")),
    ("number", "-", re.compile(r"(?<![\d-])(\d{3}-\d{2}-\d{4})(?![\d-])")),
    # Without a country code: (212) 555-0147, 212-555-0147, 1-212-555-0147; (020) 7946 0958, 0171/1234567; 01 23 45 67 89.
    ("phone", "0123456789", re.compile(
        r"(?<![\w.+/-])((?:1[ .-])?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}([ .-])\d{3}\2\d{4})"
        r"|(?:\(0\d{1,4}\)[ -]?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,5}|0\d([ .-])\d\d(?:\3\d\d){3})(?![\w-]|\.\d)", re.ASCII)),
)
_SCRIPTS = (("abcdefghijklmnopqrstuvwxyz", "bdfgklmnprstvz", "aeiou"), ("абвгдежзийклмнопрстуфхцчшщъыьэюя", "бвгдклмнпрстз", "аеиоу"), ("αβγδεζηθικλμνξοπρστυφχψω", "βγδκλμνπρστ", "αειου"))


def _later_mentions(text: str, found: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str, str]]:
    """Mentions without a title of people who are `found` with one, capitalised as names are."""
    known = {name.casefold(): kind for _, _, kind, name in found if kind == "family" or kind.startswith("given")}
    taken, at = sorted(found), 0
    for word in _WORD.finditer(text) if known else ():
        # A double name counts as a whole, or else by its parts.
        for name in [word] if word[0].casefold() in known else _PART.finditer(text, *word.span()):
            while at < len(taken) and taken[at][1] <= name.start():
                at += 1
            free = at == len(taken) or taken[at][0] >= name.end()
            if free and name[0].casefold() in known and not name[0][0].islower():
                yield *name.span(), known[name[0].casefold()], name[0]


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of all personal data in the text, in order and apart from each other."""
    found: list[tuple[int, int, str, str]] = []

    def add(start: int, end: int, kind: str) -> None:
        if all(end <= a or start >= b for a, b, _, _ in found):
            found.append((start, end, kind, text[start:end]))

    for kind, needed, pattern in _PATTERNS:
        if not needed or any(x in text for x in needed):
            for match in pattern.finditer(text):
                add(*match.span(1), kind)
    for title in _TITLE.finditer(text):
        names = _NAMES.match(text, title.end())
        if names:
            gender = "f" if title[1] in _FEMALE else "m" if title[1] in _MALE else "n"
            second = names[2] is not None and names[2][0].isupper()
            if second:
                add(*names.span(1), f"given {gender}")
            add(*names.span(2 if second else 1), "family")
    return sorted([*found, *_later_mentions(text, found)])


def _luhn(digits: list[int]) -> int:
    """Sum that is divisible by 10 for valid card numbers."""
    return sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(digits)))


def surrogate(kind: str, value: str, secret: bytes, draw: int = 0) -> str:
    """The draw-th stand-in for the value: of its kind and form, the same for the same secret."""
    seed = hashlib.blake2b(f"{kind}\0{value.casefold()}\0{draw}".encode(), key=secret[:64], digest_size=32).digest()
    stream = int.from_bytes(hashlib.shake_256(seed).digest(2 * len(value.encode()) + 64), "big")

    def pick(choices: str) -> str:
        nonlocal stream
        stream, at = divmod(stream, len(choices))
        return choices[at]

    def like(letter: str, at: int = 0) -> str:
        if letter.isdigit():
            return pick("0123456789")
        alphabet, consonants, vowels = next((x for x in _SCRIPTS if letter.lower() in x[0]), _SCRIPTS[0])
        drawn = pick(alphabet) if kind not in ("family",) and not kind.startswith("given") else pick(vowels if at % 2 else consonants)
        return drawn.upper() if letter.isupper() else drawn

    longer = "".join(pick("0123456789") for _ in range(draw - TIGHT))
    if kind == "address":
        return ".".join(str(int(pick("12")) * 100 + int(pick("01234")) * 10 + int(pick("0123456789"))) for _ in range(4)) + longer
    if kind == "phone":
        code = re.match(r"(?:\+\d{1,3})?", value)[0]
        return code + "".join(like(x) if x.isdigit() else x for x in value[len(code) :]) + longer
    if kind == "email":
        name, _, domain = value.partition("@")
        hidden = "".join(like(x) if x.isalnum() else x for x in f"{name}@{domain.rpartition('.')[0]}")
        return f"{hidden}{longer}.example"  # an ending that no real address has
    made = [like(x, i) if x.isalnum() else x for i, x in enumerate(value)]
    if kind == "card":
        places = [i for i, x in enumerate(value) if x.isdigit()]
        made[places[0]] = value[places[0]]
        if _luhn([int(value[i]) for i in places]) % 10 == 0:
            made[places[-1]] = "0"
            made[places[-1]] = str(-_luhn([int(made[i]) for i in places]) % 10)
    if kind in ("given f", "given m"):
        vowel = next((x for x in _SCRIPTS if value[0].lower() in x[0]), _SCRIPTS[0])[2]
        made[-1] = vowel[0] if kind == "given f" else vowel[3]
    return "".join(made) + ("".join(map(like, "a" * (draw - TIGHT))) if kind.startswith(("given", "family")) else longer)


def draw_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """A surrogate for each distinct (kind, value), none of them shared or in use."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(surrogate=[surrogate(*x, secret, n) for *x, n in zip(rows["kind"], rows["value"], rows["draw"], strict=True)])

    schema = "kind string, value string, draw int, surrogate string"
    drawn = keep(entities.select("kind", "value").distinct().withColumn("draw", F.lit(0)).mapInPandas(draw, schema))
    while True:
        shared = drawn.groupBy("surrogate").agg(F.min(F.struct("draw", "kind", "value")).alias("owner"), F.count("*").alias("many")).where("many > 1")
        shared = drawn.join(shared, "surrogate").where(F.struct("draw", "kind", "value") != F.col("owner")).select("kind", "value")
        used = drawn.join(entities.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi").select("kind", "value")
        again = keep(shared.union(used).distinct())
        if not again.limit(1).count():
            return drawn.drop("draw")
        redrawn = drawn.join(again, ["kind", "value"], "left_semi").withColumn("draw", F.col("draw") + 1).drop("surrogate").mapInPandas(draw, schema)
        drawn = keep(drawn.join(again, ["kind", "value"], "left_anti").unionByName(redrawn))


def replace_entities(documents: DataFrame, secret: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, its text with surrogates, and n_entities (replaced in it).

    E-mail, network and phone numbers, card and identity numbers, passwords and
    keys, and names after a title are replaced, the names also where they stand in
    the same text without a title. Values that differ only in case
    are the same. Null texts stay null. Rows that share a key each keep their own
    text. Phone numbers need a country code, or the grouping of a national form.
    Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "value": v.casefold()} for _, _, k, v in find_entities(x.as_py() or "")] for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text"), pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))], names=["key", "text", "found"])

    detected = rows.mapInArrow(detect, f"key {kind}, text string, found array<struct<kind: string, value: string>>")
    mentions = keep(detected.select("key", F.explode(F.array_distinct("found")).alias("entity")).select("key", "entity.*").distinct())
    drawn = draw_surrogates(mentions, secret)
    known = mentions.join(drawn, ["kind", "value"]).groupBy("key").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("known")).withColumnRenamed("key", "_key")
    private = detected.where("size(found) > 0").select("key", "text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, own in zip(batch.column("text").to_pylist(), batch.column("known").to_pylist(), strict=True):
                names = {(x["kind"], x["value"]): x["surrogate"] for x in own}
                at, parts, found = 0, [], find_entities(value)
                for start, end, kind, entity in found:
                    parts += [value[at:start], _cased(names[kind, entity.casefold()], entity)]
                    at = end
                texts.append("".join([*parts, value[at:]]))
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["key", "text", "n_entities"])

    replaced = private.join(known, private["key"].eqNullSafe(known["_key"])).select("key", "text", "known").mapInArrow(replace, f"key {kind}, text string, n_entities bigint")
    clean = detected.where("size(found) = 0").select("key", "text", F.lit(0).cast("long").alias("n_entities"))
    return clean.unionByName(replaced).withColumnsRenamed({"key": key, "text": text})


def _cased(made: str, original: str) -> str:
    """The surrogate in the letter case of this mention."""
    return "".join(x.upper() if y.isupper() else x for x, y in zip(made, original.ljust(len(made)), strict=False))


def private_documents(spark: SparkSession, data_dir: str, secret: bytes = b"change me for each release") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_entities(read(spark, data_dir, "documents"), secret)
