"""Cuts and forms against a plain scan, on texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from lodgelens.llm.fill_in_middle import SkipList, document_cuts, fill_in_middle, restore

ODD = [None, "", "a", "é", "\n", "ab12 cd", "has <P> inside", "<S", "<M", "tab\tand\r\n𝔘nicode ſharp ß", "a" * 5000, "-" * 5000, "漢字かな交じり文" * 40]


def texts():
    pick = random.Random(5)
    return ODD + ["".join(pick.choice(["word", "é", " ", "x", "7", "<", "𝔘", "\n"]) for _ in range(pick.randrange(400))) for _ in range(150)]


def expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_a_plain_scan(spark):
    rows = [(i, x, "kept", "kept") for i, x in enumerate(texts())]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, form string, lang string"))
    made = made.withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert {x.form for x in made} == {"plain", "psm", "spm"}
    assert sorted((x.doc_id, x.n, x.form, x.prefix_chars, x.middle_chars, x.output) for x in made) == [(i, *expected(i, x)) for i, x, *_ in rows]
    assert all(x.back == (rows[x.doc_id][1] or "") and x.lang == "kept" for x in made)


def test_text_longer_than_a_piece(spark):
    text = "many words, é\n" * 300_000
    (row,) = fill_in_middle(spark.createDataFrame([(3, text)], "doc_id bigint, text string")).collect()
    assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(3, text)


def test_documents_without_key_repeated_and_none(spark, scratch):
    schema = "doc_id bigint, text string"
    spark.createDataFrame([(None, "ab cd"), (7, "ab cd"), (7, "ab cd")], schema).write.parquet(f"{scratch}/documents.parquet")
    rows = document_cuts(spark, scratch).collect()
    digest = hashlib.sha256(b"ab cd").hexdigest()
    assert len(rows) == 3 and {x.restored_sha256 for x in rows} == {digest}
    assert len({tuple(x) for x in rows if x.doc_id == 7}) == 1
    assert fill_in_middle(spark.createDataFrame([], schema)).count() == 0


def test_skip_list_finds_every_rank():
    pick = np.random.default_rng(1)
    chars = pick.integers(1, 9, 3000)
    units = np.where(np.arange(3000) % 2, 1, chars)
    starts = [before + k for before, u, c in zip(np.cumsum(chars) - chars, units, chars, strict=True) for k in (range(c) if u == c else [0])]
    found = SkipList(units, chars).chars_before(np.arange(len(starts) + 1))
    assert found.tolist() == [*starts, int(chars.sum())]
