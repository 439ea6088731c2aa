"""Stages of the corpus pipeline on documents made up for the tests, some without an id or with one that repeats."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_0 string"
WORDS = "the river runs past old houses where people keep boats and talk about weather food music work and their children".split()


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(key, text, "en", "web", len(text or ""), "kept") for key, text in rows], SCHEMA)


def texts(found):
    return sorted((x.doc_id is None, x.doc_id, x.text) for x in found.collect())


def expected(rows):
    return sorted((key is None, key, text) for key, text in rows)


def test_each_row_is_judged_alone(spark, scratch):
    passage = prose(99, 30)
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, prose(1)), (5, prose(2)), (7, prose(3))]
    leaked = [(None, f"{prose(4)} {passage}"), (5, f"{passage} {prose(5)}"), (8, passage)]
    assert texts(corpus_pipeline.without_benchmark(spark, frame(spark, clean + leaked), scratch)) == expected(clean)

    wordless = [(None, "12 34 .. 56"), (5, "0000 0000"), (9, "7")]
    assert texts(corpus_pipeline.known_language(spark, frame(spark, clean + wordless), scratch)) == expected(clean)

    copies = [(None, prose(1)), (5, prose(1)), (None, prose(6)), (7, prose(2))]
    left = corpus_pipeline.one_of_each(spark, frame(spark, clean + copies), scratch)
    assert left.columns == [x.split()[0] for x in SCHEMA.split(", ")]
    assert sorted(x.text for x in left.collect()) == sorted(prose(i) for i in (1, 2, 3, 6))


def test_run_chains_all_stages(spark, scratch):
    rows = [(i, prose(i % 25)) for i in range(40)] + [(40, prose(99, 30)), (41, "12 .. 34")]
    frame(spark, rows).drop("row_0").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", prose(99, 30))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    assert {x.doc_id % 25 for x in found} <= set(range(25)) and not {40, 41} & {x.doc_id for x in found}
    assert [x.start for x in found] == [sum(y.n_tokens for y in found[:i]) for i in range(len(found))]
    words = sum(len(prose(x.doc_id % 25).split()) for x in found)
    assert abs(words - 1.5 * 25 * 60) <= 60
