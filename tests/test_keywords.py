"""TF-IDF keyword jobs: hand-worked cases, tokenizer laws and DuckDB oracles."""

import pytest
from pyspark.sql import functions as F

from lodgelens.functions.text import tokens
from lodgelens.plans import keywords
from oracle import assert_same, data_dir


def _docs(spark):
    rows = [
        ("a1", "Cozy loft, cozy view!"),
        ("a2", "Loft (near park)"),
        ("a3", "park-side; it's quiet"),
        ("a4", None),
    ]
    return spark.createDataFrame(rows, "id string, description string")


def _ranked(df):
    return [(r.rank, r.term, r.score) for r in df.orderBy("rank").collect()]


def test_listing_selection_ignores_case_and_has_no_log(spark):
    got = _ranked(keywords.keywords_of_listing(_docs(spark), "A1"))
    assert got == [(1, "cozy", 2.0), (2, "view", 1.0), (3, "loft", 0.5)]


def test_ties_break_by_term_descending(spark):
    got = _ranked(keywords.keywords_of_listing(_docs(spark), "a2"))
    assert [(r, t) for r, t, _ in got] == [(1, "park"), (2, "near"), (3, "loft")]
    assert got[0][2] == pytest.approx(4 / 3) and got[2][2] == pytest.approx(2 / 3)


def test_unknown_listing_gives_no_rows(spark):
    assert keywords.keywords_of_listing(_docs(spark), "zz").count() == 0


def test_tokenizer_rules(spark):
    # Made-up descriptions exercising every tokenizer rule.
    rows = [
        ("İstanbul flat",),
        ("a\tb  c d",),
        ('x,y.z!w?v:u)t(s/r"q',),
        ("park-side; it's 2br",),
        ("ΣΑΣ",),
        (None,),
        ("  ,.  ",),
    ]
    df = spark.createDataFrame(rows, "d string").select(tokens("d").alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0] == ["i̇stanbul", "flat"]
    assert got[1] == ["a\tb", "c d"]
    assert got[2] == list("xyzwvutsrq")
    assert got[3] == ["park-side;", "it's", "2br"]
    assert got[4] == ["σας"]
    assert got[5] == [] and got[6] == []


def test_keywords_written_as_one_ranked_file(spark, scratch):
    out = f"{scratch}/kw"
    result = keywords.keywords_of_listing(_docs(spark), "a2")
    from lodgelens.sources.sinks import write_keywords

    write_keywords(result, out)
    import glob

    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0].startswith("park,1.333") and lines[2] == "loft,0.6666666666666666"


ORACLES = [
    ("listing_keywords", keywords.listing_keywords, keywords.LISTING_KEYWORDS_SQL),
    ("area_keywords", keywords.area_keywords, keywords.AREA_KEYWORDS_SQL),
    ("labeled_area_keywords", keywords.labeled_area_keywords, keywords.LABELED_AREA_KEYWORDS_SQL),
    ("enriched_listing_keywords", keywords.enriched_listing_keywords, keywords.LISTING_KEYWORDS_SQL),
    ("all_listing_keywords", keywords.all_listing_keywords, keywords.ALL_LISTING_KEYWORDS_SQL),
    ("all_neighbourhood_keywords", keywords.all_neighbourhood_keywords, keywords.ALL_NEIGHBOURHOOD_KEYWORDS_SQL),
    ("all_group_keywords", keywords.all_group_keywords, keywords.ALL_GROUP_KEYWORDS_SQL),
    ("listing_tokens", keywords.listing_tokens, keywords.LISTING_TOKENS_SQL),
    ("document_frequency", keywords.document_frequency, keywords.DOCUMENT_FREQUENCY_SQL),
    ("corpus_stats", keywords.corpus_stats, keywords.CORPUS_STATS_SQL),
    ("area_term_counts", keywords.area_term_counts, keywords.AREA_TERM_COUNTS_SQL),
    ("term_search", keywords.term_search, keywords.TERM_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb(spark, data_root, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), sql, folder)


def test_ranking_order_matches_duckdb(spark, data_root):
    from oracle import duckdb_rows

    folder = data_dir("sf0.1")
    got = [(r.rank, r.term) for r in keywords.area_keywords(spark, folder).orderBy("rank").collect()]
    _, want = duckdb_rows(keywords.AREA_KEYWORDS_SQL + " ORDER BY rank", folder)
    assert got == [(r[0], r[1]) for r in want]


def test_document_frequency_laws(spark, data_root):
    df = keywords.document_frequency(spark, data_dir("sf0.01"))
    bad = df.where((F.col("doc_freq") < 1) | (F.col("doc_freq") > F.col("n_docs")) | (F.col("doc_freq") > F.col("term_count")))
    assert bad.count() == 0


def test_approx_document_frequency_top_bounds(spark, data_root):
    folder = data_dir("sf0.01")
    exact = {r.term: r.doc_freq for r in keywords.document_frequency(spark, folder).collect()}
    n = spark.read.parquet(f"{folder}/listings.parquet").count()
    est = {r.term: r.doc_freq_estimate for r in keywords.approx_document_frequency_top(spark, folder).collect()}
    assert len(est) == min(1000, len(exact))
    assert all(abs(est[t] - exact[t]) <= 0.001 * n for t in est)
    d = sorted(exact.values(), reverse=True)[min(1000, len(exact)) - 1]
    assert all(t in est for t, v in exact.items() if v >= d + 0.002 * n)
    assert all(exact[t] >= d - 0.002 * n for t in est)


def test_approx_distinct_terms_by_area_bounds(spark, data_root):
    from oracle import duckdb_rows

    folder = data_dir("sf0.1")
    got = {(r.neighbourhood, r.neighbourhood_group): (r.distinct_terms_estimate, r.listings)
           for r in keywords.approx_distinct_terms_by_area(spark, folder).collect()}
    sql = "WITH " + keywords.LABELLED_DOCS_SQL + """
    SELECT neighbourhood, neighbourhood_group, count(DISTINCT t) AS n, any_value(l) AS listings
    FROM (SELECT neighbourhood, neighbourhood_group, unnest(tokens) AS t,
                 count(*) OVER (PARTITION BY neighbourhood, neighbourhood_group) AS l FROM docs) GROUP BY ALL"""
    _, rows = duckdb_rows(sql, folder)
    within5 = 0
    for nb, grp, n, _ in rows:
        est, _listings = got[(nb, grp)]
        assert abs(est - n) <= 0.10 * n
        within5 += abs(est - n) <= 0.05 * n
    assert within5 >= 0.95 * len(rows)
