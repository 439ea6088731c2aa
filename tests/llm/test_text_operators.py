"""The text operators against brute force, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from lodgelens.llm import languages, mixing, near_duplicates, phrases, repeated_passages, repetition, surrogates, token_counts, token_store, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, key string"


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}é" if pick.random() < 0.1 else f"w{pick.randrange(vocabulary)}" for _ in range(n))


def rows():
    base = prose(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    far = " ".join(x if i % 5 else "other" for i, x in enumerate(words))
    texts = [base, near, base, far, None, "", "  \n\t ", "one two", "One TWO", prose(2, 3000), "no-break space 'quoted' it's …. <|endoftext|> Å", ("again and again\n" * 30), *(prose(s, 80) for s in range(3, 12))]
    return [(i, x, "en", None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(frame):
    return {x["doc_id"]: x for x in frame.collect()}


def greedy(word, starts, rest):
    found, at = 0, 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in (rest if at else starts)), 0)
        if not size:
            return 0
        found, at = found + 1, at + size
    return found


def test_word_pieces_match_greedy_search():
    pick = random.Random(5)
    made = lambda n: {"".join(pick.choice("abc") for _ in range(pick.randrange(1, 6))) for _ in range(n)}
    for _ in range(40):
        starts, rest = made(12), made(12)
        counter = token_counts.PieceCounter(starts, rest)
        for word in made(60):
            assert counter.count(word) == greedy(word, starts, rest)


def test_token_counts_of_odd_rows(documents, nothing):
    found = by_id(token_counts.token_counts(documents, ["one", "t"], ["wo"]))
    assert (found[7].n_words, found[7].n_tokens, found[7].n_unknown) == (2, 3, 0)
    assert found[4].n_tokens == found[5].n_tokens == 0 and len(found) == len(rows())
    assert token_counts.token_counts(nothing, [], []).count() == 0


def test_words_without_a_start_of_their_own_count_as_the_model_does():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.PieceCounter(*token_counts.read_pieces(path))
    for word in ("今天天气很好我们去公园散步", "ñandú", "ça", "𝕏", "a𝕏b", "house"):
        assert counter.count(word) == len(model.encode(word))


def test_near_duplicates_match_all_pairs(documents, nothing):
    sets = {}
    for i, text, *_ in rows():
        words = words_of((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_duplicates.near_duplicates(documents))
    assert {i: (len(sets[i]), component[i]) for i in sets} == {i: (x.n_shingles, x.component_id) for i, x in found.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_among_many_similar_classes(spark):
    pick, made = random.Random(8), []
    for base in range(12):
        words = prose(base, 70).split()
        for _ in range(40):
            own = list(words)
            for _ in range(pick.randrange(1, 5)):
                own[pick.randrange(len(own))] = f"v{pick.randrange(6)}"
            made.append(own[pick.randrange(4) : len(own) - pick.randrange(4)])
    pick.shuffle(made)
    sets = [{tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in made]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if x == high else x for x in component]
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(made)], "doc_id bigint, text string")
    assert [x.component_id for _, x in sorted(by_id(near_duplicates.near_duplicates(frame)).items())] == component


def test_repetition_counts(documents):
    for i, x in by_id(repetition.repetition(documents)).items():
        text = rows()[i][1] or ""
        words = words_of(text)
        lines = [y for y in text.split("\n") if words_of(y)]
        triples = Counter(zip(words, words[1:], words[2:]))
        marked = {k + j for k, y in enumerate(zip(words, words[1:], words[2:])) if triples[y] > 1 for j in range(3)}
        assert (x.n_words, x.word_chars, x.n_repeat_words) == (len(words), sum(map(len, words)), len(marked))
        assert (x.n_symbols, x.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert x.repetitive == (i == 11)


def test_mix_meets_targets(spark):
    made = spark.createDataFrame([(i, prose(i, i % 37 + 1), "en", ["a", "b", "c", None][i % 4], "", "") for i in range(800)], SCHEMA)
    found = mixing.mix_sources(made).collect()
    taken, target = Counter(), {}
    for x in found:
        assert 0 <= x.copies <= 2
        taken[x.source] += x.copies * x["size"]
        target[x.source] = x.target
        assert x.target <= 2 * x.source_size + 1e-6
    total = sum(x["size"] for x in found)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(taken[x] == pytest.approx(target[x], rel=0.01) for x in target)


def test_phrases_match_a_scan(spark, documents):
    words = words_of(rows()[9][1])
    items = [(1, " ".join(words[40:52])), (2, "ONE two"), (3, " ".join(words[2990:]) + " " + words[0]), (4, None), (5, "--")]
    found = by_id(phrases.overlaps(documents, spark.createDataFrame(items, "item_id bigint, text string")))
    assert (found[9]["items"], found[9].n_hit) == (["1", "3"], 22)
    assert found[7]["items"] == found[8]["items"] == ["2"] and found[7].n_hit == 2
    assert not found[4]["items"] and not found[0].n_hit


def test_tokens_come_back(documents, nothing, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    twice = documents.union(documents.where("doc_id = 9"))
    shards = token_store.write_tokens(twice, f"{scratch}/store", path, 1)
    found = sorted(token_store.read_tokens(shards, f"{scratch}/store").collect(), key=lambda x: x.start)
    for x in found:
        ids = [*tokenizer.encode(rows()[x.key][1] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(x.ids, "<u4").tolist() == ids and x.start == start
        start += len(ids)
    assert len(found) == len(rows()) + 1
    assert [x.key for x in token_store.read_tokens(shards, f"{scratch}/store", [7, 10**6]).collect()] == [7]
    assert token_store.write_tokens(nothing, f"{scratch}/none", path, 1).count() == 0


def test_perfect_hash_fills_every_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(token_store.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_repeated_passages_go(spark):
    passage = "\n".join(prose(50 + i, 12) for i in range(40))
    made = [(i, f"{prose(i, 9)}\n{prose(i + 90, 9)}\n{passage}\n{prose(i + 70, 9)}", "", "", "", "") for i in range(3)] + [(8, None, "", "", "", ""), (9, "", "", "", "", "")]
    found = by_id(repeated_passages.remove_repeated(spark.createDataFrame(made, SCHEMA)))
    assert found[0].text == made[0][1] and found[8].text is None and found[9].text == ""
    assert len(found[1].text) < 0.5 * len(made[1][1]) and found[1].text.startswith(prose(1, 9))


def test_repeated_passages_of_any_form_match_a_scan(spark):
    span, parts = repeated_passages.SPAN, [prose(200 + i, n) for i, n in enumerate((50, 51, 64, 130, 49))]
    wrapped = ["\n".join(" ".join(prose(210, 130).split()[k::n]) for k in range(n)) for n in range(1, 6)]
    chinese = "".join(chr(0x4E00 + random.Random(4).randrange(3000) + i) for i in range(80))
    passages = [*parts, *wrapped, chinese]
    texts = [f"{prose(300 + i, 7)} {x} {prose(400 + i, 7)}" for i, x in enumerate([*passages, *passages])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    seen, found = {}, by_id(repeated_passages.remove_repeated(frame))
    for i, text in enumerate(texts):
        words = re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]+", text)
        gone = set()
        for k in range(len(words) - span + 1):
            first = seen.setdefault(tuple(words[k : k + span]), (i, k))
            if first[0] != i or first[1] + span <= k:
                gone.update(range(k, k + span))
        left = re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]+", found[i].text)
        assert left == [x for k, x in enumerate(words) if k not in gone]
        assert bool(gone) == (found[i].n_removed > 0) == (i >= len(passages) and i != len(passages) + 4)
    again = by_id(repeated_passages.remove_repeated(spark.createDataFrame([(1, "again and over " * 90)], "doc_id bigint, text string")))[1]
    assert span <= len(again.text.split()) <= 2 * span


def test_surrogates_keep_form_and_identity(spark):
    # People, numbers and passwords are made up for the test.
    text = "Mrs. Anna Berg (anna.berg@mail.example.com, +1 (212) 555-0147) paid with 4111 1111 1111 1111. password=hunter2hunter2"
    made = spark.createDataFrame([(1, text, "", "", "", ""), (2, "Frau Berg wrote from 10.20.30.40", "", "", "", ""), (3, None, "", "", "", "")], SCHEMA)
    found = by_id(surrogates.replace_entities(made, b"secret"))
    assert not re.search(r"Anna|Berg|anna|0147|4111 1111|hunter2", found[1].text) and found[3].text is None
    assert re.match(r"Mrs\. (\w+a) (\w+) \(", found[1].text)[2] == found[2].text.split()[1]
    card = [int(x) for x in re.search(r"with ([\d ]{19})", found[1].text)[1] if x != " "]
    assert surrogates._luhn(card) % 10 == 0
    crowded = spark.createDataFrame([("given n", f"{a}{b}") for a in "abcdefg" for b in "abcdefgh"], "kind string, value string")
    drawn = surrogates.draw_surrogates(crowded, b"secret").collect()
    assert len({x.surrogate for x in drawn}) == len(drawn) == 56


def test_phone_numbers_without_country_code(spark):
    # The numbers are made up for the test.
    numbers = ["(212) 555-0147", "212-555-0147", "212.555.0147", "1-212-555-0147", "(020) 7946 0958", "0171/1234567", "01 23 45 67 89"]
    others = ["2024-01-15", "01-02-2024 12:30", "10.20.30", "1234567", "3.141.5926"]
    made = spark.createDataFrame([(i, f"Call {x}, or not") for i, x in enumerate([*numbers, *others])], "doc_id bigint, text string")
    found = by_id(surrogates.replace_entities(made, b"secret"))
    for i, x in enumerate(numbers):
        assert found[i].n_entities == 1 and x not in found[i].text
        assert re.sub(r"\d", "0", found[i].text) == re.sub(r"\d", "0", f"Call {x}, or not")
    assert all(found[i + len(numbers)].text == f"Call {x}, or not" for i, x in enumerate(others))


def edits(word):
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {word} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def test_misspellings_match_all_edits():
    lexicon = toxicity.Lexicon([], ["fool", "fooling", "clod"])
    close = edits("fool") | edits("fooling") | edits("clod")
    for word in close | {x for y in list(close)[::7] for x in list(edits(y))[::9]}:
        assert lexicon.near(word) == (word in close)


def test_toxicity_of_unseen_texts(spark):
    made = [(i, prose(i, 60) + (" such a nitwit" if i % 4 == 0 else ""), "", "", "", "") for i in range(400)] + [(1000, "you nittwit", "", "", "", ""), (1001, None, "", "", "", "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    found = by_id(toxicity.toxicity(spark.createDataFrame(made, SCHEMA), labels))
    assert all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and found[1001].score < 0.5
    assert all(x.score == 0 for x in toxicity.toxicity(spark.createDataFrame(made, SCHEMA), labels.limit(0)).collect())


def test_languages(spark, nothing):
    words = {"en": "the house and this thing with that other", "de": "das haus und der mit einer anderen sache"}
    pick = random.Random(3)
    made = [(i, " ".join(pick.choices(words[k].split(), k=30)), k if i % 9 else None, f"{k}.example", "", "") for i in range(200) for k in [["en", "de"][i % 2]]]
    made += [(900, None, None, None, "", ""), (901, "12 34 !", "en", None, "", "")]
    found = {x.key: x for x in languages.identify_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert all(found[i].language == ["en", "de"][i % 2] and found[i].accepted for i in range(200))
    assert not found[900].accepted and not found[901].accepted
    assert languages.identify_documents(nothing).count() == 0


def test_rare_languages_are_learned(spark):
    common, rare = "the house and this thing with that other", "talo ja tuo asia sekä muu jokin kissa"
    pick = random.Random(6)
    made = [(i, " ".join(pick.choices((rare if i in (5, 6) else common).split(), k=20)), "fi" if i in (5, 6) else "en", None, "", "") for i in range(12_000)]
    found = {x.key: x for x in languages.identify_documents(spark.createDataFrame(made, SCHEMA)).where("key < 10").collect()}
    assert [found[i].language for i in range(10)] == ["fi" if i in (5, 6) else "en" for i in range(10)]


def test_mix_keeps_rows_without_an_id_or_with_the_same(spark):
    made = spark.createDataFrame([([None, 1, i][i % 3], prose(i, i % 17 + 20), "en", ["a", "b"][i % 2], str(i), "") for i in range(600)], SCHEMA)
    target = {x.source: x.target for x in mixing.mix_sources(made).collect()}
    taken, ids = Counter(), Counter()
    for x in corpus_pipeline.weighted_mix(spark, made, "").collect():
        taken[x.source] += len(words_of(x.text))
        ids[x.doc_id] += 1
    assert all(taken[x] == pytest.approx(target[x], rel=0.01) for x in target) and ids[None] > 200 and ids[1] > 200


def test_all_mentions_of_a_name_get_one_surrogate(spark):
    # People are made up for the test.
    text = "Mrs. Berg called. Berg left, and BERG-LOHR too; Berg's iceberg stayed. Mr. Tom O'Hara, or Tom, saw a tom. O'Hara ran."
    found = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"secret").first()
    form = r"Mrs\. (\w+) called\. \1 left, and (\w+)-LOHR too; \1's iceberg stayed\. Mr\. (\w+) (\w'\w+), or \3, saw a tom\. \4 ran\."
    names = re.fullmatch(form, found.text)
    assert names and names[2] == names[1].upper() and not {"Berg", "Tom", "O'Hara"} & set(names.groups()) and found.n_entities == 8


def test_phrases_of_one_repeated_word(spark):
    item, other = "again " * 1000, prose(5, 12)
    texts = [(1, "again " * 300_000), (2, "again " * 9 + "end"), (3, f"so {other} it is"), (4, None)]
    items = spark.createDataFrame([("a", item), ("b", item), (None, other), ("c", None)], "item_id string, text string")
    found = by_id(phrases.overlaps(spark.createDataFrame(texts, "doc_id long, text string"), items))
    assert [(found[i].n_hit, found[i]["items"]) for i in (1, 2, 3, 4)] == [(300_000, ["a", "b"]), (0, []), (12, []), (0, [])]


def test_lookup_opens_only_shards_in_range(spark, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    made = spark.createDataFrame([(None, "none"), *((i, f"text {i}") for i in range(0, 400, 2))], "doc_id long, text string").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows, yet several shards
    try:
        shards = token_store.write_tokens(made, scratch, tokenizer, 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    everything = {r.key: r.ids for r in token_store.read_tokens(shards, scratch).collect()}
    low, high = shards.where("last < 100").collect(), shards.where("first > 100").collect()
    for shard in [*low, *high]:
        os.truncate(f"{scratch}/{shard.name}.index", 0)
    found = token_store.read_tokens(shards, scratch, [100, 101]).collect()
    assert len(everything) == 201 and len(low) + len(high) > 0 and [(r.key, r.ids) for r in found] == [(100, everything[100])]
