"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import decontamination, language, near_duplicates, nearest_vectors, personal_data, quality, repeated_passages, sharding, subword, toxicity
from tarmac.llm.components import components
from tarmac.llm.queries import vocabulary_file
from tarmac.llm.suffixes import longest_repeats, suffix_array

ODD = [None, "", " \n\t", "x", "日本語 ß é 😀", "a b " * 3000]


def words(draw: random.Random, n: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


def docs(spark, texts: list, **more):
    """Documents with ids from 0 on, and further columns whose names the operators use themselves."""
    extra = {"node": "clash", "row": "clash", "task": "clash", "mark": None} | more
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in extra)).repartition(3)


def test_components_match_a_plain_search(spark):
    draw = random.Random(4)
    links = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(220)]
    parent = {n: n for n in range(301)}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = dict(components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect())
    assert got == {n: root(n) for n in {x for a, b in links if a != b for x in (a, b) if a != b}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_suffix_arrays_match_sorting():
    draw = random.Random(2)
    for _ in range(500):
        s = [draw.randint(0, draw.choice([1, 3])) for _ in range(draw.randint(0, 16))]
        order = suffix_array(s)
        assert order == sorted(range(len(s)), key=lambda i: s[i:])
        common = [max((next((k for k in range(len(s)) if max(i, j) + k >= len(s) or s[i + k] != s[j + k]), 0) for j in range(len(s)) if j != i), default=0) for i in range(len(s))]
        assert longest_repeats(s, order).tolist() == common


@pytest.mark.parametrize("parts", [{}, {"bucket": 5, "mass": 300}])
def test_near_duplicates_match_brute_force(spark, parts):
    draw, texts = random.Random(8), [*ODD, "one two", "ONE  two", "a b " * 3000]
    for _ in range(6):
        text = words(draw, 80).split()
        for _ in range(8):  # each copy changes a word of the one before, so groups are chains
            texts.append(" ".join(text))
            text[draw.randrange(80)] = "new"
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append(set(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(docs(spark, texts), percent=85, **parts).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in got] == [(len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    kept = near_duplicates.without_near_duplicates(docs(spark, texts), percent=85)
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(set(group)) and "node" in kept.columns


def test_shingle_sets_are_made_in_one_step_and_few_at_a_time(spark, monkeypatch):
    draw, dealt, by_task = random.Random(14), [], near_duplicates.by_task
    monkeypatch.setattr(near_duplicates, "by_task", lambda rows, *more: dealt.append(rows) or by_task(rows, *more))
    text = words(draw, 80)
    near_duplicates.near_duplicates(docs(spark, [text, text + " new", words(draw, 80)]))
    plan = dealt[-1]._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("MapInArrow")) == (0, 1)
    made = list(near_duplicates._sets([pa.RecordBatch.from_arrays([pa.array([*ODD, text] * 300)], ["text"])], 5))
    assert max(b.num_rows for b in made) <= 500 and sum(b.num_rows for b in made) == 4 * 300


def test_a_copy_does_not_take_other_rows_of_its_key_along(spark):
    draw = random.Random(13)
    first, other = words(draw, 80), words(draw, 80)
    rows = [(1, first), (2, first + " new"), (2, other), (3, None), (None, other + " new"), (None, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], *rows[2:]}


@pytest.mark.parametrize("mass", [8_000_000, 1000])
def test_repeated_passages_match_brute_force(spark, mass):
    draw, texts = random.Random(5), list(ODD)
    shared = [words(draw, 60) for _ in range(3)]
    for i in range(30):
        texts.append(words(draw, 40) + " " + shared[i % 3][draw.randint(0, 80):] + words(draw, 30))
    texts += [texts[9], "z" * 450]
    raw, seen = [(t or "").encode() for t in texts], {}
    for i, b in enumerate(raw):
        for k in range(len(b) - 199):
            seen.setdefault(b[k:k + 200], []).append((i, k))
    gone = [np.zeros(len(b), dtype=bool) for b in raw]
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k:k + 200] = True
    got = repeated_passages.remove_repeats(docs(spark, texts), mass=mass).orderBy("doc_id").collect()
    for r, b, g in zip(got, raw, gone, strict=True):
        assert bytes(r["kept"]) == np.frombuffer(b, np.uint8)[~g].tobytes() and (r["n_bytes"], r["n_removed"]) == (len(b), g.sum())
        assert r["n_spans"] == np.count_nonzero(np.diff(np.append(0, g.astype(int))) == 1)


@pytest.mark.parametrize("chunk", [1, 100, 1_000_000])
def test_pieces_match_the_library_and_come_back(spark, chunk):
    import sentencepiece

    model = vocabulary_file(os.environ["TOKENIZER_DIR"])
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, "ab" * 400, " " * 333, "the  quick\n\n fox " * 40, "internationalisation" * 30, words(random.Random(1), 200) + " "]
    got = subword.decode_pieces(subword.encode_texts(docs(spark, texts), model, chunk=chunk), model).orderBy("doc_id").collect()
    assert [r["piece_ids"] for r in got] == [None if t is None else known.encode(t) for t in texts]
    assert [r["decoded"] for r in got] == texts


def test_shards_are_even_and_gapless(spark):
    rows = docs(spark, [*ODD, *(f"t{i}" for i in range(500))])
    got = sharding.shard_rows(rows, 7, blocks=20).collect()
    by = {}
    for r in got:
        by.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(x) for x in by.values()]
    assert len(got) == 506 and max(sizes) - min(sizes) <= 1 and len(by) == 7
    assert all(sorted(x) == list(range(len(x))) for x in by.values())
    assert sharding.shard_rows(rows.limit(0), 7).count() == 0
    matrix = np.array(sharding.communication_matrix([5, 0, 17, 8], 4, 3))
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 8] and sorted(matrix.sum(axis=0)) == [7, 7, 8, 8]


def test_neighbours_reach_most_of_the_exact_ones(spark):
    v = np.random.default_rng(0).standard_normal((3000, 16)).astype("f4").astype(float)
    v[5], v[6], v[7] = v[4], v[4], 0
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(9000, None), (9001, [None] * 16), (9002, [float("nan")] * 16), (9003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = nearest_vectors.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10, leaf=100, sample=500).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - v[r["query_id"]] @ v[r["vec_id"]]) < 1e-9
    hits = []
    for q in range(0, 3000, 20):
        scores = v @ v[q]
        best = [i for i in sorted(range(3000), key=lambda i: (-scores[i], i)) if i not in (q, 7)][:10]
        assert len(found[q]) == 10
        hits.append(len(set(best) & set(found[q])) / 10)
    assert np.mean(hits) >= 0.9


def test_no_usable_vector_gives_no_neighbours(spark):
    for rows in ([], [(1, None), (2, [0.0, 0.0]), (3, [float("nan")])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert nearest_vectors.nearest_vectors(table, table).collect() == []


def test_neighbours_are_listed_once(spark):
    v = np.random.default_rng(1).standard_normal((2000, 48))
    # key 7 has 30 vectors near that of key 0
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(7, (v[0] * (2 + i / 100)).tolist()) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = nearest_vectors.nearest_vectors(table, table.filter("vec_id % 100 = 0"), k=10, leaf=300, sample=500).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert [len(found[q]) for q in range(0, 2000, 100)] == [10] * 20 and len(got) == 200


def test_a_vector_scores_the_same_in_every_leaf():
    v = np.random.default_rng(2).standard_normal((700, 48))

    def leaf(task: int, queries: range, points: range) -> list[dict]:
        held = [{"task": task, "vector": v[i].tolist(), "ids": [i], "query": None, "bound": None} for i in points]
        return held + [{"task": task, "vector": v[i].tolist(), "ids": None, "query": i, "bound": -1e9} for i in queries]

    kinds = pa.schema([("task", pa.int64()), ("vector", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("query", pa.int64()), ("bound", pa.float64())])
    leaves = [leaf(0, range(1), range(100, 117)), leaf(1, range(50), range(100, 203)), leaf(2, range(3), range(100, 611))]
    apart = [nearest_vectors._compare(pa.Table.from_pylist(x, kinds), 48, 600).to_pylist() for x in leaves]
    scores = {}
    for r in (r for x in apart for r in x):
        scores.setdefault((r["query"], r["id"]), set()).add(r["score"])
    assert all(len(x) == 1 for x in scores.values())
    together = nearest_vectors._compare(pa.Table.from_pylist([r for x in leaves for r in x], kinds), 48, 600)
    assert together.num_rows == len(scores)


def test_passages_are_found_with_edits(spark):
    draw = random.Random(6)
    passage = words(draw, 40)
    edited = passage[:50] + "#" + passage[52:120] + passage[121:]
    texts = [*ODD, words(draw, 60), f"{words(draw, 9)} {passage} {words(draw, 9)}", f"é {edited.upper()} x", passage[:len(passage) // 2]]
    passages = spark.createDataFrame([(1, passage), (2, None), (3, "short")], "item_id long, text string")
    got = decontamination.find_passages(docs(spark, texts), passages, block=100).filter(F.size("passages") > 0).orderBy("doc_id").collect()
    assert [(r["doc_id"], len(r["passages"]), r["passages"][0]["edits"] > 0) for r in got] == [(7, 1, False), (8, 1, True)]
    assert texts[7][got[0]["passages"][0]["start"]:got[0]["passages"][0]["end"]] == passage
    assert decontamination.without_passages(docs(spark, texts), passages).count() == len(texts) - 2


def test_alignment_matches_a_full_table():
    draw = random.Random(10)
    for _ in range(500):
        passage, region = (bytes(draw.choices(b"abc", k=draw.randint(a, b))) for a, b in ((1, 12), (0, 25)))
        for anchored in (False, True):
            column = list(range(len(passage) + 1))
            ends = [column[-1]]
            for j, c in enumerate(region, 1):
                following = [j if anchored else 0]
                for i, p in enumerate(passage, 1):
                    following.append(min(column[i] + 1, following[-1] + 1, column[i - 1] + (p != c)))
                column = following
                ends.append(column[-1])
            assert decontamination._edits_at_ends(passage, region, anchored) == ends


def test_short_passages_are_found_as_words(spark):
    passages = spark.createDataFrame([(1, "short"), (2, "日本"), (3, ""), (4, " ")], "item_id long, text string")
    got = decontamination.find_passages(docs(spark, [*ODD, "a Short text", "shorter", "é 日本語 short"]), passages).orderBy("doc_id").collect()
    assert [[(x["item_id"], x["start"], x["end"]) for x in r["passages"]] for r in got[5:]] == [[], [(1, 2, 7)], [], [(1, 6, 11), (2, 2, 4)]]
    assert [len(r["passages"]) for r in got[:5]] == [0, 0, 0, 0, 1]


def test_repetitive_texts_are_aligned_once():
    """The lines are made up for the test: a megabyte of nearly the line that a passage repeats."""
    index = decontamination.PassageIndex.of([(1, "    return some_value(x)\n" * 15)], 0.08)
    start = time.process_time()
    found = index.find("    return some_valve(x)\n" * 40_000, index.filter())
    assert time.process_time() - start < 10
    assert len(found) > 2000 and all(0 < x[3] <= 30 for x in found)


def test_personal_data_by_format_and_by_context(spark):
    texts = [*ODD, "write a.b@c.de, 10.0.0.1 or 300.1.1.1", "card 4111 1111 1111 1111 not 4111 1111 1111 1112"]
    texts += [f"please call +1 (988) 555-24{i} now" for i in range(10, 20)] + ["please call 555-1234-77 now", "room 555-1234-77 here"]
    got = personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    found = [[texts[i][s["start"]:s["end"]] for s in sorted([*r["strict_spans"], *r["learned_spans"]])] for i, r in enumerate(got)]
    assert found[:8] == [[]] * 6 + [["a.b@c.de", "10.0.0.1"], ["4111 1111 1111 1111"]]
    assert found[-2:] == [["555-1234-77"], []]
    redacted = personal_data.redact(docs(spark, texts))
    assert redacted.filter("doc_id = 6").first()["text"] == "write <email>, <ip> or 300.1.1.1" and len(redacted.columns) == 6


def test_long_unbroken_words_take_no_longer_than_others(spark):
    """The text is made up for the test: a million letters in one word, then an address."""
    start = time.process_time()
    strict, loose = personal_data.mentions("a" * 1_000_000 + " reach me (at) home.example or b@c.de")
    assert time.process_time() - start < 5
    assert [x["value"] for x in strict] == ["b@c.de"] and len(loose) == 1


def test_personal_data_after_one_word_labels(spark):
    draw = random.Random(12)
    texts = [f"{words(draw, 5)}. Tel: +1 (988) 555-24{i}" for i in range(10, 20)]
    texts += ["Tel: 555-1234-77", "the end. Tel: 555-1234-78 or so", "room 555-1234-79 here"]
    redacted = personal_data.redact(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in redacted[-3:]] == ["Tel: <phone>", "the end. Tel: <phone> or so", "room 555-1234-79 here"]


def test_toxicity_holds_out(spark):
    draw, rows = random.Random(3), []
    for i in range(600):
        text = words(draw, 40, "abcdefghij").split()
        if i % 3 == 0:
            text[draw.randrange(40)] = draw.choice(["blorky", "snargle"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.filter("doc_id < 400"), table)
    got = toxicity.score_toxicity(table.filter("doc_id >= 400"), lexicon).collect()
    assert all((r["toxicity"] >= 0.7) == bool(r["toxic"]) for r in got)
    odd = toxicity.score_toxicity(docs(spark, [*ODD, "you BL0RKY!"]), lexicon).orderBy("doc_id").collect()
    assert [r["toxicity"] >= 0.7 for r in odd] == [False] * 6 + [True]
    spared = toxicity.Lexicon({"trash ": 5.0}, ["trash can"])
    assert toxicity.weigh(spared.matcher(), "a trash can")[2] == 0 and toxicity.weigh(spared.matcher(), "you trash")[2] == 1


def test_languages_and_mixtures(spark):
    draw = random.Random(9)
    make = {"aa": lambda n: words(draw, n, "abcde"), "bb": lambda n: words(draw, n, "fghij"), "cc": lambda n: words(draw, n, "klmno")}
    table = spark.createDataFrame([(i, make[x](60), x) for i, x in enumerate(list(make) * 40)], "doc_id long, text string, lang string")
    model = language.learn_languages(table)
    got = language.identify_languages(docs(spark, [None, "", "12 !", make["bb"](30), make["aa"](60) + " " + make["cc"](30)]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "bb", "aa"]
    assert list(got[3]["lang_shares"]) == ["bb"] and 0.55 < got[4]["lang_shares"]["aa"] < 0.78


def test_languages_and_toxic_terms_are_learned_from_long_texts(spark):
    draw = random.Random(14)
    rows = [(i, words(draw, 9000 if i % 2 else 40, "fghij" if i % 2 else "abcde"), "bb" if i % 2 else "aa", "mine") for i in range(40)]
    rows = [(i, t.replace(" ", " snorkly ", 20) if x == "bb" else t, x, m) for i, t, x, m in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    got = language.identify_languages(table, language.learn_languages(table)).collect()
    assert all(r["lang_pred"] == r["lang"] and r["found"] == "mine" for r in got)
    lexicon = toxicity.learn_lexicon(table, table.select("doc_id", (F.col("lang") == "bb").cast("int").alias("toxic")))
    assert any("snorkly ".startswith(t) for t in lexicon.weights)
    assert {r["found"] for r in toxicity.score_toxicity(table, lexicon).collect()} == {"mine"}


def test_text_operators_take_empty_tables(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, toxic int, quality int, item_id long")
    assert language.identify_languages(table, language.learn_languages(table)).count() == 0
    assert toxicity.score_toxicity(table, toxicity.learn_lexicon(table, table)).count() == 0
    assert quality.score_quality(table, quality.learn_quality(table, table)).count() == 0
    assert decontamination.find_passages(table, table).count() == 0
    assert personal_data.find_personal_data(table).count() == 0
    assert near_duplicates.near_duplicates(table).count() == 0
    assert repeated_passages.remove_repeats(table).count() == 0


def test_quality_holds_out(spark):
    draw = random.Random(7)
    rows = [(i, words(draw, 50).upper().replace(" ", "!! ") if i % 4 == 0 else words(draw, 50), f"s{i % 5}", None, 9) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = table.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    got = quality.score_quality(table, quality.learn_quality(table, labels)).filter("doc_id >= 300").collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in got)
    assert quality.learn_quality(table, labels.filter("quality = 1")) is None
