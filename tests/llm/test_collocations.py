"""Ranked phrases agree with counting every phrase in plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tarmac.llm import collocations
from tests.conftest import data_dir

SCHEMA = "lang string, text string, phrase string, f long, n string"
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def every_phrase(rows, least, longest, limit):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            found = re.findall("[^ \t]+", piece)
            words["und" if lang is None else lang] += len(found)
            counts["und" if lang is None else lang].update(tuple(found[i:i + m]) for m in range(1, longest + 1) for i in range(len(found) - m + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= f[p[i:i + m]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, at, p.decode(), -a, left, right, words[lang], -s) for at, (s, a, p, left, right) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(out)


def ranked(spark, rows, **options):
    return sorted(map(tuple, collocations.collocations(spark.createDataFrame([(*r, "clash", 1, "") for r in rows], SCHEMA), **options).collect()))


@pytest.mark.parametrize(("least", "limit"), [(5, 400), (5, 25), (40, 3)])
def test_stored_documents(spark, least, limit):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    want = every_phrase([tuple(r) for r in docs.select("lang", "text").collect()], least, 5, limit)
    assert sorted(map(tuple, collocations.collocations(docs, least=least, limit=limit).collect())) == want
    assert want


def test_odd_characters_ties_and_chunks(spark, monkeypatch):
    """Random words from a small set, with separators, control characters and letters beyond ASCII."""
    draw = random.Random(4)
    words = ["a", "A", "\u00c9", "\u00e9", "b\x00", "\x1c", "\u00df", "\u2028", "x\u00a0y", "of", "the", "\U0001f600"]
    rows = [(draw.choice(["en", "", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ".", "\x0b", "\r\n"]) for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", "the end of the world " * 50), ("en", None), ("en", ""), ("fr", " . ")]
    monkeypatch.setattr(collocations, "_LETTERS", 500)
    for limit in (5, 2000):
        assert ranked(spark, rows, least=4, limit=limit) == every_phrase(rows, 4, 5, limit)


def test_tables_without_phrases(spark):
    assert ranked(spark, []) == ranked(spark, [("en", "one two"), (None, None)]) == []
