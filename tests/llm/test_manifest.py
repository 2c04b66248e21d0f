"""The manifest's digests and proofs agree with trees built row by row."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tarmac.llm import manifest, queries
from tests.conftest import data_dir

SCHEMA = "doc_id long, source string, digest string, found string, parent string, n int"
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def climb(levels: list[list[str]], at: int, found: str) -> tuple[str, str]:
    beside = ""
    for nodes in levels[:-1]:
        run, place = nodes[at // 16 * 16:at // 16 * 16 + 16], at % 16
        beside += "".join(run[:place] + run[place + 1:])
        found, at = digest(*run[:place], found, *run[place + 1:]), at // 16
    return beside, found


def expected(rows: list[tuple]) -> set[tuple]:
    """Proofs of (doc_id, source, digest, found) rows, by plain loops."""
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], r[2])) for s in order}
    trees = {s: grow([r[2] for r in own[s]]) for s in order}
    top = grow([trees[s][-1][0] for s in order])
    out = set()
    for at, s in enumerate(order):
        for i, (key, _, leaf, found) in enumerate(own[s]):
            low, folded = climb(trees[s], i, found)
            high, folded = climb(top, at, folded)
            out.add((key, leaf, trees[s][-1][0], top[-1][0], low + high, folded, folded == top[-1][0]))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"é": 300, "z": 40, "": 1, None: 5}, {str(i): 2 for i in range(20)}])
def test_proofs_match_plain_trees(spark, sizes):
    rows = [(i * 7 % 1000 + 1000 * n, s, digest(s or "", str(i)), digest(s or "", str(i), "x" * (i % 5 == 0))) for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    got = manifest.merkle_proofs(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_tall_trees_climb_in_two_steps(spark, monkeypatch):
    monkeypatch.setattr(manifest, "_TOP", 1)
    rows = [(i, "ab"[i % 3 == 0], digest(str(i)), digest(str(i % 50))) for i in range(700)]
    assert set(map(tuple, manifest.merkle_proofs(spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA)).collect())) == expected(rows)


def test_repeated_rows_and_empty_tables(spark):
    same = (None, None, digest("x"), digest("x"), None, None)
    got = manifest.merkle_proofs(spark.createDataFrame([same, same], SCHEMA)).collect()
    assert [(r["root"], r["proof"], r["verified"]) for r in got] == [(digest(digest("x"), digest("x")), digest("x"), True)] * 2
    assert manifest.merkle_proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_with_changed_capitals_fail(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    rows = []
    for r in docs:
        text = r["text"].translate(CAPITALS) if r["text"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 else r["text"]
        rows.append((r["doc_id"], r["source"], record(*r), record(*r[:4], text)))
    want = {(k, leaf, sub, root, digest(proof), folded, ok) for k, leaf, sub, root, proof, folded, ok in expected(rows)}
    got = queries.document_manifest(spark, folder)
    assert set(map(tuple, got.collect())) == want
    assert 0 < got.filter(~F.col("verified")).count() < len(docs) / 3
