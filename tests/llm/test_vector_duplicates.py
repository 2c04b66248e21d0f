"""Near-duplicate vectors agree with comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import vector_duplicates
from tarmac.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, weight string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, 0, "clash") for i, v, label in rows], SCHEMA)


def every_pair(rows, cosine=0.93):
    """(key, links, smallest reachable key, kept) by comparing all rows of a label."""
    vectors = {i: np.asarray(v, dtype=np.float32).astype(float) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    near = {i: [j for j in vectors if j != i and labels[i] == labels[j] and vectors[i] @ vectors[j] >= cosine * np.linalg.norm(vectors[i]) * np.linalg.norm(vectors[j])] for i in vectors}
    out = []
    for i in vectors:
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((i, len(near[i]), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("most", [20_000, 40])
def test_no_link_is_lost_or_invented(spark, monkeypatch, most):
    """Groups of near copies around random centres, at all similarities about the threshold; small lists and tasks, too."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 12))
    noise = draw.uniform(0, 0.5, 600)[:, None] * draw.standard_normal((600, 12))
    vectors = (centres[draw.integers(0, 40, 600)] + noise) * draw.uniform(0.1, 9, 600)[:, None]
    vectors[50:60] = vectors[0]
    rows = [(int(i) * 3, v, int(i) % 2) for i, v in enumerate(vectors)]
    whole = vector_duplicates.Quantiser.fit.__func__
    monkeypatch.setattr(vector_duplicates.Quantiser, "fit", classmethod(lambda cls, sample, lists: whole(cls, sample, 9, 4, 16)))
    got = sorted(map(tuple, near_duplicate_vectors(table(spark, rows), most=most).collect()))
    assert got == every_pair(rows)
    assert sum(r[1] for r in got) > 1000


def test_unusable_vectors_link_with_nothing(spark):
    a, nan = [1.0, 2.0], float("nan")
    rows = [(1, a, 1), (2, [2.0, 4.0], 1), (3, a, None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1), (7, [nan, 2.0], 1), (8, [1.0, 2.0, 0.0], 1), (9, a, 2), (None, a, 1), (10, [], 1)]
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(table(spark, rows)).collect()}
    assert got.pop(1) == (1, 1, True) and got.pop(2) == (1, 1, False) and got.pop(None) == (0, None, True)
    assert got == {i: (0, i, True) for i in range(3, 11)}


def test_repeated_rows_count_and_empty_tables_stay_empty(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)]
    assert sorted(map(tuple, near_duplicate_vectors(table(spark, rows)).collect())) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert near_duplicate_vectors(table(spark, [])).collect() == []
    assert near_duplicate_vectors(table(spark, [(1, None, 1)])).collect() == [(1, 0, 1, True)]
