"""Properties of the core operators, checked on generated inputs.

Text fields, rows and counts below are generated for the test; none is real data.
"""

from __future__ import annotations

import csv
import io
from collections import Counter
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.text import exact_pct
from tarmac.operators.changes import bag_diff, keyed_diff
from tarmac.operators.keys import dense_keys

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Field text without surrounding spaces (unquoted fields are trimmed by the format).
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\tx1')), max_size=6).map(lambda s: s.strip(" \t")).filter(
    lambda s: s not in ("", "NULL", "null", "N/A"))


ROW = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2))


@SETTINGS
@given(before=st.lists(ROW, max_size=12), after=st.lists(ROW, max_size=12))
def test_bag_diff_turns_before_into_after(spark, before, after):
    schema = "k string, v int"
    diff = bag_diff(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["k", "v"]).collect()
    bag = Counter(before)
    for r in diff:
        if r["action"] == "INSERT":
            bag[(r["k"], r["v"])] += 1
        else:
            bag[(r["k"], r["v"])] -= 1
    assert +bag == Counter(after) and all(n >= 0 for n in bag.values())


SNAPSHOT = st.dictionaries(st.sampled_from(["p1", "p2", "p3", "p4"]), st.sampled_from([None, "x", "y"]), max_size=4)


@SETTINGS
@given(before=SNAPSHOT, after=SNAPSHOT)
def test_keyed_diff_turns_before_into_after(spark, before, after):
    schema = "id string, v string"
    diff = keyed_diff(spark.createDataFrame(list(before.items()), schema),
                      spark.createDataFrame(list(after.items()), schema), ["id"], ["v"]).collect()
    state = dict(before)
    for r in diff:
        if r["action"] == "DELETE":
            del state[r["id"]]
        else:
            state[r["id"]] = r["v"]
    assert state == after


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), min_size=1, max_size=60, unique=True), parts=st.integers(1, 7))
def test_dense_keys_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = sorted((r["k"], r["v"]) for r in dense_keys(df, "k", ["v"], start=1).collect())
    assert got == [(i + 1, v) for i, v in enumerate(sorted(values))]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=30))
def test_exact_pct_rounds_half_up_like_rational_arithmetic(spark, pairs):
    rows = [(min(p, n), n) for p, n in pairs]
    got = [r[0] for r in spark.createDataFrame(rows, "p long, n long").select(exact_pct("p", "n")).collect()]
    for (p, n), value in zip(rows, got, strict=True):
        tenths = Fraction(1000 * p, n) + Fraction(1, 2)
        assert value == float(tenths.numerator // tenths.denominator) / 10.0


RECORD = st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 300), st.sampled_from(["a", "b", None]))


@SETTINGS
@given(records=st.lists(RECORD, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])))
def test_versions_match_a_plain_replay_across_bucket_edges(spark, records):
    import datetime as dt

    from tarmac.operators.history import HistorySpec, versions_from_records

    base = dt.datetime(2024, 1, 1, 22, 0)  # minutes 0-300 cross several hour buckets and midnight
    rows = [(p, base + dt.timedelta(minutes=m), v) for p, m, v in records]
    spec = HistorySpec(key="pid", tracked=("v",), changed_at="t")
    df = spark.createDataFrame(rows, "pid string, t timestamp_ntz, v string")
    got = sorted((r["pid"], r["_valid_from"], r["_valid_to"], r["v"]) for r in
                 versions_from_records(df, spec, width="hour").collect())
    expected = []
    for pid in sorted({r[0] for r in rows}):
        kept = []
        for _, t, v in sorted((r for r in rows if r[0] == pid), key=lambda r: r[1]):
            if not kept or kept[-1][1] != v:
                kept.append((t, v))
        for i, (t, v) in enumerate(kept):
            expected.append((pid, t, kept[i + 1][0] if i + 1 < len(kept) else None, v))
    assert got == sorted(expected)


@SETTINGS
@given(
    starts=st.lists(st.tuples(st.sampled_from(["p1", "p2"]), st.integers(0, 20)), min_size=1, max_size=8,
                    unique=True),
    lookups=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 24)), min_size=1, max_size=15),
    closed=st.booleans(),
)
def test_as_of_join_matches_a_plain_lookup(spark, starts, lookups, closed):
    import datetime as dt

    from tarmac.operators.history import as_of_join

    day0 = dt.datetime(2024, 3, 1)
    versions = []
    for pid in sorted({p for p, _ in starts}):
        days = sorted(d for p, d in starts if p == pid)
        for i, d in enumerate(days):
            end = days[i + 1] if i + 1 < len(days) else (d + 2 if closed else None)
            versions.append((pid, f"{pid}@{d}", day0 + dt.timedelta(days=d),
                             None if end is None else day0 + dt.timedelta(days=end)))
    hist = spark.createDataFrame(versions, "pid string, label string, _valid_from timestamp_ntz, _valid_to timestamp_ntz")
    facts = spark.createDataFrame([(i, p, day0 + dt.timedelta(days=d)) for i, (p, d) in enumerate(lookups)],
                                  "fid long, pid string, at timestamp_ntz")
    got = {r["fid"]: r["label"] for r in as_of_join(facts, F.col("at"), hist, "pid", ["label"], width="day").collect()}
    for i, (p, d) in enumerate(lookups):
        t = day0 + dt.timedelta(days=d)
        match = [v[1] for v in versions if v[0] == p and v[2] <= t and (v[3] is None or t < v[3])]
        assert got[i] == (match[0] if match else None)
    assert len(got) == len(lookups)
