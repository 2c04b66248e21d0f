"""Replaying change records batch by batch ends in the same history as one full build.

The change records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import history
from tarmac.jobs.sql import statement
from tarmac.operators import history as hist
from tarmac.sources.tables import passenger_changes
from tarmac.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

T = dt.datetime
SCHEMA = ("change_id long, passenger_id string, first_name string, last_name string, gender string, age long, "
          "nationality string, changed_at timestamp_ntz, received_at timestamp_ntz")
RECORDS = [
    (1, "A", "Ann", "Lee", "F", 30, "X", T(2024, 1, 1), T(2024, 1, 1, 5)),
    (2, "A", "Ann", "Lee", "F", 30, "X", T(2024, 1, 5), T(2024, 1, 5, 5)),   # no-op until record 4 arrives
    (3, "B", "Bo", "Kim", "M", None, "Y", T(2024, 1, 2), T(2024, 1, 2, 5)),
    (4, "A", "Ann", "Lee", "F", 31, "X", T(2024, 1, 3), T(2024, 1, 9, 5)),   # late: splits A's history
    (5, "B", "Bo", "Kim", "M", 40, "Y", T(2024, 1, 2), T(2024, 1, 9, 6)),    # late conflict with record 3
    (5, "B", "Bo", "Kim", "M", 40, "Y", T(2024, 1, 2), T(2024, 1, 9, 6)),    # delivered twice
    (6, "C", "Cy", None, None, 20, None, T(2024, 1, 4), T(2024, 1, 4, 5)),
]


def versions_without_keys(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_day_by_day_equals_full_build_and_reruns_change_nothing(spark):
    changes = spark.createDataFrame(RECORDS, SCHEMA).withColumn("__day", F.to_date("received_at"))
    days = [r[0] for r in changes.select("__day").distinct().orderBy("__day").collect()]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    history.replay_passenger_history(wh, changes, "__day", days)
    replayed = history.stored_history(wh)
    full, conflicts = hist.build_history(changes.drop("__day"), history.SPEC)
    assert versions_without_keys(replayed) == versions_without_keys(full)
    # A's late record splits its history into three versions; B is all conflict.
    a = sorted((r["_valid_from"], r["age"]) for r in replayed.filter("passenger_id = 'A'").collect())
    assert a == [(T(2024, 1, 1), 30), (T(2024, 1, 3), 31), (T(2024, 1, 5), 30)]
    assert replayed.filter("passenger_id = 'B'").count() == 0
    assert sorted(r["change_id"] for r in history.stored_conflicts(wh).collect()) == [3, 5]
    keys_before = {(r["passenger_id"], r["_valid_from"]): r["passenger_key"] for r in replayed.collect()}
    # Rerunning the last day changes nothing, keys included.
    history.replay_passenger_history(wh, changes, "__day", days[-1:])
    after = history.stored_history(wh)
    assert {(r["passenger_id"], r["_valid_from"]): r["passenger_key"] for r in after.collect()} == keys_before


def test_keys_of_existing_versions_survive_later_batches(spark):
    changes = spark.createDataFrame(RECORDS, SCHEMA).withColumn("__day", F.to_date("received_at"))
    days = [r[0] for r in changes.select("__day").distinct().orderBy("__day").collect()]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    history.replay_passenger_history(wh, changes, "__day", days[:-1])
    first = {(r["passenger_id"], r["_valid_from"]): r["passenger_key"] for r in history.stored_history(wh).collect()}
    history.replay_passenger_history(wh, changes, "__day", days[-1:])
    final = {(r["passenger_id"], r["_valid_from"]): r["passenger_key"] for r in history.stored_history(wh).collect()}
    for version, key in final.items():
        if version in first:
            assert first[version] == key
    assert len(set(final.values())) == len(final)


def test_a_batch_writes_only_the_passengers_it_names(spark):
    """And records of a new passenger that arrive after a finished replay are found."""
    changes = spark.createDataFrame(RECORDS, SCHEMA).withColumn("__day", F.to_date("received_at"))
    days = [r[0] for r in changes.select("__day").distinct().orderBy("__day").collect()]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    history.replay_passenger_history(wh, changes, "__day", days)
    parts = wh.parts("marts", history.REPLAYED)
    assert [p.note for p in parts] == [str(d) for d in days]
    assert {r[0] for r in wh.read_versions(parts[1:2]).select("passenger_id").collect()} == {"B"}
    new = spark.createDataFrame([(9, "D", "Di", None, None, 1, None, T(2023, 1, 1), T(2024, 1, 10))], SCHEMA).withColumn("__day", F.to_date("received_at"))
    history.replay_passenger_history(wh, changes.union(new), "__day", [*days, dt.date(2024, 1, 10)])
    assert wh.parts("marts", history.REPLAYED)[:-1] == parts
    assert {r["passenger_id"] for r in history.stored_history(wh).collect()} == {"A", "C", "D"}


def test_rebuilt_keys_match_the_full_build(spark):
    """On stored records, conflicts included."""
    records = passenger_changes(spark, data_dir("odd"))
    rows = hist.rebuild(records.select(*history.CHANGE_COLUMNS), history.SPEC)
    versions, conflicts = hist.build_history(records, history.SPEC)
    built = rows.filter("_valid_from IS NOT NULL").select(*versions.columns).collect()
    assert_same_rows([tuple(r)[1:] for r in built], [tuple(r)[1:] for r in versions.collect()])
    disputed = [r[0] for r in rows.filter("_valid_from IS NULL").select("change_id").collect()]
    assert disputed and sorted(disputed) == sorted(r["change_id"] for r in conflicts.collect())


@pytest.mark.parametrize("scale", ["odd"])
def test_replay_query_equals_full_build(spark, scale):
    folder = data_dir(scale)
    got = history.passenger_history_replay(spark, folder).collect()
    keys = [r["passenger_key"] for r in got]
    assert len(set(keys)) == len(keys) and all(k > 0 for k in keys)
    assert_same_rows([tuple(r)[1:] for r in got], duckdb_rows(statement("passenger_versions"), folder))


def test_restarted_replay_resumes_after_the_last_published_batch(spark):
    changes = spark.createDataFrame(RECORDS, SCHEMA).withColumn("__day", F.to_date("received_at"))
    days = [r[0] for r in changes.select("__day").distinct().orderBy("__day").collect()]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    history.replay_passenger_history(wh, changes, "__day", days[:3])
    # A restart asks for every batch again: the first three are skipped, not re-merged.
    history.replay_passenger_history(wh, changes, "__day", days)
    full, _ = hist.build_history(changes.drop("__day"), history.SPEC)
    assert versions_without_keys(history.stored_history(wh)) == versions_without_keys(full)


def test_batches_are_rebuilt_in_one_job_and_published_in_order(spark):
    """Also a batch whose records name nobody."""
    nobody = (7, None, "Di", None, "F", 1, None, T(2024, 1, 6), T(2024, 1, 6))
    changes = spark.createDataFrame([*RECORDS, nobody], SCHEMA).withColumn("__day", F.to_date("received_at"))
    days = [r[0] for r in changes.select("__day").distinct().orderBy("__day").collect()]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    history.replay_passenger_history(wh, changes, "__day", days)
    parts = wh.parts("marts", history.REPLAYED)
    assert [(p.note, p.rows) for p in parts] == [("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-04", 1), ("2024-01-05", 1), ("2024-01-06", 0), ("2024-01-09", 5)]
    assert len({p.path.rsplit("/", 1)[0] for p in parts if p.rows}) == 1
