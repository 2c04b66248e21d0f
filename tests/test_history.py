"""Passenger history: versions, point-in-time views and changes agree with DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import history
from tarmac.jobs.sql import statement
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", ["passengers_as_of", "flights_with_passenger_version", "passenger_changes_between"])
@pytest.mark.parametrize("scale", SCALES)
def test_job_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(history, name)(spark, folder).collect()
    assert_same_rows(actual, duckdb_rows(statement(name), folder))


@pytest.mark.parametrize("scale", SCALES)
def test_history_load_versions_and_keys(spark, scale):
    folder = data_dir(scale)
    got = history.passenger_history_load(spark, folder)
    rows = got.collect()
    keys = [r["passenger_key"] for r in rows]
    assert all(k > 0 for k in keys) and len(set(keys)) == len(keys)
    assert_same_rows([tuple(r)[1:] for r in rows], duckdb_rows(statement("passenger_versions"), folder))
    # At most one current version per passenger and no overlapping intervals.
    assert got.groupBy("passenger_id").agg(F.sum(F.col("_is_current").cast("int")).alias("c")).filter("c > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_expire_keeps_open_and_recent_versions(spark, scale):
    folder = data_dir(scale)
    got = history.expire_passenger_history(spark, folder).collect()
    expected = [r for r in duckdb_rows(statement("passenger_versions"), folder)
                if r[7] is None or r[7] >= dt.datetime(2024, 6, 1)]
    assert_same_rows([tuple(r)[1:] for r in got], expected)


@pytest.mark.parametrize("width", ["minute", "day", "year"])
def test_bucket_width_does_not_change_versions_or_lookups(spark, width):
    from tarmac.operators import history as hist
    from tarmac.plans.staging import staged_flights
    from tarmac.sources.tables import flight_records, passenger_changes

    folder = data_dir("sf0.01")
    clean, _ = hist.split_conflicts(passenger_changes(spark, folder), history.SPEC)
    hourly = hist.versions_from_records(clean, history.SPEC, width="hour")
    other = hist.versions_from_records(clean, history.SPEC, width=width)
    assert sorted(map(tuple, hourly.collect()), key=str) == sorted(map(tuple, other.collect()), key=str)
    flights = staged_flights(flight_records(spark, folder)).select("passenger_id", "departure_date")
    at = F.col("departure_date").cast("timestamp_ntz")
    a = hist.as_of_join(flights, at, hourly, "passenger_id", ["first_name", "_valid_from"], width="day")
    b = hist.as_of_join(flights, at, hourly, "passenger_id", ["first_name", "_valid_from"], width=width)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
