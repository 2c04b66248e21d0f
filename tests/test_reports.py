"""Reports planned from the raw rows agree with a full-grain fact join in DuckDB."""

from __future__ import annotations

import pytest

from tarmac.jobs import flights
from tarmac.jobs.sql import statement
from tarmac.plans import reports, star
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

ORDERED = {"on_time_report", "busiest_pilots", "frequent_flyers"}

REPORTS = [
    "on_time_report", "staged_passengers", "staged_airports", "staged_flights", "mart_row_counts",
    "flights_by_status", "delay_rate_by_continent", "monthly_on_time_trend", "on_time_by_ticket_type",
    "busiest_pilots", "pilot_on_time_ranking", "frequent_flyers", "country_flight_counts",
    "nationality_destination_matrix", "passenger_demographics", "load_marts",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_full_grain_join(spark, name):
    folder = data_dir("sf0.01")
    actual = getattr(flights, name)(spark, folder).collect()
    expected = duckdb_rows(statement(name), folder)
    assert_same_rows(actual, expected, ordered=name in ORDERED)


def test_rows_at_their_grain_are_not_grouped_again(spark):
    """The rows below are made up for the test: passenger A has two spellings, airport X two names."""
    f = spark.createDataFrame([("A", "X", 1), ("A", "X", 1), ("A", "Y", 2), ("B", "X", 1)], "passenger_id string, arrival_airport_code string, day int")
    p = spark.createDataFrame([("A", "Ann"), ("A", "ANN"), ("B", "Bo")], "passenger_id string, first_name string")
    a = spark.createDataFrame([("X", "x", "EU"), ("X", "ex", "EU"), ("Y", "y", "AF")], "airport_code string, airport_name string, continent_code string")
    by_code = star.weighted_fact(f, p, a, flight_cols=["passenger_id", "arrival_airport_code", "day"])
    assert sorted(map(tuple, by_code.collect())) == [("A", "X", 1, 8), ("A", "Y", 2, 2), ("B", "X", 1, 2)]
    by_continent = star.weighted_fact(f, p, a, flight_cols=["passenger_id"], airport_cols=["continent_code"])
    assert sorted(map(tuple, by_continent.collect())) == [("A", "AF", 2), ("A", "EU", 8), ("B", "EU", 2)]
    for fact in (by_code, by_continent):
        assert "Aggregate" not in fact._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]


def test_passengers_are_counted_without_copies_of_their_rows(spark):
    """The rows below are made up for the test; A flies to two countries of a continent and to an unknown place."""
    rows = [("A", "EU", "FR", 2), ("A", "EU", "FR", 1), ("A", "EU", "IT", 1), ("A", None, None, 1), ("B", "EU", None, 3), ("B", "AF", "EG", 1)]
    report = reports.country_flight_counts(spark.createDataFrame(rows, "passenger_id string, continent_code string, country_code string, fact_rows long"))
    assert set(map(tuple, report.collect())) == {
        ("country", "EU", "FR", 3, 1), ("country", "EU", "IT", 1, 1), ("country", "EU", None, 3, 1), ("country", "AF", "EG", 1, 1), ("country", None, None, 1, 1),
        ("continent", "EU", None, 7, 2), ("continent", "AF", None, 1, 1), ("continent", None, None, 1, 1), ("all", None, None, 9, 2),
    }
    copied = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("passenger_id" in line for line in copied)
