"""Mart jobs, which write and assign open keys, agree with DuckDB once keys are set aside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import flights, security
from tarmac.jobs.sql import compose
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.01", "odd"]


def unique_positive(rows, key):
    keys = [r[key] for r in rows]
    return len(keys) == len(set(keys)) and all(k is not None and k > 0 for k in keys)


@pytest.mark.parametrize("scale", SCALES)
def test_passenger_dimension(spark, scale):
    folder = data_dir(scale)
    rows = flights.passenger_dimension(spark, folder).collect()
    assert unique_positive(rows, "passenger_key")
    assert len({r["_valid_from"] for r in rows}) <= 1
    assert all(r["_valid_to"] is None and r["_is_current"] for r in rows)
    assert_same_rows([tuple(r)[1:7] for r in rows], duckdb_rows(compose("SELECT * FROM stg_passengers"), folder))


@pytest.mark.parametrize("scale", SCALES)
def test_airport_dimension(spark, scale):
    folder = data_dir(scale)
    rows = flights.airport_dimension(spark, folder).collect()
    assert unique_positive(rows, "airport_key")
    assert_same_rows([tuple(r)[1:] for r in rows], duckdb_rows(compose("SELECT * FROM stg_airports"), folder))


@pytest.mark.parametrize("scale", SCALES)
def test_flight_fact(spark, scale):
    folder = data_dir(scale)
    fact = flights.flight_fact(spark, folder)
    rows = fact.collect()
    assert unique_positive(rows, "flight_key")
    assert fact.select("_loaded_at").distinct().count() == 1
    expected = duckdb_rows(compose(
        "SELECT departure_date, pilot_name, flight_status, ticket_type, passenger_status FROM fact_rows"), folder)
    assert_same_rows([(r["departure_date"], r["pilot_name"], r["flight_status"], r["ticket_type"],
                       r["passenger_status"]) for r in rows], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_visible_flights_for_role(spark, scale):
    folder = data_dir(scale)
    got = security.visible_flights_for_role(spark, folder, "ROLE_JAPAN")
    rows = got.collect()
    assert unique_positive(rows, "flight_key")
    expected = duckdb_rows(compose(
        "SELECT airport_code, continent_code, departure_date, pilot_name, flight_status FROM fact_rows f "
        "WHERE EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ROLE_JAPAN' "
        "AND (s.all_continents OR s.continent_code = f.continent_code))"), folder)
    assert_same_rows([(r["airport_code"], r["continent_code"], r["departure_date"], r["pilot_name"],
                       r["flight_status"]) for r in rows], expected)
    assert got.filter(~F.coalesce(F.col("continent_code") == "ASIA", F.lit(False))).count() == 0
