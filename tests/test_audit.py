"""Audit jobs agree with DuckDB; approximate jobs stay within their stated error."""

from __future__ import annotations

import math

import pytest

from tarmac.jobs import audit
from tarmac.jobs.sql import statement
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

JOBS = ["access_log_report", "access_by_role_summary", "top_scanning_users", "unscoped_role_queries",
        "failed_query_report", "table_access_counts", "load_duration_stats", "failed_loads", "load_volume_changes"]
ORDERED = {"top_scanning_users"}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(audit, name)(spark, folder).collect()
    assert_same_rows(actual, duckdb_rows(statement(name), folder), ordered=name in ORDERED)


def test_access_log_is_newest_first(spark):
    times = [r["start_time"] for r in audit.access_log_report(spark, data_dir("sf0.01")).collect()]
    assert times == sorted(times, reverse=True)


def test_failed_loads_order(spark):
    rows = audit.failed_loads(spark, data_dir("sf0.01")).collect()
    keys = [(r["started_at"], -r["log_id"]) for r in rows]
    assert keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    values = duckdb_rows(
        "SELECT role_name, list(total_elapsed_time ORDER BY total_elapsed_time) FROM query_history "
        "WHERE database_name = 'FLIGHTS_DW' AND execution_status = 'SUCCESS' AND total_elapsed_time IS NOT NULL "
        "GROUP BY role_name", folder)
    exact = {role: vals for role, vals in values}
    got = {r["role_name"]: r for r in audit.approx_query_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for role, vals in exact.items():
        n = len(vals)
        assert got[role]["queries"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[role][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_passenger_estimates_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(
        (code, (p, f)) for code, p, f in duckdb_rows(
            statement("staged_flights").replace(
                "SELECT passenger_id, arrival_airport_code, departure_date, pilot_name, flight_status, ticket_type, passenger_status\nFROM stg_flights",
                "SELECT arrival_airport_code, count(DISTINCT passenger_id), count(*) FROM stg_flights "
                "WHERE arrival_airport_code IS NOT NULL GROUP BY 1"),
            folder)
    )
    got = {r["airport_code"]: (r["passengers"], r["flights"]) for r in
           audit.approx_distinct_passengers_by_airport(spark, folder).collect()}
    assert set(got) == set(exact)
    for code, (p, f) in exact.items():
        assert got[code][1] == f
        assert abs(got[code][0] - p) <= 0.05 * p
