"""Row policy jobs agree with DuckDB; visibility is denied by default and never leaks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import security
from tarmac.jobs.sql import statement
from tarmac.operators.security import visible_counts, visible_rows
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

JOBS = ["on_time_report_for_role", "visibility_by_role", "verify_row_security", "active_policy_audit",
        "policy_coverage", "secure_mart_counts"]
ORDERED = {"on_time_report_for_role"}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(security, name)(spark, folder).collect()
    assert_same_rows(actual, duckdb_rows(statement(name), folder), ordered=name in ORDERED)


def scopes(spark):
    # Grants made up for the test, including a lower-case code that must not match.
    return spark.createDataFrame(
        [("ROLE_JAPAN", "ASIA", False), ("ROLE_USA", "NAM", False), ("ACCOUNTADMIN", None, True)],
        "role_name string, continent_code string, all_continents boolean",
    )


def airports(spark):
    return spark.createDataFrame(
        [(1, "ASIA"), (2, "NAM"), (3, "EU"), (4, None), (5, "asia")], "airport_key long, continent_code string"
    )


@pytest.mark.parametrize("role,expected", [
    ("ROLE_JAPAN", [1]), (" role_usa ", [2]), ("ACCOUNTADMIN", [1, 2, 3, 4, 5]), ("PUBLIC", []), (None, []),
])
def test_visibility_is_deny_by_default(spark, role, expected):
    a, s = airports(spark), scopes(spark)
    assert sorted(r[0] for r in visible_rows(a, s, role).collect()) == expected


def test_policy_holds_any_number_of_grants(spark):
    # 20,000 made-up roles beside the three above
    many = spark.range(20_000).selectExpr("concat('ROLE_', id) AS role_name", "'EU' AS continent_code", "false AS all_continents")
    grants = scopes(spark).unionByName(many)
    counts = airports(spark).groupBy("continent_code").count()
    seen = visible_counts(counts, grants)
    assert seen.filter("role_name LIKE 'ROLE_1%'").count() == 11_111
    assert sorted((r[1] or "", r[2]) for r in seen.filter("role_name = 'ACCOUNTADMIN'").collect()) == [("", 1), ("ASIA", 1), ("EU", 1), ("NAM", 1), ("asia", 1)]
    assert [r[0] for r in visible_rows(airports(spark), grants, "role_19999").collect()] == [3]


def test_visible_airports_for_role_only_in_scope(spark):
    folder = data_dir("sf0.01")
    rows = security.visible_airports_for_role(spark, folder, "ROLE_USA")
    assert rows.count() > 0
    assert rows.filter(~F.coalesce(F.col("continent_code") == "NAM", F.lit(False))).count() == 0
    assert security.visible_airports_for_role(spark, folder, "NOBODY").count() == 0
