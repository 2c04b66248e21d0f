"""Runs on a warehouse that already holds data: tables are replaced, the log goes on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import flights, ingest
from tarmac.plans import loads
from tarmac.sources.tables import load_log
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def test_second_nightly_load_replaces_marts_and_continues_the_log(spark):
    folder, wh = data_dir("sf0.001"), flights.new_warehouse(spark)
    first = ingest.nightly_load(spark, folder, wh).collect()
    rows = wh.read("marts", "fact_flights").count()
    second = ingest.nightly_load(spark, folder, wh).collect()
    steps = [("raw_flights", "COPY_INTO"), ("dim_passengers", "INSERT"), ("dim_airports", "INSERT"), ("fact_flights", "INSERT")]
    for run in (first, second):
        assert [(r["table_name"], r["operation"]) for r in run] == steps and {r["status"] for r in run} == {"SUCCESS"}
    assert wh.read("marts", "fact_flights").count() == rows
    assert [r[0] for r in wh.etl_log().select("log_id").orderBy("log_id").collect()] == list(range(1, 9))


def test_log_report_keeps_earlier_rows(spark):
    folder = data_dir("sf0.01")
    report = ingest.etl_log_report(spark, folder).collect()
    earlier = load_log(spark, folder).count()
    assert len(report) == earlier + 4
    assert [r["started_at"] for r in report] == sorted(r["started_at"] for r in report)


def test_failed_load_logs_the_whole_error(spark):
    wh = flights.new_warehouse(spark)
    # a made-up column name, long enough that its error message is too
    broken = spark.range(1).select(F.col("id").alias("x" * 5000))
    with pytest.raises(Exception):
        loads.load_raw(wh, broken)
    logged = wh.etl_log().first()
    assert logged["status"] == "FAILED" and len(logged["error_message"]) > 4000


COHORTS = """
WITH active AS (
  SELECT DISTINCT passenger_id, date_trunc('month', departure_date) AS m FROM stg_flights),
first AS (SELECT passenger_id, min(m) AS c FROM active GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM first GROUP BY 1)
SELECT strftime(c, '%Y-%m'), date_diff('month', c, m), count(*), any_value(n), ((2000 * count(*) + any_value(n)) // (2 * any_value(n))) / 10.0
FROM active JOIN first USING (passenger_id) JOIN sizes USING (c) GROUP BY c, m
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_cohorts_match_plain_sql(spark, scale):
    from tarmac.jobs.sql import STAGING_CTES

    folder = data_dir(scale)
    sql = "WITH " + STAGING_CTES.strip().rstrip(",") + ", " + COHORTS.strip().removeprefix("WITH ")
    assert_same_rows(flights.passenger_return_cohorts(spark, folder).collect(), duckdb_rows(sql, folder))
