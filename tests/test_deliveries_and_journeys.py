"""Checked loads, restated figures, onward moves and source conflicts agree with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tarmac.jobs import flights, history
from tarmac.jobs.sql import statement
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

JOBS = [flights.onward_destinations, flights.on_time_restatements, flights.publish_checked_loads, history.passenger_source_conflicts]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_matches_sql(spark, job, scale):
    folder = data_dir(scale)
    expected = duckdb_rows(statement(job.__name__), folder)
    assert expected
    assert_same_rows(job(spark, folder).collect(), expected)


def test_marts_hold_published_deliveries_only(spark):
    wh = flights.new_warehouse(spark)
    found = flights.publish_checked_loads(spark, data_dir("sf0.001"), wh).collect()
    assert wh.read("marts", "fact_flights").count() == sum(r.fact_rows for r in found)
    assert wh.read("raw", "held_back_flights").count() == sum(r.raw_rows for r in found if not r.published)
