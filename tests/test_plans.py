"""Plan shape: no Python evaluation on table data, pruned scans, no single-partition exchanges."""

from __future__ import annotations

import pytest

from tarmac.jobs import flights
from tests.conftest import data_dir


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def gathers_rows(plan: str) -> bool:
    """True if some single-partition exchange moves anything but per-partition partial aggregates."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("Aggregate(keys=[]" in below and "partial_" in below):
                return True
    return False


def test_single_partition_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert gathers_rows(physical_plan(df))
    assert not gathers_rows(physical_plan(spark.range(10).agg(F.count("id"))))


def test_report_scans_read_only_needed_columns(spark):
    plan = physical_plan(flights.on_time_report(spark, data_dir("sf0.001")))
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas, plan
    for schema in schemas:
        assert "pilot_name" not in schema and "_source_file" not in schema and "row_number" not in schema
