"""Replaced deliveries, settled records, role copies, monthly facts and access sessions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import audit, flights, security
from tarmac.jobs.sql import statement
from tarmac.operators.security import copies_by_role
from tarmac.plans import audit as audit_plans
from tarmac.plans import deliveries
from tarmac.plans.settled import most_frequent
from tarmac.sources.tables import flight_records
from tarmac.warehouse import Warehouse
from tests.conftest import data_dir

JOBS = {
    "replace_reloaded_files": flights.replace_reloaded_files,
    "single_record_marts": flights.single_record_marts,
    "on_time_report_for_month": flights.on_time_report_for_month,
    "publish_role_marts": security.publish_role_marts,
    "access_sessions": audit.access_sessions,
}


def test_deliveries_one_by_one_leave_other_files_alone(spark):
    """A reload, one without usable rows and a repeated delivery; only new parts are written."""
    raw = flight_records(spark, data_dir("sf0.001"))
    files = [r[0] for r in raw.groupBy("_source_file").count().orderBy(F.desc("count")).limit(2).collect()]
    first = raw.filter(F.col("_source_file").isin(files)).withColumn("_loaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    later = first.filter(F.col("_source_file") == files[0]).withColumn("_loaded_at", F.lit("2024-02-01").cast("timestamp_ntz"))
    wh = flights.new_warehouse(spark)
    deliveries.apply_deliveries(wh, first)
    before = deliveries.current_flights(wh).collect()
    parts = wh.parts("raw", deliveries.TABLE)
    other = sorted(str(r) for r in before if r["_source_file"] == files[1])
    deliveries.apply_deliveries(wh, later.limit(3))
    deliveries.apply_deliveries(wh, first)
    after = deliveries.current_flights(wh).collect()
    assert other and sorted(str(r) for r in after if r["_source_file"] == files[1]) == other
    assert {r["_loaded_at"] for r in after if r["_source_file"] == files[0]} <= {dt.datetime(2024, 2, 1)}
    assert wh.parts("raw", deliveries.TABLE)[:1] == parts
    assert [p.rows for p in wh.parts("raw", deliveries.TABLE)][2:] == [0]
    deliveries.apply_deliveries(wh, later.limit(2).withColumns({"passenger_id": F.lit("NULL"), "_loaded_at": F.lit("2024-03-01").cast("timestamp_ntz")}))
    assert sorted(str(r) for r in deliveries.current_flights(wh).collect()) == other


def test_month_report_reads_one_month(spark):
    report = flights.on_time_report_for_month(spark, data_dir("sf0.001"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "departure_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_most_frequent_record_keeps_whole_rows_and_breaks_ties(spark):
    rows = [("a", "x", 1), ("a", "x", 1), ("a", None, 9), ("b", "z", 2), ("b", "B", 3), ("c", "q", 10), ("c", "q", None), ("c", "q", 2)]
    got = most_frequent(spark.createDataFrame(rows, "k string, name string, age long"), "k", ["k", "name", "age"])
    assert sorted(map(tuple, got.collect())) == [("a", "x", 1), ("b", "B", 3), ("c", "q", None)]


def test_role_copies_hold_no_forbidden_row(spark):
    airports = spark.createDataFrame([(1, "ASIA"), (2, "EU"), (3, None)], "airport_key long, continent_code string")
    fact = spark.createDataFrame([(1, 10, 1), (2, 10, 2), (3, 20, 3), (4, 30, 1)], "flight_key long, passenger_key long, airport_key long")
    people = spark.createDataFrame([(10,), (20,), (30,), (40,)], "passenger_key long")
    scopes = spark.createDataFrame(
        [("admin", None, True), ("admin", "EU", False), ("Asia", "ASIA", False), ("Asia", "ASIA", False), ("both", "EU", None), ("both", "ASIA", False), ("none", None, False), ("case", "asia", False)],
        "role_name string, continent_code string, all_continents boolean")
    got = copies_by_role({"dim_airports": airports, "fact_flights": fact, "dim_passengers": people}, scopes)
    held = {t: sorted(tuple(r) for r in df.select("role_name", df.columns[0] if t != "dim_airports" else "airport_key").collect()) for t, df in got.items()}
    assert held["dim_airports"] == [("Asia", 1), ("admin", 1), ("admin", 2), ("admin", 3), ("both", 1), ("both", 2)]
    assert held["fact_flights"] == [("Asia", 1), ("Asia", 4), *(("admin", i) for i in (1, 2, 3, 4)), ("both", 1), ("both", 2), ("both", 4)]
    assert held["dim_passengers"] == [("Asia", 10), ("Asia", 30), *(("admin", i) for i in (10, 20, 30, 40)), ("both", 10), ("both", 30)]


def test_sessions_match_a_plain_replay(spark):
    """Random gaps about the limit, exactly 30 minutes included, over hours and days; ties and null names."""
    draw, start, rows = random.Random(5), dt.datetime(2024, 6, 1), []
    for user in "abc":
        at = start
        for _ in range(150):
            at += dt.timedelta(seconds=draw.choice([0, 60, 1799, 1800, 1801, 90_000]))
            rows.append((user, at, draw.choice(["SUCCESS", "FAIL"]), draw.choice(["R", "r"]), draw.choice([None, "S"]), draw.choice([None, "T", "U"]), draw.choice([None, 5])))
    want = []
    for user in "abc":
        own, session = [r for r in rows if r[0] == user], []
        for i, r in enumerate(own):
            session.append(r)
            if i + 1 == len(own) or own[i + 1][1] - r[1] > dt.timedelta(minutes=30):
                want.append((user, session[0][1], r[1], len(session), sum(x[2] == "FAIL" for x in session), len({x[3] for x in session}),
                             len({x[4:6] for x in session if x[5]}), sum(x[6] or 0 for x in session)))
                session = []
    table = spark.createDataFrame(rows, "user_name string, start_time timestamp_ntz, execution_status string, role_name string, schema_name string, table_name string, bytes_scanned long")
    assert sorted(map(tuple, audit_plans.access_sessions(table.repartition(5)).collect())) == sorted(want)


def test_role_copies_are_not_gathered_by_role(spark, monkeypatch):
    written, plain, before = [], Warehouse.write_version, dict(spark.conf.getAll)

    def write(self, df, layer, *rest):
        if layer == "shared":
            written.append(df._jdf.queryExecution().optimizedPlan().toString())
        return plain(self, df, layer, *rest)

    monkeypatch.setattr(Warehouse, "write_version", write)
    security.publish_role_marts(spark, data_dir("sf0.001"))
    assert len(written) == 3 and not any("Repartition" in plan for plan in written)
    assert dict(spark.conf.getAll) == before
