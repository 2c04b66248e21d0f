"""Standing marts grow by run, keep what they hold, and ignore a run that is asked for again."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import flights
from tarmac.jobs.sql import statement
from tarmac.plans import increments
from tarmac.sources.tables import flight_records
from tarmac.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runs_add_what_is_new(spark, scale):
    folder = data_dir(scale)
    wh = flights.new_warehouse(spark)
    want = duckdb_rows(statement("incremental_mart_load"), folder)
    assert_same_rows(flights.incremental_mart_load(spark, folder, wh).collect(), want)
    logged = wh.etl_log().count()
    assert logged == len(want)
    assert_same_rows(flights.incremental_mart_load(spark, folder, wh).collect(), want)
    assert wh.etl_log().count() == logged


def test_earlier_rows_and_keys_stay(spark):
    raw = flight_records(spark, data_dir("sf0.001"))
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    middle = raw.agg(F.percentile_approx("_loaded_at", 0.5)).first()[0]
    increments.add_run(wh, raw.filter(F.col("_loaded_at") <= middle), "first")
    tables = {"dim_passengers": "passenger_key", "dim_airports": "airport_key", "fact_flights": "flight_key"}
    before = {t: set(map(tuple, wh.read("marts", t).collect())) for t in tables}
    increments.add_run(wh, raw.filter(F.col("_loaded_at") > middle), "second")
    for table, key in tables.items():
        after = wh.read("marts", table).collect()
        assert before[table] <= set(map(tuple, after))
        assert len({r[key] for r in after}) == len(after) and min(r[key] for r in after) > 0
        assert [v.note for v in wh.parts("marts", table)] == ["first", "second"]


def test_runs_due_together_equal_runs_one_by_one(spark, monkeypatch):
    raw = flight_records(spark, data_dir("sf0.001"))
    months = [r[0] for r in raw.select(F.date_format("_loaded_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    assert len(months) > 2
    single, together = flights.new_warehouse(spark), flights.new_warehouse(spark)
    for month in months:
        increments.add_run(single, raw.filter(F.date_format("_loaded_at", "yyyy-MM") == month), month)
    written, plain = [], Warehouse._write
    monkeypatch.setattr(Warehouse, "_write", lambda self, df, layer, table, *rest: written.append(table) or plain(self, df, layer, table, *rest))
    increments.add_months(together, raw)
    assert sorted(written) == ["dim_airports", "dim_passengers", "fact_flights"]
    assert_same_rows(increments.finished_runs(together).collect(), [tuple(r) for r in increments.finished_runs(single).collect()])
    keyed = [wh.read("marts", "fact_flights").join(wh.read("marts", "dim_passengers"), "passenger_key").join(wh.read("marts", "dim_airports"), "airport_key")
             .select("passenger_id", "first_name", "airport_code", "airport_name", "departure_date", "pilot_name") for wh in (single, together)]
    assert_same_rows(keyed[1].collect(), [tuple(r) for r in keyed[0].collect()])


def test_failed_runs_are_logged_and_leave_no_trace(spark):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    with pytest.raises(Exception, match="age"):
        increments.add_run(wh, spark.range(1).select(F.col("id").alias("passenger_id")), "broken")
    assert {(r["status"], r["rows_affected"]) for r in wh.etl_log().collect()} == {("FAILED", 0)}
    assert wh.parts("marts", "fact_flights") == []


def test_appended_columns_go_by_name(spark):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    wh.replace(spark.createDataFrame([(1, "a", 5)], "k long, name string, n int"), "raw", "t")
    wh.append(spark.createDataFrame([("7", "2")], "n string, k string"), "raw", "t", defaults={"name": F.lit("none")})
    assert sorted(map(tuple, wh.read("raw", "t").collect())) == [(1, "a", 5), (2, "none", 7)]
    with pytest.raises(ValueError, match="no column other"):
        wh.append(spark.createDataFrame([(1,)], "other int"), "raw", "t")
