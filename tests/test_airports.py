"""Airport keys assigned load by load, and the daily volume report, agree with DuckDB."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import airports
from tarmac.jobs.sql import statement
from tarmac.operators.keys import append_new_keys, dense_keys
from tarmac.schemas import AIRPORT_COLUMNS
from tarmac.sources.tables import flight_records
from tarmac.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("name", ["incremental_airport_keys", "airport_daily_volume"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(airports, name)(spark, folder).collect()
    assert_same_rows(actual, duckdb_rows(statement(name), folder))


def test_load_by_load_equals_one_batch_and_reruns_add_nothing(spark):
    raw = flight_records(spark, data_dir("sf0.01"))
    loads = [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").limit(4).collect()]
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    cols = list(airports.KEYED_AIRPORTS)
    batch_all = airports.staged_airports_by_load(raw.filter(F.col("_loaded_at").isin(loads)))
    empty = batch_all.limit(0).withColumn("airport_key", F.lit(0).cast("bigint")).select(*cols)
    wh.replace(empty, "marts", "dim")
    for load in loads + loads[-1:]:  # the last load is applied twice
        dim = wh.read("marts", "dim")
        batch = airports.staged_airports_by_load(raw.filter(F.col("_loaded_at") == load))
        fresh = append_new_keys(dim, batch, "airport_key", AIRPORT_COLUMNS, order_first=["first_load"])
        wh.replace(dim.unionByName(fresh.select(*cols)), "marts", "dim")
    one_pass = dense_keys(batch_all, "airport_key", ["first_load", *AIRPORT_COLUMNS]).select(*cols)
    assert sorted(tuple(r) for r in wh.read("marts", "dim").collect()) == sorted(tuple(r) for r in one_pass.collect())


def test_later_loads_append_and_known_loads_add_nothing(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")
    raw = flight_records(spark, folder)
    middle = raw.agg(F.percentile_approx("_loaded_at", 0.3)).first()[0]
    airports.append_airports(wh, raw.filter(F.col("_loaded_at") <= middle))
    first = wh.parts("marts", "dim_airports_keyed")
    for _ in range(2):
        got = airports.incremental_airport_keys(spark, folder, wh)
        assert_same_rows(got.collect(), duckdb_rows(statement("incremental_airport_keys"), folder))
    parts = wh.parts("marts", "dim_airports_keyed")
    assert parts[:len(first)] == first and parts[-1].rows == 0


def test_dense_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(7)
    got = [tuple(r) for r in dense_keys(df, "k", ["v"], start=5).orderBy("k").collect()]
    assert got == [(i + 5, i) for i in range(1000)]
