"""Shared fixtures: one local Spark session, the test-data folder and DuckDB checks."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "flight_records", "extract_lines", "passenger_changes", "query_history", "load_log",
    "row_policies", "policy_bindings", "role_scopes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tarmac-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(sql: str, folder: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_integral_value") and not isinstance(v, int):  # Decimal
        return round(float(v), 6)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, ordered: bool = False):
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in a] == [tuple(_norm(v) for v in r) for r in e]
    else:
        na, ne = normalise(a), normalise(e)
        missing, extra = ne - na, na - ne
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
