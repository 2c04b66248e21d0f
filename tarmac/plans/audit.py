"""Audit reports over the warehouse's query history and load log.

The audit window is [now - days, +infinity): later rows pass too, as the access
view it models has no upper bound. ``now`` is always passed in, so reports are
reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import count_if, ts_literal
from tarmac.operators.history import as_of_join, neighbours
from tarmac.schemas import QUERY_HISTORY_COLUMNS

FAILED_STATUSES = ("FAIL", "INCIDENT")


def in_window(now: dt.datetime, days: int = 30, column: str = "start_time") -> Column:
    """True for rows whose ``column`` lies at or after ``now - days`` (no upper bound)."""
    return F.col(column) >= ts_literal(now - dt.timedelta(days=days))


def warehouse_queries(history: DataFrame, database: str, now: dt.datetime, days: int = 30) -> DataFrame:
    """Queries on ``database`` (exact name) that started in the audit window."""
    return history.filter((F.col("database_name") == database) & in_window(now, days))


def access_log(history: DataFrame, database: str, now: dt.datetime, days: int = 30) -> DataFrame:
    """Successful queries on ``database`` in the window, twelve columns, newest first."""
    return (
        warehouse_queries(history, database, now, days)
        .filter(F.col("execution_status") == "SUCCESS")
        .select(*QUERY_HISTORY_COLUMNS)
        .orderBy(F.col("start_time").desc())
    )


def access_by_role(queries: DataFrame) -> DataFrame:
    """Per role name as stored: queries, successes, failures, distinct users, bytes scanned."""
    return queries.groupBy("role_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        count_if(F.col("execution_status") == "SUCCESS").alias("succeeded"),
        count_if(F.col("execution_status").isin(*FAILED_STATUSES)).alias("failed"),
        F.countDistinct("user_name").cast("bigint").alias("users"),
        F.coalesce(F.sum("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
    )


def top_scanners(successful: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most bytes scanned (ties by name), with query count and longest run."""
    return (
        successful.groupBy("user_name")
        .agg(
            F.coalesce(F.sum("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
            F.count(F.lit(1)).cast("bigint").alias("queries"),
            F.max("total_elapsed_time").cast("bigint").alias("longest_ms"),
        )
        .orderBy(F.col("bytes_scanned").desc(), F.col("user_name").asc())
        .limit(k)
    )


def access_sessions(queries: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's queries in sessions; one that starts more than ``gap`` after the last opens a new one.

    Session starts are found among a user's distinct start times, and every query then looks up the session that
    it falls into. Both work by time bucket, so a busy user's queries are spread over many tasks.
    """
    times = neighbours(queries.select("user_name", "start_time").distinct(), "user_name", "start_time", ["start_time"])
    opens = times.filter(~F.col("__has_prev") | (F.col("start_time") - F.col("__prev_start_time") > F.lit(gap)))
    sessions = neighbours(opens.select("user_name", "start_time"), "user_name", "start_time", []).select(
        "user_name", F.col("start_time").alias("_valid_from"), F.col("__next_t").alias("_valid_to"))
    placed = as_of_join(queries, F.col("start_time"), sessions, "user_name", ["_valid_from"])
    table = F.when(F.col("table_name").isNotNull(), F.struct("schema_name", "table_name"))
    return placed.groupBy("user_name", F.col("_valid_from").alias("session_start")).agg(
        F.max("start_time").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        count_if(F.col("execution_status").isin(*FAILED_STATUSES)).alias("failed"),
        F.countDistinct("role_name").cast("bigint").alias("roles"),
        F.countDistinct(table).cast("bigint").alias("tables"),
        F.coalesce(F.sum("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
    )


def unscoped_roles(queries: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per stored role name unknown to the policy: queries, users, first and last seen."""
    known = scopes.select(F.col("role_name").alias("__known")).distinct()
    norm = F.upper(F.trim(F.col("role_name")))
    return (
        queries.join(known, norm == F.col("__known"), "left_anti")
        .groupBy("role_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("queries"),
            F.countDistinct("user_name").cast("bigint").alias("users"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def failed_queries_by_day(history: DataFrame) -> DataFrame:
    """Failed queries per calendar day of start and user, with distinct databases."""
    return (
        history.filter(F.col("execution_status").isin(*FAILED_STATUSES))
        .groupBy(F.to_date("start_time").alias("day"), "user_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("failures"),
            F.countDistinct("database_name").cast("bigint").alias("databases"),
        )
    )


def table_access(successful: DataFrame) -> DataFrame:
    """Reads per (schema, table), names upper-cased and trimmed."""
    return (
        successful.filter(F.col("table_name").isNotNull())
        .groupBy(
            F.upper(F.trim("schema_name")).alias("schema_name"), F.upper(F.trim("table_name")).alias("table_name")
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("queries"),
            F.countDistinct("user_name").cast("bigint").alias("users"),
            F.countDistinct(F.upper("role_name")).cast("bigint").alias("roles"),
            F.max("start_time").alias("last_access"),
        )
    )


def latency_quantiles(successful: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per role: query count and approximate 50th, 95th and 99th percentile latency.

    ``percentile_approx`` keeps a bounded-size sketch per group (merged map-side), so
    a hot role never gathers its values in one place. With ``accuracy`` a the rank of
    each returned value is within n/a of the exact rank.
    """
    q = F.percentile_approx("total_elapsed_time", [0.5, 0.95, 0.99], accuracy)
    return (
        successful.filter(F.col("total_elapsed_time").isNotNull())
        .groupBy("role_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("queries"), q.alias("__q"))
        .select(
            "role_name", "queries",
            F.col("__q")[0].cast("bigint").alias("p50_ms"),
            F.col("__q")[1].cast("bigint").alias("p95_ms"),
            F.col("__q")[2].cast("bigint").alias("p99_ms"),
        )
    )


# ---- load log ---------------------------------------------------------------------
def load_duration_stats(log: DataFrame) -> DataFrame:
    """Per (pipeline, table): runs, failures, rows of successful runs, mean and longest duration."""
    ok = F.col("status") == "SUCCESS"
    return log.groupBy("pipeline_name", "table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        count_if(F.col("status") == "FAILED").alias("failures"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_affected"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.avg("execution_time_sec").cast("double").alias("avg_seconds"),
        F.max("execution_time_sec").cast("bigint").alias("max_seconds"),
        F.max(F.when(ok, F.col("started_at"))).alias("last_success"),
    )


def failed_loads(log: DataFrame) -> DataFrame:
    """FAILED load-log rows, newest first, ties by log id."""
    return (
        log.filter(F.col("status") == "FAILED")
        .select("log_id", "pipeline_name", "layer", "table_name", "error_message", "started_at", "finished_at")
        .orderBy(F.col("started_at").desc(), F.col("log_id").asc())
    )


def load_volume_changes(log: DataFrame, drop_ratio: float = 0.5) -> DataFrame:
    """Each successful load against the previous successful load of the same table.

    The window is partitioned by (pipeline, table): the load log has one row per load
    step, so each partition is the history of one table.
    """
    w = Window.partitionBy("pipeline_name", "table_name").orderBy("started_at", "log_id")
    prev = F.lag("rows_affected").over(w)
    ok = log.filter(F.col("status") == "SUCCESS").select(
        "log_id", "pipeline_name", "table_name", "started_at", "rows_affected", prev.alias("previous_rows")
    )
    return ok.select(
        "log_id", "pipeline_name", "table_name", "started_at", "rows_affected", "previous_rows",
        (F.col("rows_affected") - F.col("previous_rows")).cast("bigint").alias("change"),
        F.coalesce(
            (F.col("previous_rows") > 0) & (F.col("rows_affected") < F.col("previous_rows") * drop_ratio), F.lit(False)
        ).alias("dropped"),
    )
