"""Audit jobs over the query history and the load log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import audit
from tarmac.plans.staging import staged_flights
from tarmac.sources.tables import flight_records, load_log, query_history, role_scopes

WAREHOUSE_DATABASE = "FLIGHTS_DW"
AUDIT_NOW = dt.datetime(2024, 7, 1)
AUDIT_DAYS = 30


def _successful(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    queries = audit.warehouse_queries(query_history(spark, data_dir), WAREHOUSE_DATABASE, now, AUDIT_DAYS)
    return queries.filter(F.col("execution_status") == "SUCCESS")


def access_log_report(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """Successful warehouse queries of the last 30 days, newest first."""
    return audit.access_log(query_history(spark, data_dir), WAREHOUSE_DATABASE, now, AUDIT_DAYS)


def access_by_role_summary(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """Per stored role name: warehouse queries in the audit window, successes, failures, users and bytes scanned."""
    queries = audit.warehouse_queries(query_history(spark, data_dir), WAREHOUSE_DATABASE, now, AUDIT_DAYS)
    return audit.access_by_role(queries)


def top_scanning_users(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """The ten users who scanned most bytes in successful warehouse queries of the audit window."""
    return audit.top_scanners(_successful(spark, data_dir, now))


def access_sessions(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """Each user's warehouse queries of the audit window, grouped into sessions."""
    return audit.access_sessions(audit.warehouse_queries(query_history(spark, data_dir), WAREHOUSE_DATABASE, now, AUDIT_DAYS))


def unscoped_role_queries(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """Warehouse queries of the audit window run under roles the row policy does not know."""
    queries = audit.warehouse_queries(query_history(spark, data_dir), WAREHOUSE_DATABASE, now, AUDIT_DAYS)
    return audit.unscoped_roles(queries, role_scopes(spark, data_dir))


def failed_query_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed queries (any database) per day and user, with the number of databases touched."""
    return audit.failed_queries_by_day(query_history(spark, data_dir))


def table_access_counts(spark: SparkSession, data_dir: str, now: dt.datetime = AUDIT_NOW) -> DataFrame:
    """Successful reads per normalised (schema, table) in the audit window: queries, users, roles, last access."""
    return audit.table_access(_successful(spark, data_dir, now))


def approx_query_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles per role over all successful warehouse queries."""
    history = query_history(spark, data_dir)
    ok = history.filter((F.col("database_name") == WAREHOUSE_DATABASE) & (F.col("execution_status") == "SUCCESS"))
    return audit.latency_quantiles(ok)


def approx_distinct_passengers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct passengers (HyperLogLog++, 1% relative error) and exact flights per airport."""
    flights = staged_flights(flight_records(spark, data_dir)).filter(F.col("arrival_airport_code").isNotNull())
    return flights.groupBy(F.col("arrival_airport_code").alias("airport_code")).agg(
        F.approx_count_distinct("passenger_id", 0.01).cast("bigint").alias("passengers"),
        F.count(F.lit(1)).cast("bigint").alias("flights"),
    )


def load_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline and table: runs, failures, rows loaded by successful runs and durations."""
    return audit.load_duration_stats(load_log(spark, data_dir))


def failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed load steps with their error messages, most recent first."""
    return audit.failed_loads(load_log(spark, data_dir))


def load_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful load against the previous one of the same table, flagging drops below half."""
    return audit.load_volume_changes(load_log(spark, data_dir))
