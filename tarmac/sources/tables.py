"""Readers for stored Parquet tables.

Tables live as ``<folder>/<name>.parquet``. Reads name the columns they need so that
Spark prunes the scan; filters applied afterwards are pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def flight_records(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw flight rows as parsed from the daily extract files (all fields text)."""
    return read_table(spark, folder, "flight_records", columns)


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of the landed extract files: file_name, line_no, line."""
    return read_table(spark, folder, "extract_lines", ["file_name", "line_no", "line"])


def passenger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger attribute change records from the booking system."""
    return read_table(spark, folder, "passenger_changes")


def query_history(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The warehouse's query history."""
    return read_table(spark, folder, "query_history", columns)


def load_log(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """History of load runs."""
    return read_table(spark, folder, "load_log", columns)


def role_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """The row policy's grants: role, continent code, all-continents flag."""
    return read_table(spark, folder, "role_scopes", ["role_name", "continent_code", "all_continents"])


def row_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The security catalogue's row policies."""
    return read_table(spark, folder, "row_policies")


def policy_bindings(spark: SparkSession, folder: str) -> DataFrame:
    """Which tables and columns each row policy is bound to."""
    return read_table(spark, folder, "policy_bindings")
