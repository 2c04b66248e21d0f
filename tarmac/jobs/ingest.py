"""Jobs that land extract files in the raw table: load, validate, quarantine, nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs.flights import new_warehouse
from tarmac.plans import loads
from tarmac.sources.extracts import COMMA, TAB, validate_files
from tarmac.sources.tables import extract_lines, load_log
from tarmac.warehouse import Warehouse


def load_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comma extract files into the raw table (logged); return the table."""
    wh = new_warehouse(spark)
    loads.load_raw(wh, extract_lines(spark, data_dir), COMMA)
    return wh.read("raw", loads.RAW_TABLE)


def load_tab_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab extract files (with passenger_status) into the raw table; return it."""
    wh = new_warehouse(spark)
    loads.load_raw(wh, extract_lines(spark, data_dir), TAB)
    return wh.read("raw", loads.RAW_TABLE)


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: layout, header check, data lines and lines stored twice."""
    return validate_files(extract_lines(spark, data_dir))


def quarantine_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load good lines of both layouts; return the lines set aside, one row per reason."""
    wh = new_warehouse(spark)
    lines = extract_lines(spark, data_dir)
    loads.load_with_quarantine(wh, lines, COMMA, table="raw_flights")
    loads.load_with_quarantine(wh, lines, TAB, table="raw_flights_tab")
    return wh.read("raw", "raw_flights_quarantine").unionByName(wh.read("raw", "raw_flights_tab_quarantine"))


def nightly_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the comma files into raw, reload the marts, return this run's load-log rows.

    Given a standing ``warehouse``, its tables are replaced and its log goes on; by default
    the run gets a new one.
    """
    wh = warehouse or new_warehouse(spark)
    raw_result, _ = loads.nightly_load(wh, extract_lines(spark, data_dir))
    first = raw_result.log.agg(F.min("log_id")).collect()[0][0]
    return (
        wh.etl_log()
        .filter(F.col("log_id") >= first)
        .orderBy("log_id")
        .select(
            "pipeline_name", "layer", "table_name", "operation", "rows_affected", "status",
            "started_at", "finished_at", "execution_time_sec",
        )
    )


def etl_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load log in start order after a nightly run on a warehouse that already has a log."""
    wh = new_warehouse(spark)
    wh.continue_log(load_log(spark, data_dir))
    nightly_load(spark, data_dir, wh)
    return wh.etl_log_in_start_order()
