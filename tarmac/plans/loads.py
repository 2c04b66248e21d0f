"""Load pipelines: extract files into the raw table, raw into the marts, with a load log.

Each pipeline is a small number of Spark jobs: one scan-and-write per table, with
row counts read from the written files' metadata rather than by recomputing. Every
run logs to the warehouse's load log: SUCCESS rows with counts and timings, or
FAILED rows with the error message before the error is raised again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import ts_literal
from tarmac.plans import star
from tarmac.plans.staging import staged_airports, staged_flights, staged_passengers
from tarmac.sources.extracts import (
    COMMA,
    FileLayout,
    distinct_lines,
    parse_lines,
    quarantine_reasons,
    read_delimited_files,
    to_raw_rows,
)
from tarmac.warehouse import Warehouse, now, whole_seconds_between

RAW_TABLE = "raw_flights"
MART_TABLES = ("dim_passengers", "dim_airports", "fact_flights")


@dataclass
class LoadResult:
    message: str
    counts: dict[str, int]
    log: DataFrame
    started_at: dt.datetime
    finished_at: dt.datetime


def _log_entry(pipeline, layer, table, operation, rows, status, start, end, error=None):
    return {
        "pipeline_name": pipeline, "layer": layer, "table_name": table, "operation": operation,
        "rows_affected": rows, "status": status, "error_message": error,
        "started_at": start, "finished_at": end, "execution_time_sec": whole_seconds_between(start, end),
    }


def raw_rows_from_lines(lines: DataFrame, layout: FileLayout, loaded_at: dt.datetime) -> DataFrame:
    """All data lines of ``layout``'s files as raw flight rows (ragged rows tolerated)."""
    return to_raw_rows(parse_lines(distinct_lines(lines), layout), layout, ts_literal(loaded_at))


def load_raw(wh: Warehouse, lines: DataFrame, layout: FileLayout = COMMA, table: str = RAW_TABLE) -> LoadResult:
    """Replace the raw table with the rows of the landed files of ``layout``; log the load.

    The raw table is replaced, not appended to, so rerunning on the same files gives
    the same rows.
    """
    start = now()
    try:
        version = wh.write_version(raw_rows_from_lines(lines, layout, start), "raw", table)
        wh.publish([version])
    except Exception as exc:
        end = now()
        wh.append_log([_log_entry("sp_load_raw", "RAW", table, "COPY_INTO", 0, "FAILED", start, end, str(exc))])
        raise
    end = now()
    log = wh.append_log([_log_entry("sp_load_raw", "RAW", table, "COPY_INTO", version.rows, "SUCCESS", start, end)])
    return LoadResult(f"raw.{table} now holds {version.rows} rows", {table: version.rows}, log, start, end)


def load_with_quarantine(
    wh: Warehouse, lines: DataFrame, layout: FileLayout = COMMA, table: str = RAW_TABLE
) -> LoadResult:
    """Load the good lines into the raw table and set the others aside with their reasons.

    One parse feeds both outputs; the parsed lines are checkpointed so the two writes
    do not parse twice. The quarantine table holds one row per line and reason.
    """
    start = now()
    try:
        parsed = parse_lines(distinct_lines(lines), layout)
        checked = parsed.withColumn("__reasons", quarantine_reasons(parsed, layout)).checkpoint(eager=True)
        good = to_raw_rows(checked.filter(F.size("__reasons") == 0), layout, ts_literal(start))
        bad = checked.filter(F.size("__reasons") > 0).select(
            "file_name", F.col("line_no").cast("bigint").alias("line_no"),
            F.explode("__reasons").alias("reason"), F.col("line").alias("raw_line"),
        )
        raw_version = wh.write_version(good, "raw", table)
        quarantine_version = wh.write_version(bad, "raw", f"{table}_quarantine")
        wh.publish([raw_version, quarantine_version])
    except Exception as exc:
        end = now()
        wh.append_log([_log_entry("sp_load_raw", "RAW", table, "COPY_INTO", 0, "FAILED", start, end, str(exc))])
        raise
    end = now()
    log = wh.append_log([_log_entry("sp_load_raw", "RAW", table, "COPY_INTO", raw_version.rows, "SUCCESS", start, end)])
    return LoadResult(
        f"raw.{table} now holds {raw_version.rows} rows; {quarantine_version.rows} findings are in quarantine",
        {table: raw_version.rows, f"{table}_quarantine": quarantine_version.rows}, log, start, end,
    )


@contextmanager
def log_mart_loads(wh: Warehouse, start: dt.datetime, loads: int = 1) -> Iterator[list[dict[str, int]]]:
    """Log mart loads done together when the block ends: the counts put in for each, or FAILED rows and the error, which goes on."""
    counts: list[dict[str, int]] = [{} for _ in range(loads)]

    def log(status: str, error: str | None = None) -> None:
        end = now()
        wh.append_log([_log_entry("sp_load_marts", "MARTS", t, "INSERT", n.get(t, 0), status, start, end, error) for n in counts for t in MART_TABLES])

    try:
        yield counts
    except Exception as exc:
        for n in counts:
            n.clear()
        log("FAILED", str(exc))
        raise
    log("SUCCESS")


def load_marts(wh: Warehouse, raw: DataFrame, by_month: bool = False) -> LoadResult:
    """Fully reload both dimensions and the fact from ``raw``; publish all three together.

    With ``by_month`` the fact is stored in one folder per ``departure_month`` (a number, like 202403), so that
    a query on one month reads no other.

    The fact joins the dimensions as written, so its keys match theirs. Nothing is
    visible until all three tables are written; a failure leaves the previous marts
    readable and logs FAILED rows with the message.
    """
    spark = wh.spark
    start = now()
    try:
        # The two dimensions are independent: their jobs run side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            pending_p = pool.submit(
                wh.write_version, star.passenger_dimension(staged_passengers(raw), start), "marts", "dim_passengers"
            )
            pending_a = pool.submit(
                wh.write_version, star.airport_dimension(staged_airports(raw)), "marts", "dim_airports"
            )
            dim_p, dim_a = pending_p.result(), pending_a.result()
        fact = star.flight_fact(
            staged_flights(raw), spark.read.parquet(dim_p.path), spark.read.parquet(dim_a.path), start
        )
        if by_month:
            fact = fact.withColumn("departure_month", F.year("departure_date") * 100 + F.month("departure_date"))
        fact_v = wh.write_version(fact, "marts", "fact_flights", ["departure_month"] if by_month else [])
        wh.publish([dim_p, dim_a, fact_v])
    except Exception as exc:
        end = now()
        message = str(exc)
        wh.append_log([
            _log_entry("sp_load_marts", "MARTS", t, "INSERT", 0, "FAILED", start, end, message) for t in MART_TABLES
        ])
        raise
    end = now()
    counts = {"dim_passengers": dim_p.rows, "dim_airports": dim_a.rows, "fact_flights": fact_v.rows}
    log = wh.append_log([
        _log_entry("sp_load_marts", "MARTS", t, "INSERT", counts[t], "SUCCESS", start, end) for t in MART_TABLES
    ])
    message = "marts replaced: " + ", ".join(f"{t} {n} rows" for t, n in counts.items())
    return LoadResult(message, counts, log, start, end)


def mart_counts_frame(wh: Warehouse, result: LoadResult) -> DataFrame:
    """The counts of a mart load as (table_name, rows_affected) rows."""
    rows = [(t, int(result.counts[t])) for t in MART_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_affected bigint")


def nightly_load(wh: Warehouse, lines: DataFrame) -> tuple[LoadResult, LoadResult]:
    """Load the comma extract files into raw, then reload the marts from the raw table."""
    raw_result = load_raw(wh, lines, COMMA)
    marts_result = load_marts(wh, wh.read("raw", RAW_TABLE))
    return raw_result, marts_result


def load_raw_files(wh: Warehouse, path: str, layout: FileLayout = COMMA, table: str = RAW_TABLE) -> LoadResult:
    """Replace the raw table with the rows of the delimited files under ``path``; log the load.

    Reading always rereads every file (a forced reload); for load-once delivery of new
    files use the streaming increments job.
    """
    spark = wh.spark
    start = now()
    try:
        rows = to_raw_rows(read_delimited_files(spark, path, layout), layout, ts_literal(start))
        version = wh.write_version(rows, "raw", table)
        wh.publish([version])
    except Exception as exc:
        end = now()
        wh.append_log([_log_entry("sp_load_raw", "RAW", table, "COPY_INTO", 0, "FAILED", start, end, str(exc))])
        raise
    end = now()
    log = wh.append_log([_log_entry("sp_load_raw", "RAW", table, "COPY_INTO", version.rows, "SUCCESS", start, end)])
    return LoadResult(f"raw.{table} now holds {version.rows} rows", {table: version.rows}, log, start, end)
