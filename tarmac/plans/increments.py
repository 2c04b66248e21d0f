"""Standing marts that grow run by run.

A run brings raw rows, such as a month of loads. It appends the passengers and airports that the marts don't hold yet and
the run's own flights, and publishes the three additions together under the run's name. Runs that are due together are
worked out together, and each still gets its own additions. Nothing written before is rewritten or renumbered. The published names are the record of finished runs: a run that is asked for again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.keys import null_safe_match
from tarmac.plans import star
from tarmac.plans.loads import MART_TABLES, log_mart_loads
from tarmac.plans.staging import airport_records, passenger_records, staged_flights
from tarmac.schemas import AIRPORT_COLUMNS, PASSENGER_COLUMNS
from tarmac.warehouse import Warehouse, WrittenVersion, now, open_folders

RUN = "run_number"
RUNS_AT_ONCE = 32  # a task whose rows go to more runs sorts the rest of its rows


def _unknown(wh: Warehouse, records: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Distinct records that the dimension doesn't hold, with the first run that brings each; nulls are equal."""
    staged = records.groupBy(*columns).agg(F.min(RUN).alias(RUN))
    held = wh.parts("marts", table)
    if not held:
        return staged
    known = wh.read_versions(held).select(*columns)
    return staged.join(known, null_safe_match(staged, known, columns), "left_anti")


def _add(wh: Warehouse, rows: DataFrame, table: str, key: str, runs: Sequence[str]) -> list[WrittenVersion]:
    """Write each run's ``rows`` as an addition of its own, with keys above those in use."""
    held = wh.parts("marts", table)
    last = (wh.read_versions(held).agg(F.max(key)).first()[0] or 0) if held else 0
    return wh.write_additions(rows.withColumn(key, F.col(key) + F.lit(last)), "marts", table, RUN, runs)


def _with_runs(wh: Warehouse, table: str, added: Sequence[WrittenVersion]) -> DataFrame:
    """The table's rows with the number of the run that added them, 0 for those held before."""
    filled = [v.path for v in added if v.rows]
    held = [*wh.parts("marts", table), *[v for v in added if not v.rows]]
    parts = [wh.read_versions(held).withColumn(RUN, F.lit(0))] if held else []
    if filled:
        parts.append(wh.spark.read.option("basePath", filled[0].rsplit("/", 1)[0]).parquet(*filled))
    return reduce(DataFrame.unionByName, parts)


def _add_runs(wh: Warehouse, raw: DataFrame, runs: Sequence[str]) -> None:
    """Add the rows of ``raw`` to the marts; its column ``RUN`` says, from 1, to which of ``runs`` a row belongs.

    However many runs are due, the marts are read and the rows shuffled once. The result is that of one run after another.
    """
    start = now()
    with log_mart_loads(wh, start, len(runs)) as counts, open_folders(wh.spark, RUNS_AT_ONCE):
        people = star.passenger_dimension(_unknown(wh, passenger_records(raw, RUN), "dim_passengers", PASSENGER_COLUMNS), start, [RUN])
        places = star.airport_dimension(_unknown(wh, airport_records(raw, RUN), "dim_airports", AIRPORT_COLUMNS), [RUN])
        passengers = _add(wh, people, "dim_passengers", "passenger_key", runs)
        airports = _add(wh, places, "dim_airports", "airport_key", runs)
        fact = star.flight_fact(staged_flights(raw, kept=[RUN]), _with_runs(wh, "dim_passengers", passengers), _with_runs(wh, "dim_airports", airports), start, RUN)
        added = list(zip(passengers, airports, _add(wh, fact, "fact_flights", "flight_key", runs), strict=True))
        wh.publish([v for run in added for v in run])
        for n, run in zip(counts, added, strict=True):
            n.update({v.table: v.rows for v in run})


def _due(wh: Warehouse, runs: Sequence[str]) -> list[str]:
    finished = {v.note for v in wh.parts("marts", "fact_flights")}
    return [run for run in runs if run not in finished]


def add_run(wh: Warehouse, raw: DataFrame, run: str) -> None:
    """Add the rows of ``raw`` to the marts under the name ``run``, unless that run is finished."""
    if _due(wh, [run]):
        _add_runs(wh, raw.withColumn(RUN, F.lit(1)), [run])


def add_months(wh: Warehouse, raw: DataFrame) -> None:
    """One run for each calendar month in which rows of ``raw`` were loaded, in time order."""
    month = F.date_format("_loaded_at", "yyyy-MM")
    if due := _due(wh, [m for (m,) in raw.select(month.alias("m")).distinct().orderBy("m").collect()]):
        place = F.array_position(F.array(*map(F.lit, due)), month).cast("int")
        _add_runs(wh, raw.withColumn(RUN, place).filter(F.col(RUN) > 0), due)


def finished_runs(wh: Warehouse) -> DataFrame:
    """What each finished run added to each mart, and how many rows the mart had then."""
    out = []
    for table in MART_TABLES:
        total = 0
        for version in wh.parts("marts", table):
            total += version.rows
            out.append((version.note, table, version.rows, total))
    return wh.spark.createDataFrame(out, "run string, table_name string, rows_added bigint, row_count bigint")
