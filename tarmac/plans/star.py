"""The star schema: passenger and airport dimensions and the flight fact.

Two ways to reach fact-grain data:

* ``passenger_dimension`` / ``airport_dimension`` / ``flight_fact`` build the mart
  tables with surrogate keys, for writing. Keys depend on partitioning, so the fact
  must be joined to the dimensions *as written*.
* ``weighted_fact`` answers report questions straight from staged data without
  materialising the fact. A fact row is one (flight, passenger row, airport row)
  triple sharing business keys, so a flight stands for P x A fact rows, where P and
  A count the passenger and airport rows of its keys. Flights are first aggregated
  to the columns a report needs, then joined to the (small) per-key counts, and the
  result carries ``fact_rows``, the number of fact rows each output row stands for.
  Hot keys (a hub airport, a frequent passenger) are collapsed by the partial
  aggregation before any shuffle, and no flight row is ever multiplied out.

``fact_view`` turns written marts into the same ``fact_rows`` shape (1 per row), so
every report runs unchanged on either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import ts_literal
from tarmac.operators.keys import unique_keys
from tarmac.schemas import AIRPORT_COLUMNS, DIM_AIRPORTS, DIM_PASSENGERS, FACT_FLIGHTS, PASSENGER_COLUMNS
from tarmac.warehouse import require_not_null


def passenger_dimension(staged_passengers: DataFrame, load_time: dt.datetime, kept: Sequence[str] = ()) -> DataFrame:
    """One current version per staged passenger row, with a unique positive key; columns in ``kept`` stay."""
    dim = unique_keys(staged_passengers.select(*PASSENGER_COLUMNS, *kept), "passenger_key").select(
        *["passenger_key", *PASSENGER_COLUMNS],
        ts_literal(load_time).alias("_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("_valid_to"),
        F.lit(True).alias("_is_current"), *kept,
    )
    return require_not_null(dim, ["passenger_key", "passenger_id"], "dim_passengers").select(*DIM_PASSENGERS, *kept)


def airport_dimension(staged_airports: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """One row per staged airport row, with a unique positive key; columns in ``kept`` stay."""
    dim = unique_keys(staged_airports.select(*AIRPORT_COLUMNS, *kept), "airport_key")
    return require_not_null(dim, ["airport_key", "airport_code"], "dim_airports").select(*DIM_AIRPORTS, *kept)


def flight_fact(
    staged_flights: DataFrame, dim_passengers: DataFrame, dim_airports: DataFrame, load_time: dt.datetime, run: str | None = None
) -> DataFrame:
    """Swap business keys for surrogate keys; unmatched flights drop, repeated keys multiply.

    Both joins are inner equi-joins. The passenger dimension grows with the data and is
    shuffle-joined (AQE splits a skewed passenger partition); the airport dimension is
    a fixed-size lookup table that the planner broadcasts once its measured size
    is under the broadcast threshold.

    ``run`` names a column of all three tables that numbers the runs which brought their rows. A flight then meets only
    dimension rows of its own run and earlier ones, and keeps its number.
    """
    kept = [run] if run else []
    f = staged_flights.alias("f")
    p = dim_passengers.select("passenger_key", "passenger_id", *kept).alias("p")
    a = dim_airports.select("airport_key", "airport_code", *kept).alias("a")

    def matches(flight: str, dimension: str) -> Column:
        same = F.col(f"f.{flight}") == F.col(dimension)
        return same & (F.col(f"{dimension[0]}.{run}") <= F.col(f"f.{run}")) if run else same

    joined = (
        f.join(p, matches("passenger_id", "p.passenger_id"))
        .join(a, matches("arrival_airport_code", "a.airport_code"))
        .select(
            "p.passenger_key", "a.airport_key", "f.departure_date", "f.pilot_name", "f.flight_status",
            "f.ticket_type", "f.passenger_status", *[f"f.{c}" for c in kept],
        )
    )
    fact = unique_keys(joined, "flight_key").withColumn("_loaded_at", ts_literal(load_time))
    return require_not_null(
        fact, ["flight_key", "passenger_key", "airport_key", "departure_date"], "fact_flights"
    ).select(*FACT_FLIGHTS, *kept)


def weighted_fact(
    staged_flights: DataFrame,
    staged_passengers: DataFrame,
    staged_airports: DataFrame,
    flight_cols: Sequence[str] = (),
    passenger_cols: Sequence[str] = (),
    airport_cols: Sequence[str] = (),
) -> DataFrame:
    """Fact-grain counts at the grain of the requested columns, without building the fact.

    Output: the requested flight, passenger and airport columns plus ``fact_rows``.
    ``flight_cols`` may include ``passenger_id`` and ``arrival_airport_code``.
    """
    flight_cols, passenger_cols, airport_cols = list(flight_cols), list(passenger_cols), list(airport_cols)
    fkeys = ["passenger_id", "arrival_airport_code"]
    f = (
        staged_flights.filter(F.col("arrival_airport_code").isNotNull())
        .groupBy(*fkeys, *[c for c in flight_cols if c not in fkeys])
        .agg(F.count(F.lit(1)).alias("__flights"))
    )
    a = (
        staged_airports.groupBy(F.col("airport_code").alias("arrival_airport_code"), *airport_cols)
        .agg(F.count(F.lit(1)).alias("__airports"))
    )
    # Join to airports first (small), then collapse to the passenger grain before the
    # shuffle join with passengers, which grow with the data. Rows that keep the airport's
    # code are at that grain already, and so is the result where it keeps the passenger's id:
    # another grouping would only hold every row in memory once more.
    fa = f.join(a, "arrival_airport_code").withColumn("__pairs", F.col("__flights") * F.col("__airports"))
    if airport_cols or "arrival_airport_code" not in flight_cols:
        fa = (
            fa.groupBy("passenger_id", *[c for c in flight_cols if c != "passenger_id"], *airport_cols)
            .agg(F.sum("__pairs").alias("__pairs"))
        )
    p = staged_passengers.groupBy("passenger_id", *passenger_cols).agg(F.count(F.lit(1)).alias("__passengers"))
    out_cols = [*flight_cols, *passenger_cols, *airport_cols]
    fact_rows = F.col("__pairs") * F.col("__passengers")
    joined = fa.join(p, "passenger_id")
    if "passenger_id" in flight_cols:
        return joined.select(*out_cols, fact_rows.cast("bigint").alias("fact_rows"))
    return joined.groupBy(*out_cols).agg(F.sum(fact_rows).cast("bigint").alias("fact_rows"))


def fact_view(
    fact: DataFrame,
    dim_airports: DataFrame | None = None,
    dim_passengers: DataFrame | None = None,
    airport_cols: Sequence[str] = (),
    passenger_cols: Sequence[str] = (),
) -> DataFrame:
    """Written fact rows joined to their dimension rows, each with ``fact_rows`` = 1."""
    out = fact
    if dim_airports is not None:
        out = out.join(dim_airports.select("airport_key", *airport_cols), "airport_key")
    if dim_passengers is not None:
        out = out.join(dim_passengers.select("passenger_key", *passenger_cols), "passenger_key")
    return out.withColumn("fact_rows", F.lit(1).cast("bigint"))
