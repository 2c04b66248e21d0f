"""Jobs on airports: incrementally keyed airport rows and daily traffic per airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.jobs.flights import new_warehouse
from tarmac.operators.keys import append_new_keys
from tarmac.plans.staging import staged_flights
from tarmac.schemas import AIRPORT_COLUMNS
from tarmac.functions.text import clean_text
from tarmac.sources.tables import flight_records
from tarmac.warehouse import Warehouse

KEYED_AIRPORTS = ("airport_key", *AIRPORT_COLUMNS, "first_load")


def staged_airports_by_load(raw: DataFrame) -> DataFrame:
    """Distinct staged airport rows with the earliest load (``_loaded_at``) that carried each."""
    return (
        raw.select(
            clean_text("arrival_airport").alias("airport_code"),
            clean_text("airport_name").alias("airport_name"),
            F.upper(clean_text("airport_country_code")).alias("country_code"),
            clean_text("country_name").alias("country_name"),
            F.upper(clean_text("airport_continent")).alias("continent_code"),
            clean_text("continents").alias("continent_name"),
            "_loaded_at",
        )
        .filter(F.col("airport_code").isNotNull())
        .groupBy(*AIRPORT_COLUMNS)
        .agg(F.min("_loaded_at").alias("first_load"))
    )


def append_airports(wh: Warehouse, raw: DataFrame) -> None:
    """Append the airport rows of ``raw`` that the warehouse doesn't know yet, with the next keys.

    Any number of loads may come at once: each new row's key follows its first load, then
    its columns, exactly as applying the loads one after another would number them.
    Known rows are never rewritten or renumbered, and a load applied again adds none.
    """
    batch = staged_airports_by_load(raw)
    if not wh.parts("marts", "dim_airports_keyed"):
        empty = batch.limit(0).withColumn("airport_key", F.lit(0).cast("bigint")).select(*KEYED_AIRPORTS)
        wh.replace(empty, "marts", "dim_airports_keyed")
    fresh = append_new_keys(wh.read("marts", "dim_airports_keyed"), batch, "airport_key", AIRPORT_COLUMNS, order_first=["first_load"])
    wh.append(fresh.select(*KEYED_AIRPORTS), "marts", "dim_airports_keyed")


def incremental_airport_keys(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Airport rows keyed across successive loads, in a standing warehouse if one is given."""
    wh = warehouse or new_warehouse(spark)
    append_airports(wh, flight_records(spark, data_dir))
    return wh.read("marts", "dim_airports_keyed")


def airport_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flights per arrival airport with the trailing seven-day mean (missing days count 0).

    Flights are counted per (airport, day) first; the window then runs over at most one
    row per airport and day, so a hub airport's window is as small as any other's.
    """
    flights = staged_flights(flight_records(spark, data_dir)).filter(F.col("arrival_airport_code").isNotNull())
    daily = flights.groupBy(F.col("arrival_airport_code").alias("airport_code"), "departure_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights")
    )
    day_no = F.datediff("departure_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("airport_code").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("airport_code", "departure_date", "flights", (F.sum("flights").over(w) / F.lit(7.0)).alias("avg_7d"))
