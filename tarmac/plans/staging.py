"""Staging: clean raw flight rows into passenger, airport and flight records.

The three staged relations are lazy DataFrames over the raw table, like views:
they are recomputed from the current raw data whenever a plan reads them, and
Spark prunes the raw scan to the columns each one needs.

Cleaning rule for every text value: trim surrounding spaces, then treat
'', 'NULL', 'null' and 'N/A' as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import clean_text, parse_mdy_date, to_whole_number


def _age(raw: DataFrame) -> F.Column:
    dtype = dict(raw.dtypes)["age"]
    return to_whole_number(clean_text("age") if dtype == "string" else F.col("age"), dtype)


def passenger_records(raw: DataFrame, *kept: str) -> DataFrame:
    """The cleaned passenger record of each row that carries a passenger id; gender is upper-cased, age parsed leniently.

    Columns named in ``kept`` stay beside it.
    """
    return raw.select(
        clean_text("passenger_id").alias("passenger_id"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        F.upper(clean_text("gender")).alias("gender"),
        _age(raw).alias("age"),
        clean_text("nationality").alias("nationality"), *kept,
    ).filter(F.col("passenger_id").isNotNull())


def staged_passengers(raw: DataFrame) -> DataFrame:
    """Distinct cleaned passenger records.

    The id can repeat when other attributes differ (a name in another case); such rows all stay.
    """
    return passenger_records(raw).distinct()


def airport_records(raw: DataFrame, *kept: str) -> DataFrame:
    """The cleaned airport record of each row that carries an arrival code, whatever its passenger and date are.

    Columns named in ``kept`` stay beside it.
    """
    return raw.select(
        clean_text("arrival_airport").alias("airport_code"),
        clean_text("airport_name").alias("airport_name"),
        F.upper(clean_text("airport_country_code")).alias("country_code"),
        clean_text("country_name").alias("country_name"),
        F.upper(clean_text("airport_continent")).alias("continent_code"),
        clean_text("continents").alias("continent_name"), *kept,
    ).filter(F.col("airport_code").isNotNull())


def staged_airports(raw: DataFrame) -> DataFrame:
    """Distinct cleaned airport records.

    A code can repeat when its description differs; all such rows stay.
    """
    return airport_records(raw).distinct()


def staged_flights(raw: DataFrame, with_lineage: bool = False, kept: Sequence[str] = ()) -> DataFrame:
    """Flight records with a passenger and a valid month/day/year departure date.

    Repeats are kept, and so are rows without an arrival code. A raw table in the
    comma layout has no passenger_status column; it is then null. Columns named in ``kept`` stay beside the record.
    """
    status = clean_text("passenger_status") if "passenger_status" in raw.columns else F.lit(None).cast("string")
    cols = [
        clean_text("passenger_id").alias("passenger_id"),
        clean_text("arrival_airport").alias("arrival_airport_code"),
        parse_mdy_date(clean_text("departure_date")).alias("departure_date"),
        clean_text("pilot_name").alias("pilot_name"),
        clean_text("flight_status").alias("flight_status"),
        clean_text("ticket_type").alias("ticket_type"),
        status.alias("passenger_status"),
    ]
    if with_lineage:
        cols += [F.col("_loaded_at"), F.col("_source_file")]
    return raw.select(*cols, *kept).filter(F.col("passenger_id").isNotNull() & F.col("departure_date").isNotNull())
