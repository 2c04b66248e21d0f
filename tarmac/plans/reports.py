"""Performance reports over fact-grain data.

Every report takes a DataFrame at (or coarser than) fact grain with a ``fact_rows``
column: ``star.weighted_fact`` over staged data, or ``star.fact_view`` over written
marts. Sums of ``fact_rows`` are fact-row counts. Status comparisons are exact on
the cleaned text, so 'on time' and 'On Time' differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import count_if, exact_pct

ON_TIME = "On Time"
DELAYED = "Delayed"
CANCELLED = "Cancelled"


def _rows() -> Column:
    return F.sum("fact_rows").cast("bigint")


def _status_rows(status: str) -> Column:
    return count_if(F.col("flight_status") == status, "fact_rows")


def on_time_report(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (airport_name, country_name) groups with on-time and delayed counts.

    Groups are by airport name and country, not by key, so two codes sharing a name
    pool together; nulls form their own group. Ties on the total break by name then
    country, ascending with nulls last. The sort and limit plan as a single
    TakeOrderedAndProject: each partition keeps its own top k.
    """
    agg = fact.groupBy("airport_name", "country_name").agg(
        _rows().alias("total_flights"),
        _status_rows(ON_TIME).alias("on_time"),
        _status_rows(DELAYED).alias("delayed"),
    )
    return (
        agg.withColumn("on_time_pct", exact_pct("on_time", "total_flights"))
        .orderBy(
            F.col("total_flights").desc(),
            F.col("airport_name").asc_nulls_last(),
            F.col("country_name").asc_nulls_last(),
        )
        .limit(k)
    )


def flights_by_status(fact: DataFrame) -> DataFrame:
    """Fact rows per flight status as written (cleaned, case kept; null is a row)."""
    return fact.groupBy("flight_status").agg(_rows().alias("flights"))


def delay_rate_by_continent(fact: DataFrame) -> DataFrame:
    """Per continent code (null its own group): flights, delayed and cancelled counts and shares."""
    agg = fact.groupBy("continent_code").agg(
        _rows().alias("flights"),
        _status_rows(DELAYED).alias("delayed"),
        _status_rows(CANCELLED).alias("cancelled"),
    )
    return agg.select(
        "continent_code", "flights", "delayed", "cancelled",
        exact_pct("delayed", "flights").alias("delayed_pct"),
        exact_pct("cancelled", "flights").alias("cancelled_pct"),
    )


def monthly_on_time_trend(fact: DataFrame) -> DataFrame:
    """Per departure month ('yyyy-MM'): flights, on-time flights and the on-time share."""
    agg = (
        fact.groupBy(F.date_format("departure_date", "yyyy-MM").alias("month"))
        .agg(_rows().alias("flights"), _status_rows(ON_TIME).alias("on_time"))
    )
    return agg.withColumn("on_time_pct", exact_pct("on_time", "flights"))


def on_time_by_ticket_type(fact: DataFrame) -> DataFrame:
    """Per ticket type: flights, on-time and delayed counts and the on-time share."""
    agg = fact.groupBy("ticket_type").agg(
        _rows().alias("flights"), _status_rows(ON_TIME).alias("on_time"), _status_rows(DELAYED).alias("delayed")
    )
    return agg.withColumn("on_time_pct", exact_pct("on_time", "flights"))


def _pilot_stats(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("pilot_name").isNotNull())
        .groupBy("pilot_name")
        .agg(_rows().alias("flights"), _status_rows(ON_TIME).alias("on_time"))
        .withColumn("on_time_pct", exact_pct("on_time", "flights"))
    )


def busiest_pilots(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k pilots with most flights, ties by name (binary order)."""
    return _pilot_stats(fact).orderBy(F.col("flights").desc(), F.col("pilot_name").asc()).limit(k)


def pilot_on_time_ranking(fact: DataFrame, min_flights: int = 100) -> DataFrame:
    """Pilots with at least ``min_flights`` flights, ranked by on-time share.

    Standard competition ranking: equal shares share a rank and the next rank skips.
    Each pilot's rank is one plus the number of pilots with a strictly higher share,
    counted from a histogram of shares rather than a single-partition window.
    """
    stats = _pilot_stats(fact).filter(F.col("flights") >= min_flights)
    # Shares have one decimal place, so the window runs over at most 1001 rows.
    shares = stats.groupBy("on_time_pct").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy(F.lit(0)).orderBy(F.col("on_time_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = shares.select("on_time_pct", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("rank"))
    return stats.join(ranks, "on_time_pct").select("pilot_name", "flights", "on_time", "on_time_pct", "rank")


def frequent_flyers(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k passenger ids with most flights, their distinct airports and date span.

    ``fact`` must carry passenger_id, airport_code and departure_date.
    """
    return (
        fact.groupBy("passenger_id")
        .agg(
            _rows().alias("flights"),
            F.countDistinct("airport_code").alias("airports"),
            F.min("departure_date").alias("first_departure"),
            F.max("departure_date").alias("last_departure"),
        )
        .orderBy(F.col("flights").desc(), F.col("passenger_id").asc())
        .limit(k)
    )


def country_flight_counts(fact: DataFrame) -> DataFrame:
    """Flights and distinct passengers per (continent, country), per continent and overall.

    A passenger's rows are sorted next to each other once. The first of each country, of each continent and of all
    carries the passenger's count at that level, so only sums are rolled up, over as many rows as there are countries.
    """
    codes = ("continent_code", "country_code")
    rows = Window.partitionBy("passenger_id").orderBy(*codes)
    before = [F.lag(F.col(c)).over(rows) for c in codes]
    first = F.row_number().over(rows) == 1
    in_continent = first | ~F.col("continent_code").eqNullSafe(before[0])
    in_country = in_continent | ~F.col("country_code").eqNullSafe(before[1])
    known = F.col("passenger_id").isNotNull()
    per_country = (
        fact.select(*codes, "fact_rows", *[(known & c).cast("int").alias(n) for n, c in (("__2", in_country), ("__1", in_continent), ("__0", first))])
        .groupBy("continent_code", "country_code")
        .agg(*[F.sum(c).alias(c) for c in ("fact_rows", "__2", "__1", "__0")])
    )
    agg = per_country.rollup("continent_code", "country_code").agg(
        _rows().alias("flights"), *[F.sum(c).alias(c) for c in ("__2", "__1", "__0")], F.grouping_id().alias("__gid"),
    )

    def by_level(country, continent, everything) -> Column:
        return F.when(F.col("__gid") == 0, country).when(F.col("__gid") == 1, continent).otherwise(everything)

    return agg.select(
        by_level(F.lit("country"), F.lit("continent"), F.lit("all")).alias("level"), "continent_code", "country_code",
        F.col("flights").cast("bigint").alias("flights"),
        by_level(F.col("__2"), F.col("__1"), F.col("__0")).cast("bigint").alias("passengers"),
    )


def nationality_destination_matrix(fact: DataFrame) -> DataFrame:
    """Fact rows per (passenger nationality, airport continent code)."""
    return fact.groupBy("nationality", "continent_code").agg(_rows().alias("flights"))
