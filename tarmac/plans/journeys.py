"""Where passengers fly next after arriving at an airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def onward_moves(staged_flights: DataFrame) -> DataFrame:
    """Moves from each airport of a passenger's travel day to each airport of the next travel day, per airport pair.

    The order of flights within a day is unknown, so a day is the set of its airports. A passenger brings one row
    per travel day to the window, however many flights there were.
    """
    days = (
        staged_flights.filter(F.col("arrival_airport_code").isNotNull())
        .groupBy("passenger_id", "departure_date").agg(F.collect_set("arrival_airport_code").alias("here"))
    )
    order = Window.partitionBy("passenger_id").orderBy("departure_date")
    following = days.select(
        "passenger_id", "here", F.lead("here").over(order).alias("there"),
        F.date_diff(F.lead("departure_date").over(order), "departure_date").alias("days"),
    ).filter(F.col("there").isNotNull())
    moves = following.withColumn("from_airport", F.explode("here")).withColumn("to_airport", F.explode("there"))
    per_passenger = moves.groupBy("from_airport", "to_airport", "passenger_id").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"))
    return per_passenger.groupBy("from_airport", "to_airport").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("passengers"), (F.sum("days") / F.sum("n")).alias("avg_days"))
