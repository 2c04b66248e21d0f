"""How published on-time figures change as late flights and corrected files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import count_if, exact_pct
from tarmac.plans.deliveries import DELIVERY
from tarmac.plans.staging import staged_flights

MEASURES = ("total_flights", "on_time", "delayed")


def on_time_by_known_month(raw: DataFrame) -> DataFrame:
    """On-time figures per departure month, as known at the end of each month in which anything was loaded.

    Flights are counted once per delivery. A delivery adds its counts in the month that loads it and takes them back in
    the month that loads the file's next one, so figures are running sums over these changes. Of several
    deliveries of a file in one month only the last counts.
    """
    month = F.trunc("_loaded_at", "month")
    last = raw.agg(F.max(month)).first()[0]
    known = raw.select(month.alias("known")).distinct()
    per_file = Window.partitionBy("_source_file").orderBy("known")
    valid = (
        raw.select(*DELIVERY).distinct().groupBy("_source_file", month.alias("known")).agg(F.max("_loaded_at").alias("_loaded_at"))
        .withColumn("replaced", F.lead("known").over(per_file))
    )
    status = F.col("flight_status")
    counts = staged_flights(raw, with_lineage=True).groupBy(*DELIVERY, F.trunc("departure_date", "month").alias("departed")).agg(
        F.count(F.lit(1)).alias("total_flights"), count_if(status == "On Time").alias("on_time"), count_if(status == "Delayed").alias("delayed"))
    change = F.explode(F.array(F.struct(F.col("known").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign"))))
    changes = (
        counts.join(valid, list(DELIVERY)).select("departed", change.alias("c"), *MEASURES).filter("c.at IS NOT NULL")
        .groupBy("departed", F.col("c.at").alias("at")).agg(*[F.sum(F.col(m) * F.col("c.sign")).alias(m) for m in MEASURES])
    )
    so_far = Window.partitionBy("departed").orderBy("at")
    until = F.coalesce(F.add_months(F.lead("at").over(so_far), -1), F.lit(last).cast("date"))
    figures = (
        changes.select("departed", "at", until.alias("until"), *[F.sum(m).over(so_far).alias(m) for m in MEASURES])
        .withColumn("known", F.explode(F.expr("sequence(at, until, interval 1 month)"))).join(known, "known", "left_semi")
    )
    before = F.lag("total_flights", 1, 0).over(Window.partitionBy("departed").orderBy("known"))
    return figures.withColumn("flights_added", F.col("total_flights") - before).filter("total_flights > 0").select(
        F.date_format("known", "yyyy-MM").alias("known_month"), F.date_format("departed", "yyyy-MM").alias("departure_month"),
        *MEASURES, exact_pct("on_time", "total_flights").alias("on_time_pct"), "flights_added")
