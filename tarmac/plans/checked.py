"""Marts built only from deliveries that pass a check, so that readers never see a broken load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans import star
from tarmac.plans.deliveries import DELIVERY
from tarmac.plans.loads import load_marts
from tarmac.plans.staging import staged_airports, staged_flights, staged_passengers
from tarmac.warehouse import Warehouse

VERDICTS, HELD_BACK = "delivery_verdicts", "held_back_flights"
#: A delivery passes while at most one in this many of its rows can't be staged.
ONE_IN = 10


def publish_good_deliveries(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Judge each delivery by itself, set bad ones aside with all their rows, and reload the marts from the good ones.

    The three marts are published together after all checks. Returns one row per delivery with the fact rows it gave.
    """
    key = list(DELIVERY)
    staged = staged_flights(raw, with_lineage=True).groupBy(*key).agg(F.count(F.lit(1)).alias("staged_rows"))
    judged = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("raw_rows")).join(staged, key, "left").fillna(0, ["staged_rows"])
    wh.replace(judged.withColumn("published", (F.col("raw_rows") - F.col("staged_rows")) * ONE_IN <= F.col("raw_rows")), "raw", VERDICTS)
    verdicts = wh.read("raw", VERDICTS)
    wh.replace(raw.join(verdicts.filter("NOT published"), key, "left_semi"), "raw", HELD_BACK)
    good = raw.join(verdicts.filter("published"), key, "left_semi")
    load_marts(wh, good)
    fact = star.weighted_fact(staged_flights(good, with_lineage=True), staged_passengers(good), staged_airports(good), flight_cols=key)
    return verdicts.join(fact, key, "left").fillna(0, ["fact_rows"]).select(*key, "raw_rows", "staged_rows", "published", "fact_rows")
