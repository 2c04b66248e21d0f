"""Learned scores: the chance a flight is delayed, and unusual access to secured tables.

Both run entirely in Spark. The delay model is an MLlib pipeline (hashed
categories, logistic regression trained by distributed L-BFGS).
The access score compares each user's activity with robust population statistics
(median and median absolute deviation from ``percentile_approx``), so one heavy
user cannot hide by inflating the mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import count_if
from tarmac.plans.reports import DELAYED

DELAY_FEATURES = ("arrival_airport_code", "month", "ticket_type", "pilot_name")


def delay_frame(flights: DataFrame) -> DataFrame:
    """Staged flights with an airport, their categorical features and the delayed label (null without a status)."""
    return flights.filter(F.col("arrival_airport_code").isNotNull()).select(
        "passenger_id", "departure_date", "arrival_airport_code", "flight_status",
        F.date_format("departure_date", "MM").alias("month"),
        F.coalesce("ticket_type", F.lit("(none)")).alias("ticket_type"),
        F.coalesce("pilot_name", F.lit("(none)")).alias("pilot_name"),
        (F.lower("flight_status") == DELAYED.lower()).cast("double").alias("label"),
    )


def delay_training_frame(flights: DataFrame) -> DataFrame:
    """The flights that a delay model can learn from: those with a status."""
    return delay_frame(flights).filter(F.col("label").isNotNull())


def delay_pipeline(features: Sequence[str] = DELAY_FEATURES, reg: float = 0.01, max_iter: int = 50, width: int = 1 << 14) -> Pipeline:
    """Hash each category into one of ``width`` slots, so that the model's size doesn't grow with the data; logistic regression."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=width),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                           elasticNetParam=0.0, standardization=False),
    ])


def fit_delay_model(training: DataFrame, **params) -> PipelineModel:
    """Fit the delay pipeline on a training frame from ``delay_training_frame``."""
    return delay_pipeline(**params).fit(training)


def score_delays(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """``frame`` with ``delay_probability``, the model's chance that the flight is delayed."""
    scored = model.transform(frame)
    return scored.select(
        *frame.columns, vector_to_array("probability")[1].alias("delay_probability")
    )


# ---- access anomalies ----------------------------------------------------------------------
ACCESS_FEATURES = ("secured_queries", "failed_secured", "secured_tables", "night_share", "bytes_per_query")


def access_features(history: DataFrame, secured_tables: DataFrame) -> DataFrame:
    """Per user: activity on secured tables (names compared upper-cased and trimmed)."""
    secured = secured_tables.select(F.upper(F.trim("table_name")).alias("__t")).distinct()
    q = history.withColumn("__t", F.upper(F.trim("table_name")))
    flagged = q.join(secured.withColumn("__secured", F.lit(True)), "__t", "left")
    is_secured = F.coalesce(F.col("__secured"), F.lit(False))
    hour = F.hour("start_time")
    return flagged.groupBy("user_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        count_if(is_secured).alias("secured_queries"),
        count_if(is_secured & F.col("execution_status").isin("FAIL", "INCIDENT")).alias("failed_secured"),
        F.countDistinct(F.when(is_secured, F.col("__t"))).cast("bigint").alias("secured_tables"),
        F.coalesce(count_if(is_secured & ((hour < 6) | (hour >= 22))) / F.nullif(count_if(is_secured), F.lit(0)), F.lit(0.0)).alias("night_share"),
        F.coalesce(F.sum(F.when(is_secured, F.col("bytes_scanned"))) / F.nullif(count_if(is_secured), F.lit(0)), F.lit(0.0)).cast("double").alias("bytes_per_query"),
    )


def robust_scores(features: DataFrame, columns: Sequence[str] = ACCESS_FEATURES) -> DataFrame:
    """Add one robust z-score per column and ``score``, the largest of them.

    A z-score is how far a value lies above the population median (0 below it), in units of the median
    absolute deviation (scaled to a standard deviation; the mean absolute deviation
    stands in when more than half the users share one value). Medians and deviations
    are a handful of numbers, computed by two aggregations with ``percentile_approx``
    and read back as literals.
    """
    med_row = features.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, 10_000).alias(c) for c in columns]
    ).collect()[0]
    med = {c: float(med_row[c] or 0.0) for c in columns}
    dev = {c: F.abs(F.col(c).cast("double") - F.lit(med[c])) for c in columns}
    spread_row = features.agg(
        *[F.percentile_approx(dev[c], 0.5, 10_000).alias(f"mad_{c}") for c in columns],
        *[F.avg(dev[c]).alias(f"mean_{c}") for c in columns],
    ).collect()[0]
    scale = {}
    for c in columns:
        mad, mean_dev = float(spread_row[f"mad_{c}"] or 0.0), float(spread_row[f"mean_{c}"] or 0.0)
        scale[c] = mad * 1.4826 if mad > 0 else (mean_dev * 1.2533 if mean_dev > 0 else 1.0)
    above = {c: F.greatest(F.col(c).cast("double") - F.lit(med[c]), F.lit(0.0)) for c in columns}
    zs = [(above[c] / F.lit(scale[c])).alias(f"z_{c}") for c in columns]
    scored = features.select(*features.columns, *zs)
    return scored.withColumn("score", F.greatest(*[F.col(f"z_{c}") for c in columns]))
