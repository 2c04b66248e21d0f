"""Jobs that learn from the warehouse: delay risk per flight and unusual access per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs.security import WAREHOUSE_DATABASE
from tarmac.plans import models
from tarmac.plans.staging import staged_flights
from tarmac.session import checkpoint_root
from tarmac.sources.tables import flight_records, policy_bindings, query_history, row_policies


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged flight with an airport by a delay model that hasn't seen it.

    Passengers are dealt into two halves; each half's flights are scored by the model
    of the other. The frame is checkpointed, since fitting reads it once per iteration.
    """
    checkpoint_root(spark)
    half = F.pmod(F.xxhash64("passenger_id"), F.lit(2))
    frame = models.delay_frame(staged_flights(flight_records(spark, data_dir))).withColumn("half", half).checkpoint(eager=True)
    learnable = frame.filter("label IS NOT NULL")
    scored = [models.score_delays(models.fit_delay_model(learnable.filter(F.col("half") != h)), frame.filter(F.col("half") == h)) for h in (0, 1)]
    return scored[0].union(scored[1]).select(
        "passenger_id", "departure_date", "arrival_airport_code", "month", "ticket_type", "pilot_name",
        "flight_status", (F.col("label") == 1.0).alias("delayed"), "delay_probability",
    )


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: activity on tables bound to a row policy, robust z-scores and the overall score."""
    live = row_policies(spark, data_dir).filter(F.col("policy_database") == WAREHOUSE_DATABASE)
    secured = policy_bindings(spark, data_dir).join(live, "policy_name", "left_semi")
    # a table of the same name in another database isn't secured
    own = F.when(F.col("database_name") == WAREHOUSE_DATABASE, F.col("table_name"))
    features = models.access_features(query_history(spark, data_dir).withColumn("table_name", own), secured)
    return models.robust_scores(features).orderBy(F.col("score").desc(), F.col("user_name").asc())
