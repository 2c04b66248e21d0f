"""Learned scores: planted signals are found, and held-out loss is no worse than a constant rate.

The flights and query-history rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tarmac.plans import models
from tarmac.plans.staging import staged_flights
from tarmac.sources.tables import flight_records
from tests.conftest import data_dir


def _flights(spark, n=4000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        code = rng.choice(["AAA", "BBB", "CCC", "LAT"])
        late = rng.random() < (0.9 if code == "LAT" else 0.1)
        rows.append((f"P{i % 300}", dt.date(2024, 1 + i % 6, 1 + i % 28), code, f"Pilot {i % 7}",
                     "Delayed" if late else "On Time", rng.choice(["Economy", "First"]), None))
    return spark.createDataFrame(rows, "passenger_id string, departure_date date, arrival_airport_code string, "
                                       "pilot_name string, flight_status string, ticket_type string, passenger_status string")


def test_model_learns_a_planted_delay_pattern(spark):
    frame = models.delay_training_frame(_flights(spark))
    scored = models.score_delays(models.fit_delay_model(frame), frame)
    by_code = {r[0]: r[1] for r in scored.groupBy("arrival_airport_code").agg(F.avg("delay_probability")).collect()}
    assert by_code["LAT"] > 0.7 and max(by_code[c] for c in ("AAA", "BBB", "CCC")) < 0.3


def _log_loss(rows):
    eps = 1e-12
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in rows) / len(rows)


def test_held_out_loss_not_worse_than_constant_rate(spark):
    frame = models.delay_training_frame(staged_flights(flight_records(spark, data_dir("sf0.01"))))
    train, test = frame.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_delay_model(train)
    rate = train.agg(F.avg("label")).collect()[0][0]
    held = models.score_delays(model, test).select("label", "delay_probability").collect()
    model_loss = _log_loss([(r[0], r[1]) for r in held])
    base_loss = _log_loss([(r[0], rate) for r in held])
    assert model_loss <= base_loss * 1.02


def test_planted_access_anomaly_scores_highest(spark):
    rng = random.Random(3)
    rows = []
    for u in range(30):
        for i in range(50):
            table = rng.choice(["DIM_AIRPORTS", "ORDERS", "OTHER"])
            rows.append((f"q{u}-{i}", f"USER_{u:02d}", table, dt.datetime(2024, 6, 1, 9 + i % 8), "SUCCESS", 1000))
    for i in range(50):  # one user reads secured tables at night and keeps failing
        rows.append((f"x-{i}", "INTRUDER", "fact_flights ", dt.datetime(2024, 6, 1, 2), "FAIL", 5000))
    history = spark.createDataFrame(rows, "query_id string, user_name string, table_name string, "
                                          "start_time timestamp_ntz, execution_status string, bytes_scanned long")
    secured = spark.createDataFrame([("DIM_AIRPORTS",), ("FACT_FLIGHTS",)], "table_name string")
    scored = models.robust_scores(models.access_features(history, secured))
    top = scored.orderBy(F.col("score").desc()).first()
    assert top["user_name"] == "INTRUDER"
    intruder = scored.filter("user_name = 'INTRUDER'").first()
    assert intruder["secured_queries"] == 50 and intruder["failed_secured"] == 50 and intruder["night_share"] == 1.0


def test_a_quiet_user_is_no_anomaly(spark):
    features = spark.createDataFrame([(f"USER_{i}", 50 + i, 5) for i in range(20)] + [("QUIET", 0, 5)], "user_name string, secured_queries long, queries long")
    scored = models.robust_scores(features, ["secured_queries", "queries"])
    assert scored.filter("user_name = 'QUIET'").first()["score"] == 0
