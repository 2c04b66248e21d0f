"""Jobs over the passenger change records: versioned history, point-in-time views, replay."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import clean_text
from tarmac.jobs.flights import new_warehouse
from tarmac.operators import history as hist
from tarmac.operators.changes import keyed_diff
from tarmac.plans.settled import most_frequent
from tarmac.plans.staging import passenger_records, staged_flights
from tarmac.schemas import DIM_PASSENGERS, PASSENGER_COLUMNS, PASSENGER_TRACKED
from tarmac.session import fresh_folder
from tarmac.sources.tables import flight_records, passenger_changes
from tarmac.warehouse import Warehouse

SPEC = hist.HistorySpec(key="passenger_id", tracked=PASSENGER_TRACKED)
CHANGE_COLUMNS = ("change_id", "passenger_id", *PASSENGER_TRACKED, "changed_at", "received_at")
REPLAYED = "dim_passengers_replayed"
AS_OF = dt.datetime(2024, 4, 1)
RETENTION_NOW = dt.datetime(2024, 7, 1)
RETENTION_DAYS = 30
CHANGES_FROM = dt.datetime(2024, 3, 1)
CHANGES_TO = dt.datetime(2024, 6, 1)


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = hist.split_conflicts(passenger_changes(spark, data_dir), SPEC)
    return hist.versions_from_records(clean, SPEC)


def _written_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions, written once for lookups that read them more than once."""
    path = fresh_folder(spark, "passenger-versions")
    _versions(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def passenger_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the versioned passenger dimension; set conflicts aside; return the history."""
    wh = new_warehouse(spark)
    versions, conflicts = hist.build_history(passenger_changes(spark, data_dir), SPEC)
    hv = wh.write_version(versions.select(*DIM_PASSENGERS), "marts", "dim_passengers_history")
    qv = wh.write_version(conflicts, "marts", "dim_passengers_conflicts")
    wh.publish([hv, qv])
    return wh.read("marts", "dim_passengers_history")


def passengers_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """Each passenger's attributes as they were at ``at``."""
    return hist.as_of(_versions(spark, data_dir), at).select("passenger_id", *PASSENGER_TRACKED, "_valid_from")


def expire_passenger_history(
    spark: SparkSession, data_dir: str, now: dt.datetime = RETENTION_NOW, days: int = RETENTION_DAYS
) -> DataFrame:
    """Rewrite the history without versions closed more than ``days`` before ``now``."""
    wh = new_warehouse(spark)
    versions, _ = hist.build_history(passenger_changes(spark, data_dir), SPEC)
    wh.replace(versions.select(*DIM_PASSENGERS), "marts", "dim_passengers_history")
    kept = hist.expire(wh.read("marts", "dim_passengers_history"), now, days)
    wh.replace(kept, "marts", "dim_passengers_history")
    return wh.read("marts", "dim_passengers_history")


def flights_with_passenger_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights with the passenger attributes valid at departure (point in time)."""
    flights = staged_flights(flight_records(spark, data_dir)).select(
        "passenger_id", "departure_date", "arrival_airport_code", "flight_status"
    )
    at = F.col("departure_date").cast("timestamp_ntz")
    return hist.as_of_join(
        flights, at, _written_versions(spark, data_dir), "passenger_id",
        ["first_name", "last_name", "nationality", "_valid_from"],
    )


def passenger_changes_between(
    spark: SparkSession, data_dir: str, t1: dt.datetime = CHANGES_FROM, t2: dt.datetime = CHANGES_TO
) -> DataFrame:
    """Passengers inserted, deleted or updated between the snapshots at ``t1`` and ``t2``."""
    versions = _written_versions(spark, data_dir)
    return keyed_diff(hist.as_of(versions, t1), hist.as_of(versions, t2), ["passenger_id"], list(PASSENGER_TRACKED))


def _rebuilt(wh: Warehouse) -> DataFrame:
    """Each passenger's rows from the latest batch that rebuilt it."""
    rows = wh.read("marts", REPLAYED)
    latest = rows.groupBy(SPEC.key).agg(F.max("_batch").alias("_batch"))
    return rows.join(latest, [SPEC.key, "_batch"], "left_semi")


def _received_by_batch(changes: DataFrame, batch_col: str, batches: Sequence) -> DataFrame:
    """For each of ``batches``, numbered from 1 in ``_place``, all records received by then of the passengers that it names.

    A record is sent to its passenger once and repeated there for the batches that need it.
    """
    place = F.array_position(F.array(*map(F.lit, batches)), F.col(batch_col)).cast("int")
    named = (changes.filter(F.col(batch_col).isin(list(batches))).groupBy(SPEC.key)
             .agg(F.collect_set(F.struct(F.col(batch_col).alias("batch"), place.alias("place"))).alias("_named")))
    received = changes.filter(F.col(batch_col) <= F.lit(batches[-1])).join(named, SPEC.key)
    needed = F.filter("_named", lambda n: n["batch"] >= F.col(batch_col))
    return received.select(*CHANGE_COLUMNS, F.explode(needed["place"]).alias("_place"))


def replay_passenger_history(wh: Warehouse, changes: DataFrame, batch_col: str, batches: Sequence, at_once: int = 100) -> None:
    """Merge ``changes`` batch by batch (rows with ``batch_col`` equal to each value, in order) into the stored history.

    A batch rebuilds the passengers that it names, from all their records received by then, so a late record splits or
    closes versions as needed. Only their rows are written, as an addition to the table; readers take each passenger's
    latest batch. The batch is published under its own name: a stopped replay goes on after the last published batch,
    and asking for a finished one changes nothing.

    A batch needs the records before it, not what earlier batches wrote, so ``at_once`` of them are
    rebuilt in one job, which deals out the records once for all of them. They are published in order.
    """
    done = wh.current("marts", REPLAYED)
    left = [b for b in batches if b is not None and (done is None or str(b) > done.note)]
    for group in (left[i:i + at_once] for i in range(0, len(left), at_once)):
        names = [str(b) for b in group]
        rows = hist.rebuild(_received_by_batch(changes, batch_col, group), SPEC, each="_place")
        rows = rows.withColumn("_batch", F.element_at(F.array(*map(F.lit, names)), F.col("_place")))
        wh.publish(wh.write_additions(rows, "marts", REPLAYED, "_place", names))


def stored_history(wh: Warehouse) -> DataFrame:
    """The versions of the replayed history."""
    return _rebuilt(wh).filter(F.col("_valid_from").isNotNull()).select(*DIM_PASSENGERS)


def stored_conflicts(wh: Warehouse) -> DataFrame:
    """The conflicting change records that the replayed history set aside."""
    return _rebuilt(wh).filter(F.col("_valid_from").isNull()).select(*CHANGE_COLUMNS)


def passenger_history_replay(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the change records into the stored history by the calendar day they arrived; return the history.

    The records are first stored by day, so that a batch reads only what had arrived by then.
    """
    wh = warehouse or new_warehouse(spark)
    records = passenger_changes(spark, data_dir).withColumn("received_day", F.to_date("received_at"))
    landed = wh.write_version(records.repartition("received_day"), "staging", "passenger_changes", ["received_day"])
    changes = wh.read_versions([landed])
    days = [r[0] for r in changes.select("received_day").distinct().orderBy("received_day").collect()]
    replay_passenger_history(wh, changes, "received_day", days)
    return stored_history(wh)


def passenger_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers' details that differ between the flight extracts and the booking system, one row per detail.

    The extracts' side is the record that occurs most often, the booking side the current version, cleaned alike. An id that
    only one side knows gives one row for ``passenger_id``.
    """
    extracts = most_frequent(passenger_records(flight_records(spark, data_dir)), "passenger_id", PASSENGER_COLUMNS)
    current = _versions(spark, data_dir).filter("_is_current")
    cleaned = {c: F.col(c) if c == "age" else clean_text(c) for c in PASSENGER_TRACKED} | {"gender": F.upper(clean_text("gender"))}
    booking = current.select("passenger_id", *[x.alias(c) for c, x in cleaned.items()])

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("passenger_id", F.struct("passenger_id", *[F.col(c).cast("string").alias(c) for c in PASSENGER_TRACKED]).alias(name))

    both = side(extracts, "extract").join(side(booking, "booking"), "passenger_id", "full")
    known_twice = F.col("extract").isNotNull() & F.col("booking").isNotNull()
    details = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"extract.{c}").alias("extract_value"), F.col(f"booking.{c}").alias("booking_value"))
        for c in ("passenger_id", *PASSENGER_TRACKED)
    ])
    rows = both.select("passenger_id", known_twice.alias("known_twice"), F.explode(details).alias("d")).select("passenger_id", "known_twice", "d.*")
    differs = ~F.col("extract_value").eqNullSafe(F.col("booking_value"))
    return rows.filter(differs & (F.col("known_twice") | (F.col("column_name") == "passenger_id"))).drop("known_twice")
