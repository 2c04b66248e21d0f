"""A standing flight table in which a file's newest delivery replaces its earlier ones.

A delivery is the rows of one source file and one load time. Applying deliveries appends their staged flights and, to a
small second table, which deliveries they were; both are published together. Readers take each file's newest delivery.
So a reloaded file costs its own rows only, a delivery without usable rows still empties its file, and
what is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.staging import staged_flights
from tarmac.schemas import FLIGHT_COLUMNS
from tarmac.warehouse import Warehouse

TABLE, APPLIED = "flight_deliveries", "applied_deliveries"
DELIVERY = ("_source_file", "_loaded_at")


def apply_deliveries(wh: Warehouse, raw: DataFrame) -> None:
    """Apply the deliveries in ``raw`` that the table doesn't know yet, in load order; a delivery comes whole."""
    rows, brought = raw, raw.select(*DELIVERY).distinct()
    if wh.parts("raw", APPLIED):
        known = wh.read("raw", APPLIED)
        rows, brought = (x.join(known, list(DELIVERY), "left_anti") for x in (rows, brought))
    # of several deliveries of a file that come together, only the newest can count
    newest = brought.groupBy("_source_file").agg(F.max("_loaded_at").alias("_loaded_at"))
    flights = staged_flights(rows.join(newest, list(DELIVERY), "left_semi"), with_lineage=True)
    wh.publish([wh.write_addition(flights, "raw", TABLE), wh.write_addition(brought, "raw", APPLIED)])


def current_flights(wh: Warehouse) -> DataFrame:
    """Each file's staged flights as last delivered."""
    newest = wh.read("raw", APPLIED).groupBy("_source_file").agg(F.max("_loaded_at").alias("_loaded_at"))
    return wh.read("raw", TABLE).join(newest, list(DELIVERY), "left_semi").select(*FLIGHT_COLUMNS, *DELIVERY)
