"""Loading extract files: tolerant parsing, quarantine, logging and the mart reload.

The extract lines below are made up for the test; they exercise quoting, ragged
rows, null tokens, bad ages and dates, and keys with two descriptions.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from tarmac.plans.staging import staged_airports, staged_flights, staged_passengers
from tarmac.warehouse import Warehouse

HEADER = ("row_number,passenger_id,first_name,last_name,gender,age,nationality,airport_name,airport_country_code,"
          "country_name,airport_continent,continents,departure_date,arrival_airport,pilot_name,flight_status,ticket_type")
EDGE_FILE = [
    HEADER,
    '1,P1,Aki,Sato,female,30,Japan,North Field,jp,Japan,asia,Asia,6/8/2022,NFD,Pilot A,On Time,Economy',
    '2,P1," Aki ",Sato,FEMALE,30,Japan,North Field,JP,Japan,ASIA,Asia,06/09/2022,NFD,Pilot B,Delayed,Economy',
    '3,P2,Bo,Lee,male,41.5,Canada,"Lake, West",US,United States,NAM,North America,7/1/2022,LKW,Pilot A,On Time,Business',
    '4,P3,Cy,Roy,N/A,abc,null,"Lake, West",US,United States,NAM,North America,7/2/2022,LKW,Pilot C,Cancelled',
    '5,NULL,Di,Fox,female,22,France,South Strip,FR,France,XX,Europe,7/3/2022,SST,Pilot C,On Time,Economy',
    '6,P4,Ed,Kim,male,50,Korea,North Field,JP,Japan,ASIA,Asia,07-04-2022,NFD,Pilot A,On Time,Economy',
    '7,P5,Flo,Ray,female,19,Peru,Nowhere,PE,Peru,SAM,South America,7/5/2022,,Pilot B,Delayed,Economy',
    '8,P6,Gus,Orr,male,64,Kenya,Twin One,KE,Kenya,AF,Africa,7/6/2022,TWN,Pilot B,On Time,Economy,surplus',
    '9,P7,Hal,Poe,male,33,Fiji,Twin Two,FJ,Fiji,,Oceania,7/7/2022,TWN,Pilot C,Delayed,Economy',
]


def lines_frame(spark, files: dict[str, list[str]], repeat_line: tuple[str, int] | None = None):
    rows = [(name, i + 1, text) for name, body in files.items() for i, text in enumerate(body)]
    if repeat_line:
        rows += [r for r in rows if (r[0], r[1]) == repeat_line]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture()
def warehouse(spark):
    return Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/w")


def test_align_to_schema_defaults_only_absent_columns(spark):
    from pyspark.sql import types as T

    from tarmac.warehouse import align_to_schema

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("flag", T.BooleanType()),
                           T.StructField("note", T.StringType())])
    df = spark.createDataFrame([(1, None)], "k int, note string")
    row = align_to_schema(df, schema, {"flag": F.lit(True), "note": F.lit("default")}).first()
    assert tuple(row) == (1, True, None)
