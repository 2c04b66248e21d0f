"""Column layouts of the warehouse tables and of the landed extract files."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a comma extract file, in file order (the header line names them).
COMMA_FIELDS = (
    "row_number", "passenger_id", "first_name", "last_name", "gender", "age", "nationality",
    "airport_name", "airport_country_code", "country_name", "airport_continent", "continents",
    "departure_date", "arrival_airport", "pilot_name", "flight_status", "ticket_type",
)

# Fields of a tab extract file: no row_number, passenger_status last.
TAB_FIELDS = COMMA_FIELDS[1:] + ("passenger_status",)

# The raw flight table: every field of either layout, then the two lineage columns.
RAW_TEXT_COLUMNS = COMMA_FIELDS + ("passenger_status",)
RAW_COLUMNS = RAW_TEXT_COLUMNS + ("_loaded_at", "_source_file")

# Raw columns compared when two loads of one file are diffed (lineage left out).
RAW_CONTENT_COLUMNS = RAW_TEXT_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "age" else T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("_loaded_at", T.TimestampNTZType()), T.StructField("_source_file", T.StringType())]
)

# Staged relations.
PASSENGER_COLUMNS = ("passenger_id", "first_name", "last_name", "gender", "age", "nationality")
PASSENGER_TRACKED = PASSENGER_COLUMNS[1:]
AIRPORT_COLUMNS = (
    "airport_code", "airport_name", "country_code", "country_name", "continent_code", "continent_name",
)
FLIGHT_COLUMNS = (
    "passenger_id", "arrival_airport_code", "departure_date", "pilot_name", "flight_status",
    "ticket_type", "passenger_status",
)

# Mart tables.
DIM_PASSENGERS = ("passenger_key",) + PASSENGER_COLUMNS + ("_valid_from", "_valid_to", "_is_current")
DIM_AIRPORTS = ("airport_key",) + AIRPORT_COLUMNS
FACT_FLIGHTS = (
    "flight_key", "passenger_key", "airport_key", "departure_date", "pilot_name", "flight_status",
    "ticket_type", "passenger_status", "_loaded_at",
)

ETL_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("rows_affected", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("finished_at", T.TimestampNTZType(), False),
    T.StructField("execution_time_sec", T.LongType(), True),
])

QUERY_HISTORY_COLUMNS = (
    "query_id", "user_name", "role_name", "database_name", "schema_name", "table_name", "query_text",
    "start_time", "end_time", "total_elapsed_time", "rows_produced", "bytes_scanned",
)
