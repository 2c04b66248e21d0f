"""Jobs over the raw flight rows: staging, marts and performance reports.

Every job takes a session and the folder holding the input tables and returns a
DataFrame. Reports are planned straight from the raw rows through
``star.weighted_fact``; jobs that must write (dimension and fact builds, mart
loads) write into a fresh warehouse below the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import exact_pct
from tarmac.plans import checked, deliveries, increments, journeys, loads, reports, restatements, settled, star
from tarmac.plans.staging import airport_records, passenger_records
from tarmac.plans.staging import staged_airports as stage_airports
from tarmac.plans.staging import staged_flights as stage_flights
from tarmac.plans.staging import staged_passengers as stage_passengers
from tarmac.schemas import AIRPORT_COLUMNS, PASSENGER_COLUMNS
from tarmac.session import fresh_folder
from tarmac.sources.tables import flight_records
from tarmac.warehouse import Warehouse, now


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_records(spark, data_dir)


def _weighted(spark: SparkSession, data_dir: str, **cols) -> DataFrame:
    raw = _raw(spark, data_dir)
    return star.weighted_fact(stage_flights(raw), stage_passengers(raw), stage_airports(raw), **cols)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse below the session's checkpoint folder, one per job run."""
    return Warehouse.create(spark, fresh_folder(spark, "warehouse"))


# ---- staging -------------------------------------------------------------------
def staged_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned passenger records of the raw rows."""
    return stage_passengers(_raw(spark, data_dir))


def staged_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned airport records of the raw rows."""
    return stage_airports(_raw(spark, data_dir))


def staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flight records with a passenger and a valid departure date, repeats kept."""
    return stage_flights(_raw(spark, data_dir))


# ---- marts ---------------------------------------------------------------------
def passenger_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passenger dimension (replacing any earlier version) and read it back."""
    wh = new_warehouse(spark)
    wh.replace(star.passenger_dimension(stage_passengers(_raw(spark, data_dir)), now()), "marts", "dim_passengers")
    return wh.read("marts", "dim_passengers")


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport dimension (replacing any earlier version) and read it back."""
    wh = new_warehouse(spark)
    wh.replace(star.airport_dimension(stage_airports(_raw(spark, data_dir))), "marts", "dim_airports")
    return wh.read("marts", "dim_airports")


def load_marts_into(spark: SparkSession, data_dir: str) -> tuple[Warehouse, loads.LoadResult]:
    """Reload the marts from the raw rows into a new warehouse; return it and the load result."""
    wh = new_warehouse(spark)
    return wh, loads.load_marts(wh, _raw(spark, data_dir))


def flight_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marts and return the fact as written."""
    wh, _ = load_marts_into(spark, data_dir)
    return wh.read("marts", "fact_flights")


def load_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three marts from the raw rows; return (table_name, rows_affected)."""
    wh, result = load_marts_into(spark, data_dir)
    return loads.mart_counts_frame(wh, result)


def incremental_mart_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring standing marts up to date, one run per month of loads; return what each run added."""
    wh = warehouse or new_warehouse(spark)
    increments.add_months(wh, _raw(spark, data_dir))
    return increments.finished_runs(wh).withColumnRenamed("run", "load_month")


def replace_reloaded_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply all deliveries to a standing flight table, a reloaded file replacing its earlier rows; return the table."""
    wh = warehouse or new_warehouse(spark)
    deliveries.apply_deliveries(wh, _raw(spark, data_dir))
    return deliveries.current_flights(wh)


def publish_checked_loads(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the marts from deliveries that pass their check, hold back the others; return the verdict on each delivery."""
    return checked.publish_good_deliveries(warehouse or new_warehouse(spark), _raw(spark, data_dir))


def single_record_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write marts with one row per passenger id, airport code and flight; return the flights with both records."""
    wh, raw, start = new_warehouse(spark), _raw(spark, data_dir), now()
    people = settled.most_frequent(passenger_records(raw), "passenger_id", PASSENGER_COLUMNS)
    places = settled.most_frequent(airport_records(raw), "airport_code", AIRPORT_COLUMNS)
    dims = [wh.write_version(star.passenger_dimension(people, start), "marts", "dim_passengers"), wh.write_version(star.airport_dimension(places), "marts", "dim_airports")]
    fact = star.flight_fact(stage_flights(raw), *[wh.read_versions([d]) for d in dims], start)
    wh.publish([*dims, wh.write_version(fact, "marts", "fact_flights")])
    view = star.fact_view(*[wh.read("marts", t) for t in ("fact_flights", "dim_airports", "dim_passengers")], AIRPORT_COLUMNS, PASSENGER_COLUMNS)
    return view.select(*PASSENGER_COLUMNS, *AIRPORT_COLUMNS, "departure_date", "pilot_name", "flight_status", "ticket_type", "passenger_status")


def on_time_report_for_month(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """The ten busiest airports of one departure month ('yyyy-MM'), from a fact stored by month."""
    wh = new_warehouse(spark)
    loads.load_marts(wh, _raw(spark, data_dir), by_month=True)
    fact = wh.read("marts", "fact_flights").filter(F.col("departure_month") == int(month.replace("-", "")))
    return reports.on_time_report(star.fact_view(fact, wh.read("marts", "dim_airports"), airport_cols=["airport_name", "country_name"]))


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw table and of the three marts the raw rows produce.

    Computed without writing: a dimension has one row per staged row, and the fact's
    row count is the sum of ``fact_rows`` at any grain.
    """
    raw = _raw(spark, data_dir)
    passengers, airports = stage_passengers(raw), stage_airports(raw)
    fact = star.weighted_fact(stage_flights(raw), passengers, airports)

    def one(name: str, df: DataFrame, measure) -> DataFrame:
        return df.agg(F.coalesce(measure, F.lit(0)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    count = F.count(F.lit(1))
    return (
        one("dim_passengers", passengers, count)
        .union(one("dim_airports", airports, count))
        .union(one("fact_flights", fact, F.sum("fact_rows")))
        .union(one("raw_flights", raw.select("_source_file"), count))
    )


# ---- reports -------------------------------------------------------------------
def on_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airports (by name and country) with on-time and delayed counts."""
    fact = _weighted(spark, data_dir, flight_cols=["flight_status"], airport_cols=["airport_name", "country_name"])
    return reports.on_time_report(fact)


def flights_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per flight status as written, so spelling variants show next to real outcomes."""
    return reports.flights_by_status(_weighted(spark, data_dir, flight_cols=["flight_status"]))


def delay_rate_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and cancellation counts and shares per destination continent."""
    fact = _weighted(spark, data_dir, flight_cols=["flight_status"], airport_cols=["continent_code"])
    return reports.delay_rate_by_continent(fact)


def monthly_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, on-time flights and the on-time share per departure month."""
    fact = _weighted(spark, data_dir, flight_cols=["departure_date", "flight_status"])
    return reports.monthly_on_time_trend(fact)


def on_time_by_ticket_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and delayed counts and the on-time share per ticket type."""
    return reports.on_time_by_ticket_type(_weighted(spark, data_dir, flight_cols=["ticket_type", "flight_status"]))


def busiest_pilots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pilots with most flights and their on-time share."""
    return reports.busiest_pilots(_weighted(spark, data_dir, flight_cols=["pilot_name", "flight_status"]))


def pilot_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pilots with at least 100 flights, ranked by on-time share (competition ranking)."""
    return reports.pilot_on_time_ranking(_weighted(spark, data_dir, flight_cols=["pilot_name", "flight_status"]))


def frequent_flyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty passenger ids with most flights, the airports they used and their date span."""
    fact = _weighted(spark, data_dir, flight_cols=["passenger_id", "arrival_airport_code", "departure_date"])
    return reports.frequent_flyers(fact.withColumnRenamed("arrival_airport_code", "airport_code"))


def country_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and distinct passengers per continent and country, with continent subtotals and a total."""
    fact = _weighted(spark, data_dir, flight_cols=["passenger_id"], airport_cols=["continent_code", "country_code"])
    return reports.country_flight_counts(fact)


def nationality_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per passenger nationality and destination continent."""
    fact = _weighted(spark, data_dir, passenger_cols=["nationality"], airport_cols=["continent_code"])
    return reports.nationality_destination_matrix(fact)


def passenger_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger dimension rows per gender and age band (one row per staged passenger row)."""
    age = F.col("age")
    band = (
        F.when(age.isNull() | (age < 0), F.lit("unknown"))
        .when(age <= 17, F.lit("0-17"))
        .when(age <= 34, F.lit("18-34"))
        .when(age <= 54, F.lit("35-54"))
        .otherwise(F.lit("55+"))
    )
    return (
        stage_passengers(_raw(spark, data_dir))
        .groupBy("gender", band.alias("age_band"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("passengers"))
    )


def passenger_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many passengers of each first-departure month fly again, per months since then."""
    month = F.trunc("departure_date", "month")
    active = staged_flights(spark, data_dir).select("passenger_id", month.alias("month")).distinct()
    first = active.groupBy("passenger_id").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("bigint").alias("months_later")
    counts = active.join(first, "passenger_id").groupBy("cohort", later).agg(F.count(F.lit(1)).cast("bigint").alias("passengers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_later", "passengers", "cohort_size",
        exact_pct("passengers", "cohort_size").alias("return_pct"),
    )


def onward_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where passengers fly next after arriving at each airport, with the mean number of days between."""
    return journeys.onward_moves(staged_flights(spark, data_dir))


def on_time_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time figures per departure month as known at the end of each month of loads."""
    return restatements.on_time_by_known_month(_raw(spark, data_dir))
