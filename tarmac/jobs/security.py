"""Jobs that apply, review and verify the continent row policy and audit policy bindings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs.flights import load_marts_into, new_warehouse
from tarmac.operators.quality import row_count_report
from tarmac.operators.security import copies_by_role, secure_marts, visible_counts, visible_rows
from tarmac.plans import loads, reports, star
from tarmac.plans.staging import staged_airports, staged_flights, staged_passengers
from tarmac.schemas import DIM_AIRPORTS
from tarmac.sources.tables import flight_records, policy_bindings, role_scopes, row_policies
from tarmac.warehouse import Warehouse, open_folders

WAREHOUSE_DATABASE = "FLIGHTS_DW"
MART_TABLES = ("DIM_AIRPORTS", "DIM_PASSENGERS", "FACT_FLIGHTS")
REGIONAL_CHECKS = (("ROLE_JAPAN", "ASIA"), ("ROLE_USA", "NAM"))
ADMIN_ROLE = "ACCOUNTADMIN"
ROLES_AT_ONCE = 32  # a task whose rows go to more roles sorts the rest of its rows


def visible_airports_for_role(spark: SparkSession, data_dir: str, role: str | None = "ROLE_USA") -> DataFrame:
    """Rows of the written airport dimension that ``role`` may see."""
    wh = new_warehouse(spark)
    wh.replace(star.airport_dimension(staged_airports(flight_records(spark, data_dir))), "marts", "dim_airports")
    return visible_rows(wh.read("marts", "dim_airports"), role_scopes(spark, data_dir), role).select(*DIM_AIRPORTS)


def publish_role_marts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write each role a folder with its own copy of every mart; return the copies' row counts.

    A copy of table T for role R is ``<warehouse>/shared/T/<version>/role_name=R``. Each mart is written in one job, in
    which every task writes its rows straight to the roles' folders: they are neither shuffled nor sorted by role.
    """
    wh = warehouse or new_warehouse(spark)
    loads.load_marts(wh, flight_records(spark, data_dir))
    scopes = role_scopes(spark, data_dir)
    copies = copies_by_role({t: wh.read("marts", t) for t in loads.MART_TABLES}, scopes)
    with open_folders(spark, ROLES_AT_ONCE):
        versions = [wh.write_version(df, "shared", t, ["role_name"]) for t, df in copies.items()]
    wh.publish(versions)
    found = reduce(DataFrame.unionByName, [wh.read("shared", v.table).groupBy(F.col("role_name").cast("string")).agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(v.table)) for v in versions if v.rows] or
                   [spark.createDataFrame([], "role_name string, row_count bigint, table_name string")])
    expected = scopes.select("role_name").distinct().withColumn("table_name", F.explode(F.array(*map(F.lit, loads.MART_TABLES))))
    return expected.join(found, ["role_name", "table_name"], "left").select("role_name", "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def visible_flights_for_role(spark: SparkSession, data_dir: str, role: str | None = "ROLE_JAPAN") -> DataFrame:
    """Fact rows whose airport row ``role`` may see, with the airport's code and continent.

    The policy filters the (small) airport dimension; the fact keeps only rows whose
    key is among the visible airports.
    """
    wh, _ = load_marts_into(spark, data_dir)
    airports = visible_rows(wh.read("marts", "dim_airports"), role_scopes(spark, data_dir), role)
    fact = wh.read("marts", "fact_flights")
    return fact.join(airports.select("airport_key", "airport_code", "continent_code"), "airport_key").select(
        "flight_key", "passenger_key", "airport_key", "airport_code", "continent_code", "departure_date",
        "pilot_name", "flight_status", "ticket_type", "passenger_status",
    )


def on_time_report_for_role(spark: SparkSession, data_dir: str, role: str | None = "ROLE_JAPAN") -> DataFrame:
    """The ten-busiest-airports report over the flights ``role`` may see."""
    raw = flight_records(spark, data_dir)
    airports = visible_rows(staged_airports(raw), role_scopes(spark, data_dir), role)
    fact = star.weighted_fact(
        staged_flights(raw), staged_passengers(raw), airports,
        flight_cols=["flight_status"], airport_cols=["airport_name", "country_name"],
    )
    return reports.on_time_report(fact)


def _airports_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_airports(flight_records(spark, data_dir)).groupBy("continent_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("visible_airports")
    )


def visibility_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport rows each role (and PUBLIC) can see, per continent code.

    Airports are counted per continent first; the counts then meet the roles' grants.
    """
    return visible_counts(_airports_per_continent(spark, data_dir), role_scopes(spark, data_dir))


def verify_row_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional roles see some airports and none outside their continent; an admin sees all."""
    per_continent = _airports_per_continent(spark, data_dir)
    total = per_continent.select(F.lit(None).cast("string").alias("role_name"), "continent_code", "visible_airports")
    seen = visible_counts(per_continent, role_scopes(spark, data_dir)).unionByName(total)
    (japan, japan_cc), (usa, usa_cc) = REGIONAL_CHECKS
    role, n = F.col("role_name"), F.col("visible_airports")

    def total_of(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")

    def leak(name: str, code: str):
        return (role == name) & ~F.coalesce(F.col("continent_code") == code, F.lit(False))

    counts = seen.agg(
        total_of(role == japan).alias("japan_count"),
        total_of(role == usa).alias("usa_count"),
        total_of(role == ADMIN_ROLE).alias("admin_count"),
        total_of(role.isNull()).alias("expected_total"),
        total_of(leak(japan, japan_cc) | leak(usa, usa_cc)).alias("leaks"),
    )
    passed = (
        (F.col("japan_count") > 0) & (F.col("usa_count") > 0)
        & (F.col("admin_count") == F.col("expected_total")) & (F.col("leaks") == 0)
    )
    message = F.concat(
        F.when(passed, F.lit("RLS VERIFICATION PASSED: Japan=")).otherwise(F.lit("RLS VERIFICATION FAILED: Japan=")),
        F.col("japan_count").cast("string"), F.lit(", USA="), F.col("usa_count").cast("string"),
        F.lit(", Admin="), F.col("admin_count").cast("string"),
    )
    return counts.select(
        passed.alias("passed"), "japan_count", "usa_count", "admin_count", "expected_total", "leaks",
        message.alias("message"),
    )


def active_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse database's row policies, each with every binding of its name."""
    policies = row_policies(spark, data_dir).filter(F.col("policy_database") == WAREHOUSE_DATABASE)
    bindings = policy_bindings(spark, data_dir)
    return policies.join(bindings, "policy_name").select(
        "policy_name", "policy_schema", "signature", "table_name", "column_names"
    )


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart tables with and without a live policy, dangling bindings and unbound policies."""
    all_policies = row_policies(spark, data_dir).select("policy_name", "policy_database")
    policies = all_policies.filter(F.col("policy_database") == WAREHOUSE_DATABASE).select("policy_name")
    bindings = policy_bindings(spark, data_dir).select("policy_name", "table_name")
    marts = spark.createDataFrame([(t,) for t in MART_TABLES], "table_name string")
    live = bindings.join(policies, "policy_name", "left_semi").select(
        F.upper(F.trim("table_name")).alias("table_name")
    ).distinct()
    tables = marts.join(live.withColumn("__live", F.lit(True)), "table_name", "left").select(
        F.lit("table").alias("kind"), "table_name", F.lit(None).cast("string").alias("policy_name"),
        F.coalesce(F.col("__live"), F.lit(False)).alias("protected"),
    )
    dangling = bindings.join(all_policies, "policy_name", "left_anti").select(
        F.lit("dangling_binding").alias("kind"), "table_name", "policy_name", F.lit(None).cast("boolean").alias("protected")
    )
    unbound = policies.join(bindings, "policy_name", "left_anti").select(
        F.lit("unbound_policy").alias("kind"), F.lit(None).cast("string").alias("table_name"), "policy_name",
        F.lit(None).cast("boolean").alias("protected"),
    )
    return tables.unionByName(dangling).unionByName(unbound)


def secure_mart_counts(spark: SparkSession, data_dir: str, role: str | None = "ROLE_JAPAN") -> DataFrame:
    """Row counts of the three marts as ``role`` sees them through the secure marts.

    The marts are loaded once; the airport policy filters the airport dimension and is
    carried to the fact by a semi-join on the airport key, so the counts show exactly
    what any query made through the library would see.
    """
    wh, _ = load_marts_into(spark, data_dir)
    marts = {t: wh.read("marts", t) for t in ("dim_passengers", "dim_airports", "fact_flights")}
    return row_count_report(secure_marts(marts, role_scopes(spark, data_dir), role))
