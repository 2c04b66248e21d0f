"""Row-level security: a continent row policy, applied to every read made through it.

The policy is a table of grants (role_name, continent_code, all_continents): a role
sees a row when it holds an all-continent grant, or a grant for the row's exact
continent code. A null continent is visible only to all-continent roles. A role is
trimmed and upper-cased before lookup; a null or unknown role sees nothing.

Grants are applied by equi-joins, for any number of them; Spark broadcasts them when
they are small.

The filter protects reads made through this library; it does not stop anyone who
can open the underlying files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalise_role(role: str | None) -> str | None:
    """A role name as the policy looks it up: trimmed and upper-cased."""
    return role.strip().upper() if role is not None else None


def visible_rows(df: DataFrame, scopes: DataFrame, role: str | None, continent: str = "continent_code") -> DataFrame:
    """Rows of ``df`` that ``role`` may see.

    An all-continent grant of the role is looked up first (one value); otherwise its
    continents are applied with an equi semi-join, which a null continent never passes.
    """
    r = normalise_role(role)
    grants = scopes.filter(F.col("role_name") == F.lit(r)) if r is not None else scopes.limit(0)
    if grants.agg(F.max(F.col("all_continents").cast("int"))).first()[0] == 1:
        return df
    codes = grants.filter(F.col("continent_code").isNotNull()).select(F.col("continent_code").alias("__code")).distinct()
    return df.join(codes, df[continent] == codes["__code"], "left_semi")


def visible_counts(per_continent: DataFrame, scopes: DataFrame, continent: str = "continent_code") -> DataFrame:
    """Each role with the rows of ``per_continent`` (one row per continent, null included) that it may see.

    Every row is offered under its own code and under a mark for all continents, so both
    kinds of grant are equi-joins. Only names as the policy looks them up can match.
    """
    all_mark = F.struct(F.lit(True).alias("all"), F.lit("").alias("code"))
    own_mark = F.struct(F.lit(False).alias("all"), F.coalesce(continent, F.lit("")).alias("code"))
    granted = F.struct(F.lit(False).alias("all"), F.col("continent_code").alias("code"))
    grants = scopes.filter(F.col("role_name") == F.upper(F.trim("role_name"))).select(
        "role_name", F.explode(F.array(
            F.when(F.col("all_continents"), all_mark), F.when(F.col("continent_code").isNotNull(), granted))).alias("__mark")
    ).filter("__mark IS NOT NULL").distinct()
    offered = per_continent.withColumn("__mark", F.explode(F.array(all_mark, F.when(F.col(continent).isNotNull(), own_mark))))
    return offered.join(grants, "__mark").select("role_name", *per_continent.columns).distinct()


def secure_marts(
    marts: dict[str, DataFrame], scopes: DataFrame, role: str | None,
    airports: str = "dim_airports", fact: str = "fact_flights", key: str = "airport_key",
) -> dict[str, DataFrame]:
    """The marts as ``role`` may see them, for every query built on top.

    The policy is bound to the airport dimension; the fact keeps only rows whose airport
    is visible (a left semi-join on the airport key, so fact rows are never multiplied).
    Other tables pass through unchanged.
    """
    out = dict(marts)
    visible = visible_rows(marts[airports], scopes, role)
    out[airports] = visible
    if fact in marts:
        out[fact] = marts[fact].join(visible.select(key), key, "left_semi")
    return out


def copies_by_role(marts: dict[str, DataFrame], scopes: DataFrame) -> dict[str, DataFrame]:
    """Every mart row once for each role that may see it, with the role's name as stored in ``role_name``.

    All-continent roles get every row. Others get the airports of their exact continent codes, the flights to these
    airports and the passengers on these flights. Roles are matched by joins and fanned out within the rows, never looped over.
    """
    unlimited = scopes.filter("all_continents").agg(F.collect_set("role_name"))
    whole = {name: df.withColumn("role_name", F.explode(unlimited.scalar())) for name, df in marts.items()}
    limited = scopes.groupBy("role_name").agg(F.max("all_continents").alias("all")).filter(~F.coalesce("all", F.lit(False)))
    grants = scopes.join(limited, "role_name", "left_semi").filter("continent_code IS NOT NULL").select("role_name", "continent_code").distinct()
    own = {"dim_airports": marts["dim_airports"].join(grants, "continent_code")}
    own["fact_flights"] = marts["fact_flights"].join(own["dim_airports"].select("airport_key", "role_name"), "airport_key")
    own["dim_passengers"] = marts["dim_passengers"].join(own["fact_flights"].select("passenger_key", "role_name").distinct(), "passenger_key")
    return {name: df.unionByName(own[name]) for name, df in whole.items()}
