"""Data-quality operators: rule counts, column profiles and duplicate business keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import NULL_TOKENS, clean_text, count_if


def rule_counts(
    df: DataFrame, table_name: str, rules: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """One row per rule: (table_name, check_name, total_rows, failed_rows).

    All rules are evaluated in a single aggregation pass; a rule's expression is true
    on a failing row (null counts as passing). ``weight`` names a column holding how
    many table rows each input row stands for.
    """
    w = F.col(weight) if weight else F.lit(1)
    aggs = [F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("__total")]
    aggs += [count_if(cond, w).alias(f"__r{i}") for i, cond in enumerate(rules.values())]
    wide = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"__r{i}").alias("failed_rows"))
        for i, name in enumerate(rules)
    ])
    return wide.select(F.lit(table_name).alias("table_name"), "__total", F.explode(pairs).alias("__c")).select(
        "table_name", "__c.check_name", F.col("__total").alias("total_rows"), "__c.failed_rows"
    )


def stack_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union per-table rule counts into one report (columns by name)."""
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def null_profile(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per text column: rows, true nulls, null tokens, padded values, distinct cleaned values.

    The table is unpivoted to (column_name, value) pairs, so one aggregation handles
    every column and the distinct counts shuffle by value, not by column.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_if(v.isNull()).alias("nulls"),
        count_if(F.trim(v).isin(list(tokens))).alias("tokens"),
        count_if(v.isNotNull() & (v.startswith(" ") | v.endswith(" "))).alias("padded"),
        F.countDistinct(clean_text(v, tokens)).cast("bigint").alias("distinct_clean"),
    )


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_value, rows)."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows")
    )


def row_count_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table, as a union of one-row counts."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
