"""Change capture between two snapshots of a table.

``bag_diff`` compares snapshots as bags of rows (no key): a row held m times before
and n times after is n - m inserts or m - n deletes. ``keyed_diff`` compares by key
and reports updates. Both are aggregations or one full outer join; neither pairs
rows within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bag_diff(before: DataFrame, after: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Surplus occurrences between two bags of rows, one output row per occurrence.

    Output: ``group_cols``, ``action`` ('INSERT' or 'DELETE') and ``columns``. Rows are
    equal when all ``columns`` are equal, nulls equal (grouping semantics).
    """
    cols = [*group_cols, *columns]
    tagged = before.select(*cols, F.lit(-1).alias("__side")).unionByName(after.select(*cols, F.lit(1).alias("__side")))
    net = tagged.groupBy(*cols).agg(F.sum("__side").alias("__net")).filter(F.col("__net") != 0)
    action = F.when(F.col("__net") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
    return net.select(
        *group_cols, action.alias("action"), *columns,
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("__net")).cast("int"))).alias("__one"),
    ).drop("__one")


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    cond = F.lit(False)
    for a, b in zip(left, right, strict=True):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def keyed_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """INSERT, DELETE and UPDATE rows between two snapshots with unique keys.

    Tracked values come from ``after``, or from ``before`` for deletes.
    """
    b = before.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in tracked], F.lit(True).alias("__in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"__a_{c}") for c in tracked], F.lit(True).alias("__in_a"))
    j = b.join(a, list(keys), "full_outer")
    in_b, in_a = F.col("__in_b").isNotNull(), F.col("__in_a").isNotNull()
    changed = null_safe_differs([F.col(f"__b_{c}") for c in tracked], [F.col(f"__a_{c}") for c in tracked])
    action = (
        F.when(in_a & ~in_b, F.lit("INSERT"))
        .when(in_b & ~in_a, F.lit("DELETE"))
        .when(changed, F.lit("UPDATE"))
    )
    return j.select(
        *keys, action.alias("action"),
        *[F.when(in_a, F.col(f"__a_{c}")).otherwise(F.col(f"__b_{c}")).alias(c) for c in tracked],
    ).filter(F.col("action").isNotNull())
