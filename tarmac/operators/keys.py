"""Surrogate keys that scale: no single-partition window, no driver-side numbering.

``unique_keys`` is the cheap form: positive, unique, stable once written.
``dense_keys`` numbers rows 1..n (plus an offset) in a total order, as a global
``row_number`` would, but the sort is range-partitioned across the cluster and the
only data that meets in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Prepend a positive bigint key, unique within ``df``.

    The value depends on how rows fall into partitions, so write the result before
    joining other tables to it; a written table's keys never change.
    """
    return df.select((F.monotonically_increasing_id() + 1).alias(key), *df.columns)


def _order_column(c: str | Column, nulls_first: bool) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def dense_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    start: int = 1,
    nulls_first: bool = True,
) -> DataFrame:
    """Prepend ``key`` numbering the rows start, start+1, ... in ``order_by`` order.

    Rows that tie on ``order_by`` get distinct keys in an unspecified order, so order by
    enough columns to make rows unique.

    The sorted rows are checkpointed to the session's checkpoint folder, so the
    position of every row is fixed before counts are taken; a recomputed partition
    therefore cannot renumber rows.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*[_order_column(c, nulls_first) for c in order_by])
    with_pos = sorted_df.withColumn("__pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_part = with_pos.withColumn("__part", F.shiftright("__pos", _ROW_BITS))
    # One row per partition of the sort: how many rows come before it.
    sizes = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    start_col = F.lit(int(start))
    numbered = with_part.join(offsets, "__part").select(
        (start_col + F.col("__before") + (F.col("__pos") - F.shiftleft("__part", _ROW_BITS))).cast("bigint").alias(key),
        *df.columns,
    )
    return numbered


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition: all ``columns`` equal, two nulls counting as equal."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def append_new_keys(
    dim: DataFrame, batch: DataFrame, key: str, columns: Sequence[str], order_first: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``batch`` not yet in ``dim`` (all ``columns`` equal, nulls equal), with new keys.

    New keys continue after the largest key of ``dim``, numbered in ``order_first`` then
    ``columns`` order (nulls first). Rows already known get no key, so applying the same
    batch twice adds nothing. Only the new rows are returned; append them to ``dim``.
    """
    known = dim.select(*columns)
    fresh = batch.join(known, null_safe_match(batch, known, columns), "left_anti")
    base = dim.agg(F.max(key)).collect()[0][0] or 0
    return dense_keys(fresh, key, [*order_first, *columns], start=base + 1, nulls_first=True)
