"""Versioned (type-2) dimension history built from change records.

A change record says: from ``changed_at`` on, this key's tracked attributes are
these values. Building history:

1. Records with the same record id are copies and count once.
2. Records of one key at one time that disagree on any tracked value (nulls equal)
   are conflicts; all of them are set aside. Agreeing ones count once.
3. In time order, a record whose tracked values equal the previous record's is a
   no-op and is dropped.
4. Each remaining record opens a version valid over [changed_at, next changed_at);
   the last one is open (``_valid_to`` null) and current.

The ordering steps (previous record, next version) use two levels of windows: per
(key, time bucket), then per key over one summary row per bucket, so a key holding a
large share of all records is still spread over many tasks. Point-in-time lookups
(``as_of_join``) avoid pairing every fact row with every version: both sides are
unioned, sorted by key and time, and each fact row takes the last version before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import ts_literal
from tarmac.operators.changes import null_safe_differs
from tarmac.operators.keys import unique_keys


@dataclass(frozen=True)
class HistorySpec:
    key: str
    tracked: tuple[str, ...]
    changed_at: str = "changed_at"
    record_id: str = "change_id"
    surrogate: str = "passenger_key"


def split_conflicts(records: DataFrame, spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """(one record per key and time without conflict, all conflicting records).

    Records of one key and time agree if the smallest and the largest of their value rows
    are equal, nulls counting as equal; copies change neither.
    """
    at = [spec.key, spec.changed_at]
    values = F.struct(*spec.tracked)
    per_time = records.groupBy(*at).agg(F.min(values).alias("__low"), F.max(values).alias("__high"))
    agree = F.col("__low").eqNullSafe(F.col("__high"))
    clean = per_time.filter(agree).select(*at, "__low.*")
    disputed = per_time.filter(~agree).select(*at)
    return clean, records.join(disputed, at, "left_semi").dropDuplicates([spec.record_id])


def _bucket(t: str | Column, width: str) -> Column:
    """The time bucket that splits one key's rows across tasks."""
    return F.date_trunc(width, F.col(t) if isinstance(t, str) else t)


def neighbours(df: DataFrame, key: str, t: str, cols: Sequence[str], width: str = "hour") -> DataFrame:
    """``df`` with the previous row's ``cols`` (``__prev_<c>``, ``__has_prev``) and the next
    row's time (``__next_t``), in ``t`` order within ``key`` (times unique per key).

    Two levels of windows, so no task ever holds all rows of one key: a window per
    (key, time bucket) finds neighbours inside the bucket, and a window per key over a
    one-row-per-bucket summary supplies the neighbours across bucket boundaries.
    """
    d = df.withColumn("__b", _bucket(t, width))
    w1 = Window.partitionBy(key, "__b").orderBy(t)
    local = d.select(
        *d.columns,
        *[F.lag(c).over(w1).alias(f"__lp_{c}") for c in cols],
        F.lead(t).over(w1).alias("__ln_t"),
        (F.row_number().over(w1) == 1).alias("__first_in_b"),
    )
    summary = d.groupBy(key, "__b").agg(
        F.max(F.struct(F.col(t).alias("__t"), *[F.col(c) for c in cols])).alias("__last"),
        F.min(t).alias("__first_t"),
    )
    w2 = Window.partitionBy(key).orderBy("__b")
    across = summary.select(
        key, "__b", F.lag("__last").over(w2).alias("__prev_last"), F.lead("__first_t").over(w2).alias("__next_first")
    )
    joined = local.join(across, [key, "__b"])
    first = F.col("__first_in_b")
    return joined.select(
        *df.columns,
        *[F.when(first, F.col(f"__prev_last.{c}")).otherwise(F.col(f"__lp_{c}")).alias(f"__prev_{c}") for c in cols],
        F.when(first, F.col("__prev_last").isNotNull()).otherwise(F.lit(True)).alias("__has_prev"),
        F.coalesce(F.col("__ln_t"), F.col("__next_first")).alias("__next_t"),
    )


def versions_from_records(clean: DataFrame, spec: HistorySpec, width: str = "hour") -> DataFrame:
    """Versions (key, tracked..., _valid_from, _valid_to, _is_current) from conflict-free records."""
    with_prev = neighbours(clean, spec.key, spec.changed_at, spec.tracked, width)
    changed = ~F.col("__has_prev") | null_safe_differs(
        [F.col(c) for c in spec.tracked], [F.col(f"__prev_{c}") for c in spec.tracked]
    )
    kept = with_prev.filter(changed).select(spec.key, *spec.tracked, spec.changed_at)
    with_next = neighbours(kept, spec.key, spec.changed_at, [], width)
    return with_next.select(
        spec.key, *spec.tracked,
        F.col(spec.changed_at).alias("_valid_from"),
        F.col("__next_t").alias("_valid_to"),
    ).withColumn("_is_current", F.col("_valid_to").isNull())


def build_history(records: DataFrame, spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """(versions with a unique surrogate key, conflicting records set aside)."""
    clean, conflicts = split_conflicts(records, spec)
    versions = versions_from_records(clean, spec)
    return unique_keys(versions, spec.surrogate), conflicts


def as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each key valid at ``at``: _valid_from <= at < _valid_to (or open)."""
    t = ts_literal(at)
    return history.filter((F.col("_valid_from") <= t) & (F.col("_valid_to").isNull() | (t < F.col("_valid_to"))))


def expire(history: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Drop versions closed before ``now - days``; open versions always stay."""
    cutoff = ts_literal(now - dt.timedelta(days=days))
    return history.filter(F.col("_valid_to").isNull() | (F.col("_valid_to") >= cutoff))


def as_of_join(
    facts: DataFrame, fact_time: Column, history: DataFrame, key: str, carried: Sequence[str], width: str = "day"
) -> DataFrame:
    """Each fact row with the ``carried`` columns of the version valid at its time.

    Facts and versions are unioned and ordered by (key, time, versions first); every
    fact row takes the last version at or before it. Rows before the first version,
    or after a closed last version, get nulls. No fact row is paired with more than
    one version.

    The ordering is split by time bucket: a window per (key, bucket) carries versions
    forward inside the bucket, and a window per key over one summary row per bucket
    carries the last version of earlier buckets in. A key with a huge share of the
    facts is thus spread over as many tasks as it has buckets.
    """
    fact_cols = facts.columns
    ver_cols = [*carried, "_valid_to"]
    f = facts.select(*fact_cols, fact_time.alias("__t"), F.lit(1).alias("__side"),
                     F.lit(None).cast(history.select(
                         F.struct(*[F.col(c).alias(f"v_{c}") for c in ver_cols])).schema[0].dataType).alias("__ver"))
    v = history.select(
        *[F.lit(None).cast(t).alias(c) for c, t in facts.dtypes if c != key],
        F.col(key), F.col("_valid_from").alias("__t"), F.lit(0).alias("__side"),
        F.struct(*[F.col(c).alias(f"v_{c}") for c in ver_cols]).alias("__ver"),
    ).select(*f.columns)
    both = f.unionByName(v).withColumn("__b", _bucket("__t", width))
    w1 = (Window.partitionBy(key, "__b").orderBy("__t", "__side")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = both.select(*both.columns, F.last("__ver", ignorenulls=True).over(w1).alias("__local"))
    summary = both.groupBy(key, "__b").agg(
        F.max(F.when(F.col("__side") == 0, F.struct(F.col("__t").alias("t"), F.col("__ver").alias("ver"))))
        .alias("__bucket_last")
    )
    w2 = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "__b", F.last("__bucket_last.ver", ignorenulls=True).over(w2).alias("__carry"))
    facts_only = local.filter(F.col("__side") == 1).join(carry, [key, "__b"])
    ver = F.coalesce(F.col("__local"), F.col("__carry"))
    valid = ver.isNotNull() & (ver["v__valid_to"].isNull() | (F.col("__t") < ver["v__valid_to"]))
    return facts_only.select(*fact_cols, *[F.when(valid, ver[f"v_{c}"]).alias(c) for c in carried])


def rebuild(received: DataFrame, spec: HistorySpec, received_at: str = "received_at", each: str | None = None) -> DataFrame:
    """Versions and conflicting records of every key in ``received``, in one pass over its records.

    For a part of all keys, such as those that one day's records name: the records are dealt out by key once and all
    steps follow in that order (a key with very many records is sorted on disk, not held). A version's surrogate key comes from the
    record that first brought it, so it is the same however often the key is rebuilt. Rows with ``_valid_from`` are
    versions; the others are conflicting records, with their own columns.

    With ``each``, a column of whole numbers, every value's records are rebuilt by themselves, and the rows keep it. Rows of
    one value then lie in few tasks, so that they can be written apart.
    """
    key, at, number = F.col(spec.key), F.col(spec.changed_at), F.col(spec.record_id)
    apart = [each] if each else []
    values = F.struct(*spec.tracked)
    per_time, in_time = Window.partitionBy(*apart, spec.key, spec.changed_at), Window.partitionBy(*apart, spec.key).orderBy(spec.changed_at)
    arrival = Window.partitionBy(*apart, spec.key, spec.changed_at).orderBy(received_at, spec.record_id)
    dealt = received.repartitionByRange(each, key) if each else received.repartition(key)
    ranked = dealt.select(
        *received.columns, values.alias("__now"), (F.min(values).over(per_time) == F.max(values).over(per_time)).alias("__agree"), F.row_number().over(arrival).alias("__nth"),
        F.lag(spec.record_id).over(arrival).alias("__copy_of"))
    disputed = ranked.filter(~F.col("__agree") & ~number.eqNullSafe(F.col("__copy_of")))
    told = ranked.filter(F.col("__agree") & (F.col("__nth") == 1)).withColumns({"__had": F.lag(F.lit(True)).over(in_time), "__before": F.lag("__now").over(in_time)})
    opened = told.filter(F.col("__had").isNull() | ~F.col("__now").eqNullSafe(F.col("__before"))).withColumn("_valid_to", F.lead(at).over(in_time))
    positive = F.when(number >= 0, number * 2 + 2).otherwise(number * -2 - 1)
    versions = opened.select(*apart, positive.alias(spec.surrogate), spec.key, *spec.tracked, at.alias("_valid_from"), "_valid_to", F.col("_valid_to").isNull().alias("_is_current"))
    return versions.unionByName(disputed.select(*received.columns), allowMissingColumns=True)
