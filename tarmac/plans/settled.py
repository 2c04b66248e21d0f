"""One record per passenger id and airport code, where raw rows disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(records: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """For each ``key`` the whole record that occurs most often; on a tie the first by ``columns``, nulls first.

    Records are counted before they meet per key, so a frequent key brings one row per spelling, not per occurrence.
    """
    counted = records.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("rare"), *columns)).alias("kept")).select(*[F.col(f"kept.{c}") for c in columns])
