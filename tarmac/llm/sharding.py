"""A uniform shuffle of all rows into shards whose row counts differ by at most one.

Rows are first dealt to source blocks by a hash. How many rows each block sends to each shard
is drawn exactly, from the distribution that a uniform shuffle of all rows would give (a
hypergeometric communication matrix). Each block then orders its rows at random and cuts that
order into the drawn counts, rows move to their shards, and each shard orders them again.
No row takes part in more than one window of a block and one of a shard slice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard.

    Row sums are ``block_rows``; column sums differ by at most one. Each block's row is a
    multivariate hypergeometric draw from the places that earlier blocks left open.
    """
    total, draw = sum(block_rows), np.random.default_rng(seed)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    matrix = []
    for rows in block_rows:
        taken = np.zeros(shards, dtype=np.int64)
        open_places, wanted = int(left.sum()), rows
        for s in range(shards):
            rest = open_places - int(left[s])
            taken[s] = _hypergeometric(draw, int(left[s]), rest, wanted)
            open_places, wanted = rest, wanted - int(taken[s])
        left -= taken
        matrix.append([int(x) for x in taken])
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, wanted: int) -> int:
    """Draw ``wanted`` of ``good + bad`` places and count the good ones; beyond numpy's range, in halves."""
    if not wanted or not good:
        return 0
    if not bad:
        return wanted
    if max(good, bad) < 1_000_000_000:
        return int(draw.hypergeometric(good, bad, wanted))
    first = good // 2
    taken = _hypergeometric(draw, first, good - first + bad, wanted) if first + 1 < good + bad else 0
    return taken + _hypergeometric(draw, good - first, bad, wanted - taken)


def shard_rows(rows: DataFrame, shards: int, seed: int = 17, blocks: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    ``blocks`` source blocks (by default one per shuffle partition) bound what one task sorts.
    Rows are told apart by a hash of all their columns; equal rows are interchangeable, so a task
    that is run again after a lost executor deals them alike. All rows are kept, nulls and repeats
    included; an empty input stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    columns = [F.col(f"`{c}`") for c in kept]
    marked = rows.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), *columns).alias("mark"))
    marked = marked.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "mark"), F.lit(blocks)).cast("int"))

    counts = dict(marked.groupBy("block").count().collect())
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed)
    ends = np.cumsum(np.array(matrix, dtype=np.int64), axis=1)
    plan = spark.range(blocks).select(
        F.col("id").cast("int").alias("block"),
        F.from_json(F.element_at(F.split(F.lit("|".join(str(r.tolist()) for r in ends)), r"\|"), F.col("id").cast("int") + 1), "array<bigint>").alias("ends"),
    )

    within = Window.partitionBy("block").orderBy(F.xxhash64(F.lit("first"), "mark"), "mark")
    dealt = (
        marked.withColumn("place", F.row_number().over(within).cast("long"))
        .join(F.broadcast(plan), "block")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
    )

    slices = max(1, blocks // shards)
    second = F.xxhash64(F.lit("second"), "mark")
    width = (1 << 32) // slices + 1
    dealt = dealt.withColumn("order", second).withColumn("slice", F.floor(F.shiftrightunsigned("order", 32) / F.lit(width)).cast("int"))
    return _number(dealt).select("row.*", "shard", "slot")


def _number(dealt: DataFrame) -> DataFrame:
    """Number each shard's rows in their second random order, slice by slice."""
    per_slice = dealt.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("order", "mark")
    return (
        dealt.withColumn("rank", F.row_number().over(within).cast("long"))
        .join(starts, ["shard", "slice"])
        .withColumn("slot", F.col("start") + F.col("rank") - 1)
    )
