"""Connected components of a graph held in tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Give each node of ``links`` (two long columns, a and b) the smallest node it is linked with.

    Returns node, component. Each part of the table first shrinks its links to a forest; then links
    are pointed at ever smaller neighbours until they stop changing. Every round's links are written
    to the checkpoint folder, so a lost executor costs one round at most. Nodes with many links are
    only ever joined and aggregated, not gathered.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).filter("a > b")
    links = links.mapInArrow(_forests, "a long, b long").distinct().checkpoint()
    state = _state(links)
    for _ in range(rounds):
        if state == (0, None):
            break
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = small.select("x.*").filter("a > b").distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    else:
        raise RuntimeError(f"components still changed after {rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _forests(batches):
    """Replace each batch's links by one from every node to the smallest it is linked with there."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        x, y, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
        while True:
            before = root.copy()
            least = np.minimum(root[x], root[y])
            np.minimum.at(root, root[x], least)
            np.minimum.at(root, root[y], least)
            root = root[root]
            if (root == before).all():
                break
        keep = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array(nodes[root[keep]])], ["a", "b"])
