"""Nearest vectors by a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again by random directions; its leaves
then hold all vectors. A query goes down every tree at once: one priority queue holds the branches
not taken, nearest boundary first over all trees, until it has met enough leaves. The vectors in
those leaves are compared exactly. The sample's own nearest vectors are always among them, so their scores
tell beforehand which candidates can't be in the result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.near_duplicates import _bounds, by_task


@dataclass
class Tree:
    """Node i splits by ``directions[i]`` at ``cuts[i]`` into 2i + 1 and 2i + 2; the last level are leaves."""

    directions: np.ndarray
    cuts: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.cuts) + 1

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, seed: np.random.Generator) -> Tree:
        """Split ``sample`` at the median of a random direction in every node, ``depth`` levels deep."""
        directions = seed.standard_normal((2**depth - 1, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        cuts, held = np.zeros(len(directions)), {0: sample}
        for i in range(len(directions)):
            own = held.pop(i)
            side = own @ directions[i]
            cuts[i] = np.median(side) if len(own) else 0.0
            held[2 * i + 1], held[2 * i + 2] = own[side <= cuts[i]], own[side > cuts[i]]
        return cls(directions, cuts)

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf."""
        at = np.zeros(len(vectors), dtype=np.int64)
        while at[0] < len(self.cuts):
            at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, self.directions[at]) > self.cuts[at])
        return at - len(self.cuts)


def search(forest: list[Tree], query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs met first when all trees share one queue of branches, ordered by distance to their boundaries."""
    sides = [t.directions @ query - t.cuts for t in forest]
    queue, found = [(0.0, n, 0) for n in range(len(forest))], []
    while queue and len(found) < leaves:
        far, n, at = heapq.heappop(queue)
        while at < len(sides[n]):
            side = float(sides[n][at])
            heapq.heappush(queue, (max(far, abs(side)), n, 2 * at + 1 + (side <= 0)))
            at = 2 * at + 1 + (side > 0)
        found.append((n, at - len(sides[n])))
    return found


@dataclass
class Forest:
    """Trees over all vectors, and the sample they were grown on."""

    trees: list[Tree]
    sample: np.ndarray

    def __post_init__(self):
        self.home = self.trees[0].leaf(self.sample) if len(self.sample) else np.empty(0, dtype=np.int64)

    def seek(self, query: np.ndarray, leaves: int, k: int) -> tuple[list[int], float]:
        """The leaves to search, and a score that ``k`` other vectors in them reach."""
        found = {n << 32 | leaf for n, leaf in search(self.trees, query, leaves)}
        scores = self.sample @ query
        if len(scores) <= k + 1:
            return sorted(found | {int(x) for x in self.home}), float("-inf")
        best = np.argpartition(-scores, k)[:k + 1]
        return sorted(found | {int(x) for x in self.home[best]}), float(scores[best].min()) - 1e-9 * (1 + abs(float(scores[best].min())))


def grow_forest(vectors: DataFrame, trees: int, leaf: int, sample: int, seed: int = 5) -> Forest:
    """Grow trees on at most ``sample`` vectors (columns ``vector`` and ``ids``) so that a leaf holds about ``leaf`` of all vectors, but 8 of the sample at least."""
    total = vectors.count()
    order = F.xxhash64(F.lit(seed), "vector")
    cut = vectors.select(order.alias("h")).orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    got = vectors.filter(order <= F.lit(cut)).select("vector", F.col("ids")[0]).limit(sample).collect()
    rows = np.array([r[0] for r in got], dtype=float).reshape(len(got), len(got[0][0]) if got else 1)
    depth = max(0, int(np.log2(max(1, min(total / leaf, len(rows) / 8)))))
    draw = np.random.default_rng(seed)
    # of vectors that share a key one stays in the sample, so that k + 1 of its vectors are k + 1 neighbours
    single = np.unique([r[1] for r in got], return_index=True)[1]
    return Forest([Tree.grow(rows, depth, draw) for _ in range(trees)], rows[single])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, trees: int = 4, leaf: int = 400, share: float = 1.25, sample: int = 20_000) -> DataFrame:
    """For each query the ``k`` nearest vectors found, by largest inner product in double precision.

    Returns query_id, rank (from 1), the key and score; equal scores by smaller key. A query is not its own
    neighbour. A query searches ``share`` of one tree's leaves, spread over all trees; higher finds more. The trees
    are grown on at most ``sample`` vectors and hold every one. Vectors that are null, zero, of another length than
    most, or hold null or non-finite parts take no part, and neither do rows without a key.
    A key is listed once for a query, with its best score.
    Equal vectors are stored once with their ``k`` + 1 smallest keys, so common ones fill no leaf.
    """
    def clean(rows: DataFrame) -> DataFrame:
        parts = F.transform(F.col(vector), lambda x: x.cast("double"))
        fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
        return rows.select(F.col(key).cast("long").alias("id"), parts.alias("vector")).filter(F.col("id").isNotNull() & fine)

    points, asked = clean(vectors), clean(queries)
    size = points.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size[0] if size else 0
    points, asked = (x.filter(F.size("vector") == size) for x in (points, asked))
    # equal vectors: the smallest keys of each part of the table, then of all
    part = F.pmod(F.xxhash64("id"), F.lit(64))

    def least(column: Column) -> Column:
        return F.slice(F.array_sort(F.array_distinct(column)), 1, k + 1)

    stored = points.groupBy("vector", part.alias("part")).agg(least(F.collect_list("id")).alias("ids")).groupBy("vector").agg(least(F.flatten(F.collect_list("ids"))).alias("ids"))
    forest = grow_forest(stored, trees, leaf, sample)
    budget = int(np.ceil(share * forest.trees[0].leaves))

    place = F.arrow_udf(lambda x: _leaves(forest.trees, _matrix(x, size)), "array<long>")

    @F.arrow_udf("struct<leaves: array<long>, bound: double>")
    def seek(rows: pa.Array) -> pa.Array:
        found = [forest.seek(q, budget, k) for q in _matrix(rows, size)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.list_(pa.int64())), pa.array([x[1] for x in found], pa.float64())], ["leaves", "bound"])

    held = stored.select("vector", "ids", F.lit(None).cast("long").alias("query"), F.lit(None).cast("double").alias("bound"), F.explode(place("vector")).alias("task"))
    sought = (
        asked.dropDuplicates(["id"]).withColumn("s", seek("vector"))
        .select("vector", F.lit(None).cast("array<long>").alias("ids"), F.col("id").alias("query"), "s.bound", F.explode("s.leaves").alias("task"))
    )
    near = by_task(held.union(sought), lambda t: _compare(t, size, k), "query long, id long, score double")
    near = near.repartition("query").groupBy("query", "id").agg(F.max("score").alias("score"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k)
    return near.groupBy("query").agg(best.alias("best")).select(F.col("query").alias("query_id"), F.posexplode("best").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias(key), (-F.col("x.far")).alias("score"))


def _matrix(rows: pa.Array, size: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, max(1, size))


def _leaves(forest: list[Tree], vectors: np.ndarray) -> pa.Array:
    found = np.column_stack([n << 32 | t.leaf(vectors) for n, t in enumerate(forest)]) if len(vectors) else np.empty((0, 1), np.int64)
    return pa.array(found.tolist(), pa.list_(pa.int64()))


def _compare(rows: pa.Table, size: int, k: int) -> pa.Table:
    """The ``k`` best candidates of each query in the leaves at hand.

    One matrix product finds them. Its last bits depend on how many rows it has, so the candidates
    are scored again one by one: a vector then has the same score in every leaf.
    """
    rows = rows.combine_chunks()
    task, asked = rows["task"].to_numpy(), rows["query"].is_valid().to_numpy()
    vectors = _matrix(rows["vector"].chunk(0) if rows.num_rows else pa.array([], pa.list_(pa.float64())), size)
    out: list[tuple[int, int, float]] = []
    bounds = _bounds(task)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        here = np.arange(low, high)
        queries, points = here[asked[here]], here[~asked[here]]
        if not len(queries) or not len(points):
            continue
        ids = rows["ids"].take(points).to_pylist()
        # vectors that share a key are one neighbour, so as many more are looked at
        most = k + sum(map(len, ids)) - len({x for own in ids for x in own})
        longest = np.linalg.norm(vectors[points], axis=1).max()
        for at in range(0, len(queries), 512):
            part = queries[at:at + 512]
            scores = np.einsum("ij,kj->ik", vectors[part], vectors[points], optimize=True)
            slack = 4 * size * np.finfo(float).eps * longest * np.linalg.norm(vectors[part], axis=1)
            for at_q, q, bound, own, off in zip(part, rows["query"].take(part).to_pylist(), rows["bound"].take(part).to_pylist(), scores, slack, strict=True):
                top = own >= bound - off
                if np.count_nonzero(top) > most + 1:
                    top = own >= np.partition(own, -most - 1)[-most - 1] - off
                top = np.flatnonzero(top)
                exact = np.einsum("ij,j->i", vectors[points[top]], vectors[at_q])
                near: dict[int, float] = {}
                for far, x in sorted((-s, x) for i, s in zip(top, exact.tolist(), strict=True) for x in ids[i] if x != q):
                    near.setdefault(x, -far)
                out += [(q, x, s) for x, s in islice(near.items(), k)]
    q, x, s = (np.array(column) for column in zip(*out, strict=True)) if out else (np.empty(0),) * 3
    # a query's leaves overlap, so only its best different candidates of all leaves here go on
    order = np.lexsort((-s, x, q))
    q, x, s = q[order], x[order], s[order]
    new = np.append(True, (q[1:] != q[:-1]) | (x[1:] != x[:-1]))[:len(q)]
    q, x, s = q[new], x[new], s[new]
    order = np.lexsort((x, -s, q))
    q, x, s = q[order], x[order], s[order]
    first = np.repeat(_bounds(q)[:-1], np.diff(_bounds(q))) if len(q) else np.empty(0, np.int64)
    best = np.arange(len(q)) - first < k
    return pa.table({"query": pa.array(q[best].astype(np.int64)), "id": pa.array(x[best].astype(np.int64)), "score": pa.array(s[best].astype(float))})
