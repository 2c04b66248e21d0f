"""Near-duplicate vectors by product quantisation.

A coarse codebook deals the vectors into inverted lists, one set of lists for each label. What is left of
a vector after its list's centre is cut into subspaces, and each piece is stored as the number of its
nearest code word. A vector visits every list that could hold a partner of it; there, table lookups give its
distance to each stored code, and the codes that lie near enough are compared exactly.

No link is lost on the way. Two linked vectors of different lists lie on both sides of the plane between the
lists' centres, so one of them is at most half the largest distance of linked vectors away from that plane,
and visits the other's list. A code's distance is wrong by no more than the stored vector's distance from its code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.near_duplicates import by_task

_SLACK = 1e-9
_BLOCK = 256


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _centres(rows: np.ndarray, count: int, draw: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """``count`` centres of ``rows`` at most, by Lloyd's rounds from distinct rows."""
    start = np.unique(rows, axis=0)
    centres = start[draw.permutation(len(start))[:count]]
    for _ in range(rounds):
        own = _nearest(rows, centres)
        held = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """List centres, and a codebook for each subspace of what they leave over."""

    centres: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 256, seed: int = 7) -> Quantiser:
        """Learn from unit vectors; no more centres or code words than the sample has different rows."""
        draw = np.random.default_rng(seed)
        centres = _centres(sample, lists, draw)
        rest = sample - centres[_nearest(sample, centres)]
        return cls(centres, [_centres(piece, codes, draw) for piece in np.array_split(rest, min(subspaces, rest.shape[1]), axis=1)])

    def pieces(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.words), axis=1)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, its code words there and its distance from them."""
        home = _nearest(units, self.centres)
        codes, gone = np.empty((len(units), len(self.words)), dtype=np.uint8), np.zeros(len(units))
        for at, (piece, words) in enumerate(zip(self.pieces(units - self.centres[home]), self.words, strict=True)):
            codes[:, at] = _nearest(piece, words)
            gone += ((piece - words[codes[:, at]])**2).sum(axis=1)
        return home, codes, np.sqrt(gone)

    def visits(self, units: np.ndarray, home: np.ndarray, reach: float) -> np.ndarray:
        """Which lists each vector visits: its own, and those whose dividing plane is at most ``reach`` away."""
        far = (self.centres**2).sum(axis=1) - 2 * units @ self.centres.T
        apart = np.linalg.norm(self.centres[:, None] - self.centres, axis=2) if len(self.centres) <= 256 else np.sqrt(np.maximum(
            0, (self.centres**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * self.centres @ self.centres.T))
        return far - far[np.arange(len(units)), home][:, None] <= 2 * reach * apart[home] + _SLACK

    def distances(self, units: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each stored code of list ``at``, summed up from one table per subspace."""
        out = np.zeros((len(units), len(codes)), dtype=np.float32)
        for piece, words, code in zip(self.pieces(units - self.centres[at]), self.words, codes.T, strict=True):
            table = (piece**2).sum(axis=1)[:, None] + (words**2).sum(axis=1) - 2 * piece @ words.T
            out += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(out, 0))


def _units(rows: pa.Array, size: int) -> np.ndarray:
    vectors = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    vectors /= np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(rows: pa.Array, model: Quantiser, size: int, reach: float) -> pa.Array:
    units = _units(rows, size)
    home, codes, gone = model.encode(units)
    seen = model.visits(units, home, reach)
    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(seen.sum(axis=1))).astype(np.int32), pa.array(np.nonzero(seen)[1].astype(np.int32)))
    return pa.StructArray.from_arrays([pa.array(home.astype(np.int32)), lists, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(gone)], ["home", "visits", "code", "gone"])


def _merge(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the groups of ``x`` and ``y``; a group is named by its smallest member."""
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[x] != root[y]
        x, y = x[apart], y[apart]
    return root


def _links(rows: pa.Table, model: Quantiser, size: int, cosine: float) -> pa.Table:
    """Each vector's links within its tasks, and one vector that stands for those it is linked with."""
    rows = rows.combine_chunks()
    task = rows["task"].to_numpy()
    cuts = np.concatenate([[0], np.flatnonzero(task[1:] != task[:-1]) + 1, [len(task)]])
    found = [_links_of_task(rows.slice(low, high - low), model, size, cosine) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table(dict(zip(("a", "b", "links"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _links_of_task(rows: pa.Table, model: Quantiser, size: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    node, weight, home, side, gone = (rows[c].to_numpy() for c in ("node", "weight", "home", "side", "gone"))
    at, whole = rows["list"][0].as_py(), rows["whole"][0].as_py()
    units = _units(rows["vector"].combine_chunks(), size)
    stored = np.flatnonzero(home == at)
    codes = np.frombuffer(b"".join(rows["code"].take(stored).to_pylist()), dtype=np.uint8).reshape(len(stored), len(model.words))
    visits = rows["visits"].combine_chunks()
    lists = len(model.centres)
    visited = np.repeat(np.arange(len(node)), visits.value_lengths().to_numpy()) * lists + visits.flatten().to_numpy()
    near = np.sqrt(2 * (1 - cosine)) + gone[stored] + 1e-3
    links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
    for low in range(0, len(node) if len(stored) else 0, _BLOCK):
        asked = np.arange(low, min(low + _BLOCK, len(node)))
        close = model.distances(units[asked], at, codes) <= near
        some = np.flatnonzero(close.any(axis=0))
        x, y = np.nonzero(close[:, some] & (units[asked] @ units[stored[some]].T >= cosine))
        x, y = asked[x], stored[some[y]]
        fits = (node[x] != node[y]) & (whole | (side[x] != side[y]))
        x, y = x[fits], y[fits]
        # a pair that also meets the other way round, with y visiting x's list, counts here only if x comes first
        once = (node[x] < node[y]) | ~np.isin(y * lists + home[x], visited)
        x, y = x[once], y[once]
        links += np.bincount(x, weight[y], len(node)).astype(np.int64) + np.bincount(y, weight[x], len(node)).astype(np.int64)
        root = _merge(root, x, y)
    some = np.flatnonzero(links)
    return node[some], node[root[some]], links[some]


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93, sample: int = 16_384, most: int = 20_000
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group what links hold together.

    Returns one row per row of ``vectors``: the key, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest key reachable by links, its own included) and ``kept`` (it is that one). Rows without a key or label, and
    vectors that are null, zero, of another length than most, or hold null or non-finite parts link with nothing. Rows that
    repeat a key and vector count as different vectors; rows that repeat only the key share their links.

    Equal vectors are compared once. The codebooks are learned on about ``sample`` different vectors; every vector is
    stored. A list of more than ``most`` rows is cut into parts, and each task compares two of them.
    """
    parts = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.when(fine & F.col(key).isNotNull() & F.col(label).isNotNull(), F.col(vector)).alias("vector"))
    usual = rows.filter("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual[0] if usual else 1
    marks = [F.when(F.size("vector") == size, F.xxhash64(F.lit(seed), "label", "vector")).alias(f"mark{seed}") for seed in (0, 1)]
    rows = rows.select("*", *marks)

    same = ["mark0", "mark1"]
    distinct = rows.filter("mark0 is not null").groupBy(*same).agg(
        F.min("key").cast("long").alias("node"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector")).checkpoint()
    total = distinct.count()
    learned = distinct.filter(F.pmod("mark0", F.lit(max(1, total))) < sample).select("vector").toArrow()["vector"].combine_chunks() if total else pa.array([[1.0] * size])
    model = Quantiser.fit(_units(learned, size), max(1, int(np.sqrt(total) / 16)))
    reach = float(np.sqrt(2 * (1 - cosine))) / 2

    place = F.arrow_udf(lambda x: _place(x, model, size, reach), "struct<home: int, visits: array<int>, code: binary, gone: double>")
    placed = distinct.select("node", "weight", "label", "vector", place("vector").alias("p")).select("node", "weight", "label", "vector", "p.*", F.explode("p.visits").alias("list"))
    sizes = placed.groupBy("label", "list").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"), F.count_if(F.col("home") == F.col("list")).alias("held")).filter("held > 0")
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = placed.join(sizes, ["label", "list"]).withColumn("own", own).withColumn("other", other).select(
        F.xxhash64("label", "list", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "node", "weight", "vector", "home", "visits", "code", "gone", "list", (F.col("own") < F.col("other")).alias("side"), (F.col("own") == F.col("other")).alias("whole"))
    links = by_task(dealt, lambda t: _links(t, model, size, cosine), "a long, b long, links long").checkpoint()

    groups = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    nodes = distinct.select(*same, "node", "weight").join(counts, "node", "left").join(groups, "node", "left").filter("weight > 1 or others is not null or component is not null")
    least = F.coalesce("component", "node", "key")
    return rows.drop("vector").join(nodes, same, "left").select(
        F.col("key").alias(key), (F.coalesce("others", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        least.alias("component_id"), F.coalesce(F.col("key") == least, F.lit(True)).alias("kept"))
