"""Near-duplicate documents by b-bit MinHash.

Each text's set of word shingles gives 128 minima. Bands of four minima find candidates; of every
minimum only four low bits are kept, packed into 64 bytes, and the similarity of two candidates is
estimated by counting equal groups of bits, corrected for chance hits. The estimate's bound leaves
a wide margin, so that no pair above the threshold is lost. Texts that estimates hold together form
a loose group, and inside loose groups the real links are confirmed on full shingle sets.

Texts with equal sets are one node from the start. Buckets and groups are searched for what is not
yet linked, never for all pairs, and large ones are dealt out over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.texts import mix, shingles

BANDS, ROWS, BITS = 32, 4, 4
MINIMA = BANDS * ROWS
_FACTORS, _SHIFTS = ((mix(np.arange(1, MINIMA + 1, dtype=np.uint64) + np.uint64(k)) >> np.uint64(32)).astype(np.uint32) | np.uint32(k == 0) for k in (0, MINIMA))
_LOW = np.uint64(0x1111111111111111)
_SETS_AT_ONCE = 500
_SIGNATURE = "n_shingles long, digest long, signature binary, bands array<long>"


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 128 hash functions over a non-empty shingle set."""
    out, values = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 256):
        part = values[at:at + 256, None] * _FACTORS
        part += _SHIFTS
        np.minimum(out, part.min(axis=0), out=out)
    return mix(out.astype(np.uint64))


def pack(low: np.ndarray) -> np.ndarray:
    """Pack the four low bits of each minimum, 16 to a number."""
    places = np.arange(16, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce((low & np.uint64(15)).reshape(-1, 16) << places, axis=1)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (last axis), corrected for low bits that agree by chance."""
    x = a ^ b
    x = (x | x >> np.uint64(1) | x >> np.uint64(2) | x >> np.uint64(3)) & _LOW
    agree = 1 - np.bitwise_count(x).sum(axis=-1) / MINIMA
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def _digest(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sign(texts: pa.Array, width: int) -> pa.Array:
    counts, digests, signatures, bands = [], [], [], []
    for t in texts:
        found = shingles(t.as_py(), width)
        counts.append(len(found))
        if not len(found):
            digests.append(None), signatures.append(None), bands.append(None)
            continue
        low = minima(found)
        digests.append(_digest(found))
        signatures.append(pack(low).tobytes())
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in low.reshape(BANDS, ROWS).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        bands.append(keys.view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(digests, pa.int64()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        ["n_shingles", "digest", "signature", "bands"],
    )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text and its digest, few at a time, as sets take more room than their texts."""
    for texts in (batch.column(0).slice(at, _SETS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, _SETS_AT_ONCE)):
        sets = [found for found in (shingles(t.as_py(), width) for t in texts) if len(found)]
        yield pa.RecordBatch.from_arrays([pa.array(map(_digest, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def spread(rows: DataFrame, group: str, node: str, weight: Column, most: int) -> DataFrame:
    """Deal each group's rows out so that any two of them meet in some task, each of bounded weight.

    Adds ``parts`` and ``task``. Groups of up to ``most`` weight stay whole; larger ones are cut into
    parts, and a task gets two of them. Groups of one row are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("members"), F.ceil(F.sum(weight) / most).cast("int").alias("parts")).filter("members > 1")
    own = F.pmod(F.xxhash64(node), F.col("parts")).cast("int")
    return (
        rows.join(sizes.drop("members"), group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
        .withColumn("task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other")
    )


def by_task(rows: DataFrame, solve: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``solve`` on tables that hold whole tasks (column ``task``), many small ones at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task").to_numpy()
            cut = int(np.flatnonzero(task != task[-1])[-1]) + 1 if (task != task[-1]).any() else 0
            if held and held[-1].column("task")[-1].as_py() != task[0]:
                yield from solve(pa.Table.from_batches(held)).to_batches()
                held = []
            if cut:
                yield from solve(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from solve(pa.Table.from_batches(held)).to_batches()

    return rows.repartition(F.col("task")).sortWithinPartitions("task").mapInArrow(run, schema)


def _bounds(task: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(task[1:] != task[:-1]) + 1, [len(task)]])


def _loose_links(rows: pa.Table, least: float) -> pa.Table:
    """Links that hold together what estimates hold together in each bucket."""
    rows = rows.combine_chunks()
    node, task = rows["node"].to_numpy(), rows["task"].to_numpy()
    signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint64).reshape(-1, MINIMA // 16)
    near = (task[1:] == task[:-1]) & (estimate(signature[1:], signature[:-1]) >= least)
    left, right = [node[1:][near]], [node[:-1][near]]
    bounds = _bounds(task)
    done = np.add.reduceat(np.append(near, False).astype(int), bounds[:-1]) if len(task) else near
    for k in np.flatnonzero((np.diff(bounds) > 2) & (done < np.diff(bounds) - 1)):
        members = np.arange(bounds[k], bounds[k + 1])
        a, b = search(members, lambda i, rest: estimate(signature[i], signature[rest]) >= least)
        left.append(node[a])
        right.append(node[b])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def search(members: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the graph that ``linked(member, others)`` tells, asking only about members not yet reached."""
    left, right, rest = [], [], members
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            i = front.pop()
            hit = linked(i, rest)
            found = rest[hit]
            left.append(np.full(len(found), i))
            right.append(found)
            front.extend(found.tolist())
            rest = rest[~hit]
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _true_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links whose full sets reach the threshold, enough of them to hold each component together."""
    rows = rows.combine_chunks()
    node, task = rows["node"].to_numpy(), rows["task"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows["shingles"]]
    left, right, bounds = [np.empty(0, np.int64)], [np.empty(0, np.int64)], _bounds(task)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        a, b = search(np.arange(high - low), _Overlap(sets[low:high], percent))
        left.append(node[low + a])
        right.append(node[low + b])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


class _Overlap:
    """Which sets share enough with a given one, by an index from shingles to sets that shrinks with the search."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self._sets, self._percent = sets, percent
        self._sizes = np.array([len(s) for s in sets])
        self._index(np.arange(len(sets)))

    def _index(self, members: np.ndarray) -> None:
        values = np.concatenate([self._sets[i] for i in members])
        order = np.argsort(values, kind="stable")
        self._values, self._owners, self._indexed = values[order], np.repeat(members, self._sizes[members])[order], len(members)

    def __call__(self, i: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) * 2 < self._indexed:
            self._index(rest)
        low, high = (np.searchsorted(self._values, self._sets[i], side) for side in ("left", "right"))
        n = high - low
        each = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
        shared = np.bincount(self._owners[each], minlength=len(self._sets))[rest]
        return 100 * shared >= self._percent * (self._sizes[i] + self._sizes[rest] - shared)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5, margin: float = 0.2, bucket: int = 20_000, mass: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or over others.

    Returns one row per document: the key, ``n_shingles``, ``component_id`` (smallest key of its group)
    and ``kept`` (it is that one). Texts without words (or null) and rows without a key stand alone.
    Whole texts count, A-Z as a-z; a text of fewer than ``width`` words is one shingle. Rows that
    repeat a key are told apart by their texts. ``bucket`` rows or ``mass`` shingles are the most that one
    task compares at once; larger groups take more tasks.
    """
    sign = F.arrow_udf(lambda texts: _sign(texts, width), f"struct<{_SIGNATURE.replace(' ', ': ').replace(',: ', ', ')}>")
    signed = docs.select(F.col(key).alias("key"), sign(F.col(text)).alias("s")).select("key", "s.*").checkpoint()
    classes = signed.filter(F.col("digest").isNotNull() & F.col("key").isNotNull()).groupBy(F.col("digest").alias("node")).agg(
        F.min("key").alias("first_key"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))

    buckets = classes.select("node", "signature", F.explode("bands").alias("band"))
    loose = by_task(spread(buckets, "band", "node", F.lit(1), bucket).select("node", "signature", "task"), lambda t: _loose_links(t, percent / 100 - margin), "a long, b long")
    groups = components(loose)

    wanted = groups.join(classes.select("node", "first_key", "n"), "node").checkpoint()
    texts = docs.select(F.col(key).alias("first_key"), F.col(text).alias("text")).join(wanted.select("first_key").distinct(), "first_key", "left_semi")
    sets = texts.select("text").mapInArrow(lambda batches: _sets(batches, width), "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    dealt = sets.join(spread(wanted, "component", "node", F.col("n"), mass).select("node", "task"), "node")
    linked = components(by_task(dealt, lambda t: _true_links(t, percent), "a long, b long"))

    named = classes.select("node", "first_key").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = named.join(least, "component").select(F.col("node").alias("digest"), "component_id")
    return signed.select("key", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, the one with the smallest key, and all that stand alone; columns stay as they are.

    Rows that repeat both key and text count as one document, rows that repeat only the key as several.
    """
    mark = F.xxhash64(text).alias("text_mark")
    document = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), mark)).alias("document")
    found = near_duplicates(docs.select(document, F.col(text).alias("text")), "document", "text", **options)
    dropped = found.filter(~F.col("kept")).select("document").distinct()
    rows = docs.select(F.struct("*").alias("row"), document, mark)
    return rows.join(dropped, "document", "left_anti").dropDuplicates(["document", "text_mark"]).select("row.*")
