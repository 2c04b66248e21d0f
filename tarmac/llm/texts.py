"""Helpers shared by the text operators: bounded samples, hold-out rows and word hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import fresh_folder

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def held_out(key: str = "doc_id") -> Column:
    """True for the third of all rows that no model may learn from, chosen by the key's checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, by: str, size: int, seed: int = 0) -> DataFrame:
    """At most ``size`` rows for each value of ``by``, the same ones on every run.

    Those whose seeded key hash is smallest are taken. Only hashes and classes take part in
    the choice, so wide columns are read once, for the rows chosen. ``by`` must have few values.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    slim = rows.select(F.col(by).alias("by"), order.alias("h"))
    values = [r[0] for r in slim.select("by").filter(F.col("by").isNotNull()).distinct().collect()]
    chosen, total = F.lit(False), 0
    for value in values:
        cut = slim.filter(F.col("by") == F.lit(value)).orderBy("h").limit(size).agg(F.max("h"), F.count("*")).first()
        chosen, total = chosen | ((F.col(by) == F.lit(value)) & (order <= F.lit(cut[0]))), total + cut[1]
    return rows.filter(chosen).limit(total)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """Rows of ``docs`` with their ``label``, for at most ``size`` keys of each label; a key that repeats brings all its rows.

    ``labels`` holds one row for each key of ``docs`` that may be chosen. Only the chosen keys, as few as the
    sample, are sent to where the documents are read, so no text is shuffled.
    """
    return docs.join(F.broadcast(bounded_sample(labels.select(key, label), key, label, size)), key)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from every column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back, so that later steps don't depend on how it was made."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijective finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    powers = np.cumprod(np.full(1 << 16, 0x5851F42D4C957F2D, dtype=np.uint64))
    return values, powers


_VALUES, _POWERS = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, with A-Z read as a-z."""
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    letters = ~_SPACE[raw]
    starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    at = _offsets(starts, len(raw))
    values = np.where(letters, _VALUES[raw] * _POWERS[at & 0xFFFF], np.uint64(0))
    return mix(np.add.reduceat(values, starts))


def _offsets(starts: np.ndarray, size: int) -> np.ndarray:
    """Each byte's distance from the start of its word; bytes before the first word count from 0."""
    base = np.zeros(size, dtype=np.int64)
    base[starts] = np.diff(starts, prepend=0)
    return np.arange(size) - np.cumsum(base)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words.

    A shorter text is one run; a text without words (or null) has none.
    """
    words = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    out = np.full(runs, len(words) if len(words) < width else width, dtype=np.uint64)
    for k in range(min(width, len(words))):
        out = mix(out * _GOLDEN + words[k:k + runs])
    return np.unique(out)
