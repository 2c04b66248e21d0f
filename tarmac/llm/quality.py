"""A quality classifier trained on few labels by two views that teach each other.

One view sees a text's content (which kinds of characters follow each other, how much repeats),
the other what is known about the page: its source, language and length. Each trains a logistic
model on the labelled rows; over some rounds each goes through all unlabelled rows and labels those
that it is sure of for the other. In the end both are calibrated together on labelled rows kept aside.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import labelled_sample, stored

#: Kinds of bytes: other, lower case, upper case, digit, space, line break, sentence sign, sign, part of a longer character.
_KINDS = np.full(256, 7, dtype=np.uint8)
for _kind, _bytes in enumerate((b"\x00", range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:'\"?-()", (), range(128, 256))):
    _KINDS[list(_bytes)] = _kind
_N = 9
_PAGE = 64


def content_features(text: str | None) -> np.ndarray:
    """Shares of the pairs of byte kinds, the share of different words and lines, and the length."""
    out = np.zeros(_N * _N + 4)
    if not text:
        return out
    kinds = _KINDS[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(_N) + kinds[1:], minlength=_N * _N)
    out[:_N * _N] = np.sqrt(pairs / max(1, len(kinds) - 1))
    words, lines = text.split(), text.split("\n")
    out[-4] = len(set(words)) / max(1, len(words))
    out[-3] = len(set(lines)) / len(lines)
    out[-2] = np.log1p(len(words)) / 10
    out[-1] = min(1.0, len(text) / max(1, len(words)) / 20)
    return out


def page_features(values: tuple) -> np.ndarray:
    """Hashed page metadata; numbers count by their magnitude."""
    out = np.zeros(_PAGE)
    for place, value in enumerate(values):
        if isinstance(value, int | float):
            value = int(np.log2(abs(value) + 1)) if np.isfinite(value) else None
        out[zlib.crc32(f"{place}={value}".encode("utf-8", "replace")) % _PAGE] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 15) -> np.ndarray:
    """Ridge logistic regression by Newton steps, classes weighing the same; the last weight is the constant."""
    a = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    b = np.zeros(a.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        h = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(b))
        b += np.linalg.solve(h, a.T @ (weight * (y - p)) - ridge * b)
    return b


def log_odds(x: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.clip(x @ b[:-1] + b[-1], -30, 30)


@dataclass
class QualityModel:
    """Weights of both views, and how their log-odds combine."""

    columns: list[str]
    content: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = np.column_stack([log_odds(content, self.content), log_odds(page, self.page)])
        return 1 / (1 + np.exp(-log_odds(views, self.both)))


def _views(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The content's and the page's part of joined features."""
    return rows[:, :-_PAGE], rows[:, -_PAGE:]


def _surely_labelled(pool: DataFrame, weights: list[np.ndarray], size: int, seed: int, sure: float = 2.0) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, rows of the pool that it is sure of (log-odds beyond ``sure``) and their labels.

    Every row is scored. About ``size`` of the sure rows of each label are drawn by their keys' hashes.
    """
    @F.arrow_udf("array<double>")
    def odds(features: pa.Array) -> pa.Array:
        views = _views(features.flatten().to_numpy().reshape(len(features), -1))
        both = np.column_stack([log_odds(x, w) for x, w in zip(views, weights, strict=True)])
        return pa.array(list(both), pa.list_(pa.float64()))

    once = odds.asNondeterministic()  # else Spark scores each row a second time for the filter below
    scored = pool.select("features", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)).alias("draw"), once("features").alias("odds"))
    sides = [side for view in (0, 1) for side in (F.col("odds")[view] < -sure, F.col("odds")[view] > sure)]
    counts = scored.agg(*[F.count_if(side) for side in sides]).first()
    drawn = F.array(*[side & (F.col("draw") * n < size << 30) for side, n in zip(sides, counts, strict=True)])
    got = scored.select("features", drawn.alias("drawn")).filter(F.array_contains("drawn", True)).collect()
    out = []
    for view in (0, 1):
        rows = [(r[0], label) for r in got for label in (0, 1) if r[1][2 * view + label]]
        out.append((np.array([x for x, _ in rows]).reshape(len(rows), sum(map(len, weights)) - 2), np.array([y for _, y in rows], dtype=int)))
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", columns: tuple[str, ...] = ("source", "lang", "n_chars"), sample: int = 2000, exchanged: int = 500, rounds: int = 4) -> QualityModel | None:
    """Learn from ``labels`` (key and ``quality``, 1 for good) and the documents' own texts and metadata.

    Fits on at most ``sample`` labelled rows of each label. In each of the ``rounds`` both views score every
    unlabelled row, and each learns from about ``exchanged`` rows of each label that the other is sure of.
    None if the labels lack one of the two classes.
    """
    @F.arrow_udf("array<float>")
    def features(texts: pa.Array, *pages: pa.Array) -> pa.Array:
        rows = zip(texts, zip(*(p.to_pylist() for p in pages), strict=True), strict=True)
        return pa.array([np.concatenate([content_features(t.as_py()), page_features(page)]) for t, page in rows], pa.list_(pa.float32()))

    known = labels.filter(F.col("quality").isin(0, 1)).groupBy(key).agg(F.max("quality").alias("known_quality"))
    chosen = labelled_sample(docs.select(key, "text", *columns), docs.select(key).distinct().join(known, key), key, "known_quality", sample)
    got = chosen.select(features("text", *columns), "known_quality", F.xxhash64(key).alias("h")).orderBy("h").limit(2 * sample).collect()
    x, y = np.array([r[0] for r in got]), np.array([r[1] for r in got], dtype=int)
    aside = np.arange(len(y)) % 4 == 0
    if not {0, 1} <= set(y[~aside].tolist()):
        return None
    rows = docs.select(F.col(key).alias("key"), features("text", *columns).alias("features"))
    pool = stored(rows.join(known.select(F.col(key).alias("key")), "key", "left_anti"), "quality")
    weights = [fit_logistic(view, y[~aside]) for view in _views(x[~aside])]
    for n in range(rounds):
        lessons = reversed(_surely_labelled(pool, weights, exchanged, n))  # each view learns from the other
        weights = [
            fit_logistic(np.concatenate([own, _views(more)[view]]), np.concatenate([y[~aside], label]))
            for view, (own, (more, label)) in enumerate(zip(_views(x[~aside]), lessons, strict=True))
        ]
    odds = np.column_stack([log_odds(view, w) for view, w in zip(_views(x[aside]), weights, strict=True)])
    return QualityModel(list(columns), *weights, fit_logistic(odds, y[aside], ridge=1e-4))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to every row, from its whole text and its metadata.

    Nulls are allowed in every column; an empty text scores as one. Without a model every row scores 1.
    ``quality`` is replaced.
    """
    if model is None:
        return docs.withColumn("quality", F.lit(1.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array, *pages: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        content = np.array([content_features(t.as_py()) for t in texts])
        page = np.array([page_features(v) for v in zip(*(p.to_pylist() for p in pages), strict=True)])
        return pa.array(model.score(content, page))

    return docs.withColumn("quality", score(F.col(text), *[F.col(c) for c in model.columns]))
