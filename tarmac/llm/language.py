"""Language identification as a mixture: which languages a text is written in, and how much of each.

Each language is a table of letter-trigram likelihoods. For one text, expectation-maximisation
estimates the share of every language; then the set of languages is chosen by likelihood with
a penalty for each further language, so that short texts aren't split on thin evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import bounded_sample, free_name

BUCKETS = 1 << 15
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)], dtype=bool)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed trigram occurs (word edges included); None if the text has no letter."""
    if not text:
        return None
    total = None
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(f" {text[at:at + _PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        keep = _letters()[codes]
        if not keep.any():
            continue
        codes = np.where(keep, codes, np.uint32(0))
        grams = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts = np.bincount(grams[keep[1:-1]] >> np.uint32(17), minlength=BUCKETS)
        total = counts if total is None else total + counts
    return total


@dataclass
class LanguageModel:
    """Trigram likelihoods, one column for each of ``languages``."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, counts: np.ndarray, penalty: float = 3.0, rounds: int = 12) -> dict[str, float]:
        """The languages of a text with their shares, largest first."""
        at = np.flatnonzero(counts)
        n, p = counts[at].astype(float), self.likelihood[at]
        share, _ = _maximise(n, p, rounds)
        order = np.argsort(-share, kind="stable")
        single = n @ np.log(p)
        order = np.concatenate(([int(np.argmax(single))], order[order != int(np.argmax(single))]))
        best, chosen = single[order[0]], (order[:1], np.ones(1))
        cost = penalty * np.log(n.sum() + 1)
        for k in range(2, len(order) + 1):
            share, fit = _maximise(n, p[:, order[:k]], rounds)
            if fit - cost * (k - 1) <= best:
                break
            best, chosen = fit - cost * (k - 1), (order[:k], share)
        ranked = sorted(zip(chosen[1], chosen[0], strict=True), key=lambda x: (-x[0], x[1]))
        return {self.languages[i]: float(s) for s, i in ranked}

    def confidence(self, counts: np.ndarray, language: str) -> float:
        """How far ``language`` beats the next best one as the only language, per posterior odds."""
        at = np.flatnonzero(counts)
        fit = counts[at] @ np.log(self.likelihood[at])
        fit = np.exp(np.clip((fit - fit.max()) / max(1.0, np.sqrt(counts.sum())), -50, 0))
        return float(fit[self.languages.index(language)] / fit.sum())


def _maximise(n: np.ndarray, p: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Shares that maximise the mixture's likelihood, and its logarithm."""
    share = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(rounds):
        share = share * ((n / (p @ share)) @ p) / n.sum()
    return share, float(n @ np.log(p @ share))


def learn_languages(rows: DataFrame, key: str = "doc_id", per_language: int = 300, heaviest: int = 20000, smoothing: float = 0.1) -> LanguageModel:
    """Learn trigram tables from rows with ``text`` and ``lang``.

    Fits on at most ``per_language`` whole texts of each language. A text of more than ``heaviest`` letters
    weighs as much as one of that many, so that one very long text doesn't shape a language by itself.
    """
    @F.arrow_udf("array<struct<gram: int, thousandths: bigint>>")
    def weights(texts: pa.Array) -> pa.Array:
        sizes, grams, found = [0], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for t in texts:
            counts = trigram_counts(t.as_py())
            at = np.flatnonzero(counts) if counts is not None else np.empty(0, np.int64)
            if len(at):
                grams.append(at.astype(np.int32))
                found.append(np.rint(1000 * counts[at] * min(1, heaviest / counts.sum())).astype(np.int64))
            sizes.append(len(at))
        pairs = pa.StructArray.from_arrays([np.concatenate(grams), np.concatenate(found)], ["gram", "thousandths"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pairs)

    sample = bounded_sample(rows.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()), key, "lang", per_language)
    got = sample.select("lang", F.explode(weights("text")).alias("x")).groupBy("lang", "x.gram").agg(F.sum("x.thousandths").alias("n")).toArrow()
    langs, grams, n = np.array(got["lang"].to_pylist(), dtype=object), got["gram"].to_numpy(), got["n"].to_numpy()
    languages = sorted(set(langs))
    likelihood = np.full((BUCKETS, len(languages)), smoothing)
    for place, name in enumerate(languages):
        likelihood[grams[langs == name], place] += n[langs == name] / 1000
    return LanguageModel(languages, likelihood / likelihood.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_shares`` (each language's share) to every row.

    Whole texts are read. A null text, one without letters, or an empty model gives ``und``,
    0 and no shares. Columns of those three names are replaced.
    """
    kept = model

    @F.arrow_udf("struct<lang_pred: string, lang_score: double, lang_shares: map<string, double>>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            counts = trigram_counts(t.as_py()) if kept.languages else None
            if counts is None:
                out.append(("und", 0.0, {}))
                continue
            shares = kept.mixture(counts)
            first = next(iter(shares))
            out.append((first, min(1.0, shares[first]) * kept.confidence(counts, first), shares))
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64()),
             pa.array([list(x[2].items()) for x in out], pa.map_(pa.string(), pa.float64()))],
            ["lang_pred", "lang_score", "lang_shares"],
        )

    found = free_name(docs, "found")
    parts = {n: F.col(f"{found}.{n}") for n in ("lang_pred", "lang_score", "lang_shares")}
    return docs.withColumn(found, predict(F.col(text))).withColumns(parts).drop(found)
