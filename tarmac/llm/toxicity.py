"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, and
digits or signs standing for letters (``1d10t``) back to letters. One Aho-Corasick pass finds
every lexicon term that begins a word; terms inside an exception phrase don't count. The
weights found are summed, normalised by the text's length and turned into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import free_name, labelled_sample, stored

#: Look-alike letters of Cyrillic and Greek, each above the Latin letter that it imitates.
_LOOKALIKES = "авекморстухіјѕԁɡһαβεικνορτυχ"
_IMITATED = "abekmopctyxijsdghabeiknoptux"
#: Digits and signs, each above the letter that it stands for inside a word.
_SIGNS = "013457@$"
_LETTERS = "oieastas"
_FOLD = str.maketrans(_LOOKALIKES + _SIGNS, _IMITATED + _LETTERS)
_BREAKS = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c.,;:!?\"'()[]{}<>|/\\*#%&=+~`-_"})


def fold(text: str) -> str:
    """The text as the lexicon sees it: folded words, one space before each."""
    return " " + " ".join(text.lower().translate(_BREAKS).translate(_FOLD).split()) + " "


@dataclass
class Lexicon:
    """Terms (word beginnings, or whole words if they end in a space) with weights, and exception phrases.

    ``intercept``, ``total`` and ``density`` turn the summed weight and the weight per 100
    words into a log-odds.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    intercept: float = -3.0
    total: float = 1.0
    density: float = 1.0

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def weigh(matcher: ahocorasick.Automaton, text: str | None) -> tuple[float, float, int]:
    """Summed weight, weight per 100 words and number of the terms in one text.

    Where several terms begin at one place, the heaviest counts. Exception phrases blank out the terms they cover.
    """
    folded = fold(text) if text else " "
    if not len(matcher):
        return 0.0, 0.0, 0
    at: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight) in matcher.iter(folded):
        if weight is None:
            spared.append((end - size + 1, end))
        else:
            start = end - size + 1
            at[start] = max(weight, at.get(start, 0.0))
    if spared:
        covered = np.zeros(len(folded), dtype=bool)
        for a, b in spared:
            covered[a:b] = True
        at = {k: w for k, w in at.items() if not covered[k]}
    weight = sum(at.values())
    return weight, 100 * weight / max(1, folded.count(" ") - 1), len(at)


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", per_class: int = 1500, least: int = 8) -> Lexicon:
    """Learn terms, exceptions and calibration from documents and their ``labels`` (key and ``toxic``, 1 or 0).

    Fits on at most ``per_class`` whole texts of each label; terms need ``least`` different word pairs in
    toxic ones. Texts are counted where they lie, only terms and weights are gathered. Without toxic rows
    the lexicon is empty.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").alias("toxic"))
    known = docs.select(key).distinct().join(known, key)
    sample = labelled_sample(docs.select(key, "text"), known, key, "toxic", per_class).filter(F.col("text").isNotNull())
    sample = stored(sample.select("text", F.col("toxic").cast("int").alias("toxic")).distinct(), "toxicity")
    texts = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if not texts.get(1):
        return Lexicon({})
    weights = _choose_terms(sample, texts[1], texts.get(0, 0), least)
    lexicon = Lexicon(weights, _choose_exceptions(sample, weights))

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        matcher = lexicon.matcher()
        return pa.array([list(weigh(matcher, t.as_py())[:2]) for t in texts], pa.list_(pa.float64()))

    got = sample.select(found("text"), "toxic").collect()
    lexicon.intercept, lexicon.total, lexicon.density = _calibrate(np.log1p(np.array([r[0] for r in got])), np.array([float(r[1]) for r in got]))
    return lexicon


def _counted(rows: DataFrame, name: str) -> DataFrame:
    """``hits`` and ``misses``: how many rows with each value of ``name`` come from toxic and from clean texts."""
    return rows.groupBy(name).agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"))


def _choose_terms(sample: DataFrame, toxic: int, clean: int, least: int) -> dict[str, float]:
    """Terms far more frequent in toxic texts than in clean ones: words (ending in a space) and beginnings of four letters or more.

    A term's support is the number of different word pairs that it ends, so that words of a text
    with many near copies don't qualify. Of a word and its beginnings one form is kept.
    """
    @F.arrow_udf("array<string>")
    def pairs(texts: pa.Array) -> pa.Array:
        split = (fold(t.as_py()).split() for t in texts)
        return pa.array([sorted({f"{a} {b}" for a, b in zip(["", *words], words, strict=False)}) for words in split], pa.list_(pa.string()))

    word = sample.select("toxic", F.explode(pairs("text")).alias("pair")).distinct().select("toxic", F.substring_index("pair", " ", -1).alias("word"))
    size = F.length("word")
    whole = F.when(size > 2, F.array(F.concat("word", F.lit(" ")))).otherwise(F.array().cast("array<string>"))
    begun = F.when(size >= 4, F.transform(F.sequence(F.lit(4), F.least(size, F.lit(12))), lambda n: F.substring("word", F.lit(1), n))).otherwise(F.array().cast("array<string>"))
    terms = _counted(word.select("toxic", F.explode(F.concat(whole, begun)).alias("term")), "term")
    odds, hits = {}, {}
    for t, n, misses in terms.filter((F.col("hits") >= least) & (F.col("misses") * 20 <= F.col("hits"))).collect():
        odds[t] = math.log((n + 0.5) / (toxic + 1)) - math.log((misses + 0.5) / (clean + 1))
        hits[t] = n
    chosen: dict[str, float] = {}
    for t in sorted((t for t, w in odds.items() if w > 2.5), key=lambda t: (-hits[t] * odds[t], -len(t), t)):
        if not any(t.startswith(c) or c.startswith(t) for c in chosen):
            chosen[t] = odds[t]
    return chosen


def _choose_exceptions(sample: DataFrame, weights: dict[str, float]) -> list[str]:
    """Phrases of a term's word and a neighbour that clean texts use and toxic ones don't."""
    def phrases(text: str) -> list[str]:
        words, found = fold(text).split(), set()
        for i, w in enumerate(words):
            if f"{w} " in weights or any(w[:n] in weights for n in range(4, len(w) + 1)):
                found |= {" ".join(words[max(0, i - 1):i + 1]), " ".join(words[i:i + 2])} - {w}
        return sorted(found)

    found = F.arrow_udf(lambda texts: pa.array([phrases(t.as_py()) for t in texts], pa.list_(pa.string())), "array<string>")
    counts = _counted(sample.select("toxic", F.explode(found("text")).alias("phrase")), "phrase")
    return sorted(r[0] for r in counts.filter("misses >= 3 AND hits = 0").select("phrase").collect())


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.02, rounds: int = 25) -> tuple[float, float, float]:
    """Ridge logistic regression by Newton steps; classes weigh the same."""
    a = np.column_stack([np.ones(len(x)), x])
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    b = np.zeros(3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        h = (a * (weight * p * (1 - p) + 1e-9)[:, None]).T @ a + ridge * len(y) * np.diag([1e-6, 0.01, 0.01])
        b += np.linalg.solve(h, a.T @ (weight * (y - p)) - ridge * len(y) * np.array([0, 0.01, 0.01]) * b)
    return tuple(float(v) for v in b)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``toxic_weight`` and ``toxic_terms`` to every row, reading whole texts.

    Null and empty texts score as texts without a term. Columns of those three names are replaced.
    """
    kept = lexicon

    @F.arrow_udf("struct<toxicity: double, toxic_weight: double, toxic_terms: int>")
    def scores(texts: pa.Array) -> pa.Array:
        matcher = kept.matcher()
        found = np.array([weigh(matcher, t.as_py()) for t in texts], dtype=float).reshape(-1, 3)
        x = np.log1p(found[:, :2])
        odds = kept.intercept + x @ np.array([kept.total, kept.density])
        return pa.StructArray.from_arrays(
            [pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), pa.array(found[:, 0]), pa.array(found[:, 2].astype(np.int32))],
            ["toxicity", "toxic_weight", "toxic_terms"],
        )

    found = free_name(docs, "found")
    parts = {n: F.col(f"{found}.{n}") for n in ("toxicity", "toxic_weight", "toxic_terms")}
    return docs.withColumn(found, scores(F.col(text))).withColumns(parts).drop(found)
