"""Phrases whose words belong together, by best-first growth.

A phrase scores by how much more often it occurs than its parts would meet by chance. However a pair of words goes on, the
longer phrase never scores more than the first word allows: ``1000 * n / f(first word)``. So pairs are ranked first. The last
place of a full ranking tells which pairs may still grow into a phrase as good or better; the places only rise by that, so after
those have grown, the ranking is settled, and longer phrases that start with common words are never counted.

Phrases are counted in three scans over the whole texts: words and pairs, what the open pairs grow into, and whatever else the scores
need. What a scan may count is told by a bit table of bounded size that holds every phrase in question; the few others
that it lets through are counted rightly too, and fall short by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import mix, stored

_END = b"\xff"  # stands between pieces; no UTF-8 text holds it
_BYTES = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + _END * 10)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = 4_000_000
_COUNTED = "lang string, phrase string, f long, left_low long, left_high long, right_low long, right_high long"


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    held = np.empty(len(words), dtype=object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


@dataclass
class PhraseFilter:
    """Bits that are set for every phrase put in, and for few others."""

    bits: np.ndarray

    @staticmethod
    def start(lang: str) -> np.ndarray:
        return _hashes([lang.encode()])

    @classmethod
    def of(cls, phrases: DataFrame, most: int = 1 << 28) -> PhraseFilter:
        """A filter of the (lang, phrase) rows, with 32 bits for each but ``most`` in all."""
        size = 1 << min(most.bit_length() - 1, max(10, (32 * phrases.count()).bit_length()))

        @F.arrow_udf("long")
        def place(langs: pa.Array, rows: pa.Array) -> pa.Array:
            out = []
            for lang, phrase in zip(langs.to_pylist(), rows.to_pylist(), strict=True):
                at = cls.start(lang)
                for word in _hashes(phrase.encode().split(b" ")):
                    at = mix(at * _STEP + word)
                out.append(int(at[0]) & (size - 1))
            return pa.array(out, pa.int64())

        bits = np.zeros(size // 64, dtype=np.uint64)
        held = phrases.select(place("lang", "phrase").alias("at")).groupBy(F.shiftright("at", 6).alias("i")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 AS int)))").alias("b")).toArrow()
        bits[held["i"].to_numpy()] = held["b"].to_numpy().view(np.uint64)
        return cls(bits)

    def holds(self, at: np.ndarray) -> np.ndarray:
        at = at & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _scan(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    """Count phrases in some megabytes of one language at a time."""
    for batch in batches:
        langs, texts = batch.column("lang").dictionary_encode(), batch.column("text")
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(langs.indices.to_numpy() == i)
            size = np.cumsum(pc.binary_length(texts.take(pa.array(own))).to_numpy()) // _LETTERS
            for part in np.split(own, np.flatnonzero(np.diff(size)) + 1):
                yield from _count(lang, texts.take(pa.array(part)).to_pylist(), **options)


def _count(lang: str, texts: list[str], lengths: Sequence[int], begins: PhraseFilter | None = None, begin: int = 0, bits: int = 64) -> Iterator[pa.RecordBatch]:
    raw = _END.join([b"", *(t.encode("utf-8", "surrogatepass") for t in texts), b""]).lower().translate(_BYTES).replace(_END, b" " + _END + b" ")
    coded = pa.array(raw.split(), pa.binary()).dictionary_encode()
    ids, words = coded.indices.to_numpy(), coded.dictionary
    hashes = _hashes(words.to_numpy(zero_copy_only=False))
    sides = (hashes >> np.uint64(64 - bits) | np.uint64(1)).view(np.int64)
    sides[0] = 0  # the first entry is the end of a piece
    hashes = hashes[ids]
    at = np.flatnonzero(ids)  # where the phrases at hand start
    path = np.repeat(PhraseFilter.start(lang), len(at))
    for length in range(1, max(lengths) + 1):
        on = ids[at + length - 1] != 0
        at = at[on]
        path = mix(path[on] * _STEP + hashes[at + length - 1])
        held = begins.holds(path) if begins and length >= begin and (length == begin or not begin) else np.ones(len(at), dtype=bool)
        if length == begin:
            at, path, held = at[held], path[held], held[held]
        chosen = at[held]
        if length not in lengths or not len(chosen):
            continue
        key = ids[chosen].astype(np.int64)
        for k in range(1, length):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(words) + ids[chosen + k]
        order = np.argsort(key)
        cuts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        chosen = chosen[order]
        phrase = pc.binary_join_element_wise(*[words.take(pa.array(ids[chosen[cuts] + k])) for k in range(length)], b" ").cast(pa.string())
        beside = [f.reduceat(sides[ids[chosen + k]], cuts) for k in (-1, length) for f in (np.minimum, np.maximum)]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(cuts)), phrase, pa.array(np.diff(np.append(cuts, len(chosen)))), *map(pa.array, beside)],
            ["lang", "phrase", "f", "left_low", "left_high", "right_low", "right_high"])


def _counts(docs: DataFrame, **options) -> DataFrame:
    """How often each phrase of ``lengths`` words occurs, with the smallest and largest hash of the words beside it (0 for none).

    The first ``begin`` words (0: the phrase itself) must be in the filter ``begins``. The hashes have ``bits`` bits.
    """
    sides = [f(f"{side}_{name}").alias(f"{side}_{name}") for side in ("left", "right") for name, f in (("low", F.min), ("high", F.max))]
    return docs.mapInArrow(partial(_scan, **options), _COUNTED).groupBy("lang", "phrase").agg(F.sum("f").alias("f"), *sides)


def _words(phrase: str = "phrase") -> Column:
    return F.size(F.split(phrase, " "))


def _alone() -> Column:
    """Whether a phrase has different neighbours on both sides, so that no longer phrase occurs as often."""
    return ~((F.col("left_low") == F.col("left_high")) & (F.col("left_low") != 0) | (F.col("right_low") == F.col("right_high")) & (F.col("right_low") != 0))


def _cuts(phrases: DataFrame, longest: int) -> DataFrame:
    """Every way to cut each phrase in two: after its first ``k`` words into first and rest."""
    split = phrases.withColumn("w", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
    return split.withColumns({"first": F.array_join(F.slice("w", 1, F.col("k")), " "), "rest": F.array_join(F.slice("w", F.col("k") + 1, longest), " ")}).drop("w")


def _score(cuts: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Score phrases (f is their count) by their weakest cut; ties go to the shortest first part."""
    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    exact = "(1000 * (cast(f AS decimal(19, 0)) * cast(n AS decimal(19, 0)))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang").withColumn("score", F.expr(exact))
    return scored.groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x")).select(
        "lang", "phrase", "a", "x.l", "x.r", "n", "x.score")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = 5, limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of each language.

    Returns lang, rank, phrase, a (its count), l and r (the counts of both parts at its weakest cut), n (all words of the language)
    and score = floor(1000 * a * n / (l * r)); equal scores by larger count, then by phrase in byte order. A-Z count as a-z.
    Phrases have 2 to ``longest`` (at least 3) words between two of ``. , ; : ! ?`` or line breaks and occur ``least`` times or more. One that
    only ever occurs inside the same longer phrase is left out. Texts without a language are 'und'; null texts hold no words.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).filter("text is not null")
    counted = _counts(docs, lengths=[1, 2], bits=16)
    # all words make up n; of the pairs only the frequent ones are kept
    short = stored(counted.filter((F.col("f") >= least) | ~F.contains("phrase", F.lit(" "))), "short")
    single = ~F.contains("phrase", F.lit(" "))
    totals = stored(short.filter(single).groupBy("lang").agg(F.sum("f").alias("n")), "totals")
    short = short.filter(F.col("f") >= least)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")

    # hashes of 16 bits may take different neighbours for one, never one for two: pairs that look alone are
    pairs = stored(_score(_cuts(short.filter(~single), longest), short.select("lang", "phrase", "f"), totals).join(short.filter(~single).select("lang", "phrase", _alone().alias("alone")), ["lang", "phrase"]), "pairs")
    last = pairs.filter("alone").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == limit).select("lang", F.col("score").alias("last"))
    hopeful = pairs.join(last, "lang", "left").withColumn("last", F.coalesce("last", F.lit(0)))
    growing = hopeful.filter(F.expr("(1000 * cast(n AS decimal(19, 0))) div l") >= F.col("last")).select("lang", "phrase")
    longer = stored(_counts(docs, lengths=range(3, longest + 1), begins=PhraseFilter.of(growing), begin=2, bits=1).filter(F.col("f") >= least).select("lang", "phrase"), "longer")

    rests = _cuts(longer, longest).select("lang", F.explode(F.array("first", "rest")).alias("phrase")).filter(_words() > 2)
    wanted = stored(hopeful.filter("score >= last").select("lang", "phrase").union(longer).union(rests).distinct(), "wanted")
    exact = stored(_counts(docs, lengths=range(2, longest + 1), begins=PhraseFilter.of(wanted)), "counts")
    found = exact.join(wanted, ["lang", "phrase"], "left_semi").filter((F.col("f") >= least) & ((_words() == longest) | _alone()))
    counts = short.select("lang", "phrase", "f").unionByName(exact.filter(_words() > 2).select("lang", "phrase", "f"))
    ranked = _score(_cuts(found.select("lang", "phrase", "f"), longest), counts, totals).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
