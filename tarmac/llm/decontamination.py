"""Finding benchmark passages inside documents, exact or slightly edited.

A passage of m bytes with at most k edits still shares at least m - q + 1 - k*q of its q-grams
with the document (the q-gram lemma), all of them on neighbouring diagonals (position in the
document less position in the passage). So each document's q-grams are looked up among those of
all passages, matches are counted in overlapping bands of diagonals, and only bands that reach
the bound are aligned. Bands that share bytes of the document are aligned together, so a repetitive
document is gone through once for a passage. Passages of fewer than q bytes have no q-gram; they are
looked up whole, as words of their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_PAIRS = 1 << 22


def folded(text: str) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and white space as spaces."""
    return _FOLD[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]


def grams(raw: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    if len(raw) < Q:
        return np.empty(0, dtype=np.uint64)
    return np.ndarray((len(raw) - Q + 1,), dtype="<u8", buffer=np.ascontiguousarray(raw), strides=(1,))


@dataclass
class PassageIndex:
    """The q-grams of a set of passages and each passage's edit budget."""

    ids: np.ndarray
    texts: list[bytes]
    budget: np.ndarray
    least: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    places: np.ndarray
    short: dict[bytes, list[int]]

    @classmethod
    def of(cls, passages: list[tuple[int, str]], edits: float) -> PassageIndex:
        """Index (id, text) pairs; empty passages are left out."""
        raw, short = [], {}
        for i, text in passages:
            r = folded(text)
            if len(r) >= Q:
                raw.append((i, r))
            elif r.tobytes().strip():
                short.setdefault(r.tobytes(), []).append(i)
        sizes = np.array([len(r) for _, r in raw], dtype=np.int64)
        budget = np.minimum((sizes * edits).astype(np.int64), (sizes - Q) // Q)
        codes = np.concatenate([np.empty(0, np.uint64), *(grams(r) for _, r in raw)])
        items = np.repeat(np.arange(len(raw)), sizes - Q + 1)
        places = np.concatenate([np.empty(0, np.int64), *(np.arange(n - Q + 1) for n in sizes)]).astype(np.int64)
        order = np.argsort(codes, kind="stable")
        different, starts = np.unique(codes[order], return_index=True)
        return cls(
            np.array([i for i, _ in raw], dtype=np.int64), [r.tobytes() for _, r in raw], budget, sizes - Q + 1 - budget * Q,
            different, np.append(starts, len(codes)), items[order], places[order], short,
        )

    def filter(self) -> np.ndarray:
        """A table that tells at once that most q-grams are in no passage."""
        table = np.zeros(1 << 20, dtype=bool)
        table[(self.codes * _PRIME) >> np.uint64(44)] = True
        return table

    def find(self, text: str, table: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(passage id, start, end, edits) of each passage found, in characters of the text."""
        raw = folded(text)
        whole = raw.tobytes()
        found = self._short_passages(raw)
        for i, low, high in self._regions(raw, table):
            found += [(int(self.ids[i]), low + s, low + e, n) for s, e, n in align(self.texts[i], whole[low:high], int(self.budget[i]))]
        if not found:
            return []
        before = np.append(0, np.cumsum((raw & 0xC0) != 0x80))  # characters begun before each byte
        return sorted((i, int(before[s + 1]) - 1, int(before[e]), n) for i, s, e, n in found)

    def _short_passages(self, raw: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Places of the passages without a q-gram, where they don't begin or end inside a word."""
        found = []
        padded = grams(np.append(raw, np.zeros(Q - 1, np.uint8))) if self.short else None
        inside = np.concatenate(([False], _WORD[raw[1:]] & _WORD[raw[:-1]], [False])) if len(raw) else None
        for size in sorted({len(p) for p in self.short}) if len(raw) else ():
            known = np.array([int.from_bytes(p, "little") for p in self.short if len(p) == size], dtype=np.uint64)
            at = np.flatnonzero(np.isin(padded & np.uint64((1 << 8 * size) - 1), known))
            at = at[at + size <= len(raw)]
            for start in at[~inside[at] & ~inside[at + size]].tolist():
                found += [(i, start, start + size, 0) for i in self.short[raw[start:start + size].tobytes()]]
        return found

    def _regions(self, raw: np.ndarray, table: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, start, end) of the parts of a text that share enough q-grams with a passage; those of one passage lie apart."""
        codes = grams(raw)
        at = np.flatnonzero(table[(codes * _PRIME) >> np.uint64(44)])
        if not len(self.ids) or len(at) < self.least.min():
            return []
        spot = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[spot] == codes[at]
        keys, counts = self._bands(at[same], spot[same])
        following = np.append(np.where(np.diff(keys) == 1, counts[1:], 0), 0)
        regions: list[tuple[int, int, int]] = []
        for key in keys[counts + following >= self.least[keys >> 40]].tolist():
            i, cell = key >> 40, (key & ((1 << 40) - 1)) - (1 << 32)
            k = int(self.budget[i])
            low, high = max(0, cell * (k + 1) - k), min(len(raw), (cell + 2) * (k + 1) + len(self.texts[i]) + k)
            if regions and regions[-1][0] == i and low <= regions[-1][2]:
                regions[-1] = (i, regions[-1][1], high)
            else:
                regions.append((i, low, high))
        return regions

    def _bands(self, at: np.ndarray, spot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals, as passage and place, with their numbers of shared q-grams; some million matches are held at a time."""
        sizes = self.starts[spot + 1] - self.starts[spot]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS)) + 1
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, s, n in zip(*(np.split(x, cuts) for x in (at, spot, sizes)), strict=True):
            each = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.starts[s], n)
            item = self.items[each]
            # a passage may begin before the text does
            cell = (np.repeat(a, n) - self.places[each]) // (self.budget[item] + 1) + (1 << 32)
            found = np.unique(item << 40 | cell, return_counts=True)
            keys.append(found[0])
            counts.append(found[1])
        different, which = np.unique(np.concatenate(keys), return_inverse=True)
        return different, np.bincount(which, np.concatenate(counts), len(different)).astype(np.int64)


def align(passage: bytes, region: bytes, budget: int) -> list[tuple[int, int, int]]:
    """Places of the passage in the region with at most ``budget`` edits: (start, end, edits).

    Of places that overlap by more than the budget, the one with the fewest edits counts, then the first.
    """
    edits = np.array(_edits_at_ends(passage, region))
    ends = np.flatnonzero(edits <= budget)
    apart = len(passage) - budget
    taken = np.zeros(len(region) + 1, dtype=bool)
    found = []
    for end in ends[np.argsort(edits[ends], kind="stable")].tolist():
        if taken[end]:
            continue
        taken[max(0, end - apart + 1):end + apart] = True
        start = end - len(passage)
        if edits[end]:
            band = region[max(0, start - budget):end]  # the passage can't begin before it
            start = end - int(np.argmin(_edits_at_ends(passage[::-1], band[::-1], anchored=True)))
        found.append((start, end, int(edits[end])))
    return found


def _edits_at_ends(passage: bytes, region: bytes, anchored: bool = False) -> list[int]:
    """Fewest edits between the passage and a part of the region that ends after 0, 1, 2... bytes.

    The part begins anywhere, or with the region if ``anchored``. Neighbouring cells of the alignment differ by
    at most one, so a column is kept as two numbers whose bits say where it rises and where it falls.
    """
    letters = np.frombuffer(passage, np.uint8)
    where = {c: int.from_bytes(np.packbits(letters == c, bitorder="little").tobytes(), "little") for c in set(passage)}
    full, top = (1 << len(passage)) - 1, 1 << len(passage) - 1
    rises, falls, edits = full, 0, len(passage)
    out = [edits]
    for c in region:
        equal = where.get(c, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (full & ~(level | rises)), rises & level
        edits += (up >= top) - (down >= top)
        up, down = (up << 1 | anchored) & full, down << 1 & full
        equal |= falls
        rises, falls = down | (full & ~(equal | up)), up & equal
        out.append(edits)
    return out


def find_passages(docs: DataFrame, passages: DataFrame, text: str = "text", edits: float = 0.08, block: int = 1_000_000) -> DataFrame:
    """Add ``passages``: each benchmark passage found in the row's whole text, with its place and edits.

    ``passages`` has ``item_id`` and ``text``. Up to ``edits`` of a passage's bytes may be changed.
    Passages are sent to the tasks in blocks of about ``block`` characters, one pass over the
    documents for each, so any number of them is covered. Null and empty texts hold none, and null or
    empty passages are ignored. Passages of fewer than 8 bytes count as whole words only. A column ``passages`` is replaced.
    """
    usable = passages.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block))
    found = []
    for n in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect()
        found.append(_finder(PassageIndex.of([tuple(r) for r in rows], edits))(F.col(text)))
    return docs.withColumn("passages", F.concat(*found))


def _finder(index: PassageIndex):
    @F.arrow_udf("array<struct<item_id: bigint, start: int, end: int, edits: int>>")
    def find(texts: pa.Array) -> pa.Array:
        table = index.filter()
        names = ("item_id", "start", "end", "edits")
        found = [[dict(zip(names, x, strict=True)) for x in index.find(t.as_py() or "", table)] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])))

    return find


def without_passages(docs: DataFrame, passages: DataFrame, **options) -> DataFrame:
    """The documents that hold none of the passages, with their own columns."""
    marked = find_passages(docs.select(F.struct("*").alias("row"), F.col(f"`{options.pop('text', 'text')}`").alias("text")), passages, **options)
    return marked.filter(F.size("passages") == 0).select("row.*")
