"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them again.

The vocabulary merges pairs of pieces by rank. Its encoding of a text is the one path through
the lattice of matching pieces on which every two neighbours are compatible: encoded together,
they stay as they are. A path's weight is 0 if all its neighbours are compatible and minus
infinity otherwise, so paths combine by maximum and sum.

That makes giant texts parallel. A text is cut into chunks anywhere. The state at a cut is the
piece that spans or ends at it. Each chunk yields a matrix that tells which states at its start
lead to which states at its end; matrices combine associatively, which fixes the state at every
cut; then each chunk traces its own pieces. Short texts are one chunk, and need no matrix.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A run of spaces with the word after it; no piece of a vocabulary reaches from a word into the next run.
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BREAK = re.compile(f"[^{SPACE}](?={SPACE})")
#: Texts encoded at a time, words kept per task and characters split into words at a time; all three only bound memory.
_TEXTS_AT_ONCE = 500
_KEPT_WORDS = 200_000
_AT_ONCE = 500_000


class _Words(dict):
    """Encoded words; a word that is asked for but not there yet is noted in ``new``."""

    new: list[str]

    def __missing__(self, word: str) -> bytes:
        self.new.append(word)
        self[word] = b""
        return b""


class Vocabulary:
    """The pieces of one SentencePiece model file and the encoding of strings by them.

    Strings here are normalised: spaces are written as U+2581 and one stands before the text.
    """

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._model.get_piece_size()
        plain = [i for i in range(size) if not (self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_byte(i) or self._model.is_unused(i))]
        self.pieces = {self._model.id_to_piece(i): i for i in plain}
        self.ranks = {self._model.id_to_piece(i): -self._model.get_score(i) for i in plain}
        self.longest = max(map(len, self.pieces), default=1)
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that reach across words")
        if self.normalise(" a  \u00a0\ufb01\n") != f"{SPACE * 2}a{SPACE * 2}\u00a0\ufb01\n":
            raise ValueError("the vocabulary rewrites texts before encoding them")
        self._byte_ids = {b: i for b in range(256) if self._model.is_byte(i := self._model.piece_to_id(f"<0x{b:02X}>"))}
        texts = {i: p.replace(SPACE, " ").encode() for p, i in self.pieces.items()} | {i: bytes([b]) for b, i in self._byte_ids.items()}
        in_order = [texts.get(i, b"") for i in range(size)]
        self._letters = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self._sizes = np.array([len(t) for t in in_order], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._pairs: dict[tuple[str, str], bool] = {}
        #: Ids of words met before, four bytes each.
        self._words = _Words()

    def forget(self) -> None:
        """Let go of the words and pairs met so far, so that a Python worker kept for other work stays small."""
        self._words.clear()
        self._words.new = []
        self._pairs.clear()

    def normalise(self, text: str) -> str:
        return self._model.normalize(text)

    def _merge(self, text: str) -> list[str]:
        """Merge the lowest-ranked pair, leftmost first, until none is left. For short strings."""
        parts = list(text)
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ranks]
            if not ranked:
                return parts
            _, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when encoded together ('' before the first piece)."""
        key = (left, right)
        known = self._pairs.get(key)
        if known is None:
            known = self._pairs[key] = self._merge(left + right) == ([left, right] if left else [right])
        return known

    def reach(self, text: str, start: int, before: str, stop: int) -> dict[int, str]:
        """For each position up to ``stop``, the last piece of the path that leads there from ``start``."""
        last = {start: before}
        for end in range(start + 1, stop + 1):
            for at in range(max(start, end - self.longest), end):
                previous = last.get(at)
                if previous is None:
                    continue
                piece = text[at:end]
                if (end - at == 1 or piece in self.pieces) and self.compatible(previous, piece):
                    last[end] = piece
                    break
        return last

    @staticmethod
    def trace(last: dict[int, str], start: int, end: int) -> list[str]:
        """The pieces of the path between two positions, walked back from the end."""
        found = []
        while end > start:
            found.append(last[end])
            end -= len(found[-1])
        return found[::-1]

    def ids(self, pieces: list[str]) -> list[int]:
        """Piece ids; a character without a piece becomes its bytes, or the unknown id without byte pieces."""
        out: list[int] = []
        for p in pieces:
            i = self.pieces.get(p)
            if i is not None:
                out.append(i)
            elif self._byte_ids:
                out.extend(self._byte_ids[b] for b in p.encode("utf-8", "replace"))
            else:
                out.append(self._model.unk_id())
        return out

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode normalised strings that begin with a space, taken a few at a time; each different word is encoded once."""
        out: list[np.ndarray] = []
        texts = iter(texts)
        while True:
            split, size = [], 0
            while size < _AT_ONCE and (text := next(texts, None)) is not None:
                split.append(_UNIT.findall(text))
                size += len(text)
            if not split:
                return out
            if len(self._words) > _KEPT_WORDS:
                self._words.clear()
            self._words.new = []
            deque(map(self._words.__getitem__, chain.from_iterable(split)), maxlen=0)
            # the library puts a space before a text, which here is the word's own
            ids = self._model.encode([w[1:].replace(SPACE, " ") for w in self._words.new], num_threads=1)
            self._words.update((w, array("i", i).tobytes()) for w, i in zip(self._words.new, ids, strict=True))
            self._words[SPACE] = array("i", self.ids([SPACE])).tobytes()
            out += [np.frombuffer(b"".join(map(self._words.__getitem__, x)), dtype=np.int32) for x in split]

    def fragment(self, text: str, start: int, before: str, end: int) -> list[int]:
        """Piece ids between two positions of a path, the words between its first and last break looked up."""
        breaks = self.breaks(text, start, end)
        if breaks is None:
            return self.ids(self.trace(self.reach(text, start, before, end), start, end))
        first, last = breaks
        head = self.ids(self.trace(self.reach(text, start, before, first), start, first))
        tail = self.ids(self.trace(self.reach(text, last, "", end), last, end))
        return [*head, *(self.encode([text[first:last]])[0].tolist() if last > first else []), *tail]

    @staticmethod
    def breaks(text: str, start: int, end: int) -> tuple[int, int] | None:
        """The first and last position from ``start`` to ``end`` where a word ends and spaces begin."""
        first = _BREAK.search(text, max(0, start - 1), end + 1)
        if first is None:
            return None
        last = end
        while not (text[last - 1] != SPACE and text[last:last + 1] == SPACE):
            last -= 1
        return first.start() + 1, last

    def states(self, text: str, cut: int) -> list[tuple[int, str]]:
        """Pieces that begin before ``cut`` and end at or after it, as (end, piece)."""
        return [
            (end, text[at:end])
            for at in range(max(0, cut - self.longest), cut)
            for end in range(cut, min(len(text), at + self.longest) + 1)
            if end - at == 1 or text[at:end] in self.pieces
        ]

    def transfer(self, text: str, start: int, end: int, first: bool, final: bool) -> np.ndarray:
        """Which states at ``start`` lead to which states at ``end``, both positions in ``text``."""
        entries = [(start, "")] if first else self.states(text, start)
        exits = [(end, "")] if final else self.states(text, end)
        breaks = self.breaks(text, start, end - 1)
        if breaks is not None:  # every path passes the breaks, so the ends don't depend on each other
            into = np.array([breaks[0] in self.reach(text, at, piece, breaks[0]) for at, piece in entries], dtype=bool)
            last = self.reach(text, breaks[1], "", end)
            return np.outer(into, np.array([self._leads(last, x) for x in exits], dtype=bool))
        out = np.zeros((len(entries), len(exits)), dtype=bool)
        for i, (at, piece) in enumerate(entries):
            last = self.reach(text, at, piece, end) if at <= end else {at: piece}
            out[i] = [(at, piece) == x or (x[0] > at and self._leads(last, x)) or (not x[1] and at == end) for x in exits]
        return out

    def _leads(self, last: dict[int, str], state: tuple[int, str]) -> bool:
        """Whether the paths found lead to a state; a state without a piece is just the position."""
        end, piece = state
        if not piece:
            return end in last
        previous = last.get(end - len(piece))
        return previous is not None and self.compatible(previous, piece)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before it. Ids that stand for no text are skipped."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return ""
        at = np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends + sizes, sizes)
        text = self._letters[at].tobytes().decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", chunk: int = 20_000) -> DataFrame:
    """Add ``piece_ids`` to every row: the vocabulary's encoding of its whole text.

    ``model`` holds the vocabulary file's bytes. Texts of over ``chunk`` characters are encoded by
    several tasks. A null text gives null and an empty one no pieces. ``piece_ids`` is replaced.
    """
    docs = docs.drop("piece_ids")
    size = F.coalesce(F.length(text), F.lit(0))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model)
        try:
            for texts in (batch.slice(at, _TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), _TEXTS_AT_ONCE)):
                found = iter(vocabulary.encode(vocabulary.normalise(t.as_py()) for t in texts.drop_null()))
                yield _lists([next(found) if t.is_valid else None for t in texts])
        finally:
            vocabulary.forget()

    short = docs.filter(size <= chunk).withColumn("piece_ids", encode(F.col(text)))
    return short.unionByName(_encode_giants(docs.filter(size > chunk), model, text, chunk))


def _lists(rows: list) -> pa.Array:
    """An Arrow list array of number arrays, None for null."""
    ends = np.cumsum([0, *(0 if r is None else len(r) for r in rows)]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.int32), *(r for r in rows if r is not None)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32, copy=False)), mask=pa.array([r is None for r in rows], pa.bool_()))


def _encode_giants(giants: DataFrame, model: bytes, text: str, chunk: int) -> DataFrame:
    """The chunked way: transfer matrices, the state at each cut, then each chunk's own pieces."""
    reach = _vocabulary(model).longest
    chunk = max(chunk, 2 * reach)  # so that no piece spans two cuts
    kept = giants.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("giant")).checkpoint()
    whole = F.concat(F.lit(SPACE), F.translate(F.col(f"row.`{text}`"), " ", SPACE))
    spread = int(giants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begin = F.col("part") * chunk
    lead = F.least(begin, F.lit(reach))
    parts = (
        kept.select("giant", whole.alias("whole"), F.length(whole).alias("size"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / chunk).cast("int"))))
        .select(
            "giant", "part", lead.alias("start"), F.least(F.lit(chunk), F.col("size") - begin).alias("span"),
            (F.col("part") == 0).alias("first"), (begin + chunk >= F.col("size")).alias("final"),
            F.substring("whole", begin - lead + 1, lead + chunk + reach).alias("around"),
        )
        .repartition(spread, "giant", "part")
    )

    @F.arrow_udf("struct<rows: int, cells: array<boolean>>")
    def transfer(around: pa.Array, start: pa.Array, span: pa.Array, first: pa.Array, final: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(model)
        found = [vocabulary.transfer(t, a, a + n, f, z) for t, a, n, f, z in zip(*(x.to_pylist() for x in (around, start, span, first, final)), strict=True)]
        return pa.StructArray.from_arrays([pa.array([len(m) for m in found], pa.int32()), pa.array([m.ravel().tolist() for m in found], pa.list_(pa.bool_()))], ["rows", "cells"])

    @F.arrow_udf("array<int>")
    def settle(matrices: pa.Array) -> pa.Array:
        return pa.array([_states_at_cuts(m) for m in matrices.to_pylist()], pa.list_(pa.int32()))

    columns = ["around", "start", "span", "first", "final"]
    matrices = parts.select("giant", F.struct("part", transfer(*columns).alias("m")).alias("x")).groupBy("giant").agg(F.sort_array(F.collect_list("x")).alias("x"))
    states = matrices.select("giant", settle(F.col("x.m")).alias("states"))

    @F.arrow_udf("array<int>")
    def trace(around: pa.Array, start: pa.Array, span: pa.Array, first: pa.Array, final: pa.Array, entry: pa.Array, exit_: pa.Array) -> pa.Array:
        vocabulary, out = _vocabulary(model), []
        for t, a, n, f, z, i, j in zip(*(x.to_pylist() for x in (around, start, span, first, final, entry, exit_)), strict=True):
            at, before = (a, "") if f else vocabulary.states(t, a)[i]
            end = a + n if z else vocabulary.states(t, a + n)[j][0]
            out.append(np.array(vocabulary.fragment(t, at, before, end), dtype=np.int32))
        vocabulary.forget()
        return _lists(out)

    traced = (
        parts.join(states, "giant")
        .select("giant", F.struct("part", trace(*columns, F.get("states", F.col("part")), F.get("states", F.col("part") + 1)).alias("ids")).alias("x"))
        .groupBy("giant").agg(F.sort_array(F.collect_list("x")).alias("x"))
        .select("giant", F.flatten("x.ids").alias("piece_ids"))
    )
    return kept.join(traced, "giant").select("row.*", "piece_ids")


def _states_at_cuts(matrices: list[dict]) -> list[int]:
    """The one state at each cut (both ends included) that a path through all chunks passes.

    Neighbouring matrices are combined in pairs up to one for the whole text. On the way back down, the
    states at both ends of a pair fix the state between its halves.
    """
    levels = [[np.array(m["cells"], dtype=bool).reshape(m["rows"], -1) for m in matrices]]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([below[i] @ below[i + 1] if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    states = [0, 0]
    for level in reversed(levels[:-1]):
        finer = [0]
        for i, end in zip(range(0, len(level), 2), states[1:], strict=True):
            if i + 1 < len(level):
                finer.append(int(np.argmax(level[i][finer[-1]] & level[i + 1][:, end])))
            finer.append(end)
        states = finer
    return states


def decode_pieces(rows: DataFrame, model: bytes, pieces: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that each row's pieces stand for; null stays null. ``decoded`` is replaced."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(model)
        return pa.array([vocabulary.decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else None for i in ids], pa.string())

    return rows.withColumn("decoded", decode(F.col(pieces)))
