"""Removing passages that occur more than once, exact to the byte.

Every window of 200 bytes is assigned to its anchor, the 32 bytes in it with the smallest hash. Equal
windows have equal anchors at equal places, so each text falls into spans (the windows of one anchor)
that only need comparing with other spans of the same anchor. Spans that occur twice as a whole are
settled by counting. Of the rest, which lie at the edges of repeated passages, the contents are gathered
by anchor and cut into phrases; a suffix array over the phrases shows which runs of them repeat, and only
windows around repeated runs are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.near_duplicates import _bounds, by_task, spread
from tarmac.llm.suffixes import longest_repeats, suffix_array
from tarmac.llm.texts import mix, stored

_GRAM = 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_STEP = 0x5851F42D4C957F2D
_SPANS = "array<struct<anchor: long, content: long, start: int, end: int>>"


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the runs of bytes that begin at ``starts``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * _powers(len(raw), _STEP)[:-1], dtype=np.uint64)])
    back = _powers(len(raw), pow(_STEP, -1, 1 << 64))
    return mix((sums[starts + sizes] - sums[starts]) * back[starts] + np.uint64(1) * np.asarray(sizes, dtype=np.uint64))


def anchored_spans(raw: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start and end of each span; none if the text is shorter than a window."""
    if len(raw) < window:
        return (np.empty(0, np.int64),) * 4
    grams = run_hashes(raw, np.arange(len(raw) - _GRAM + 1), _GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    wide, size = window - _GRAM + 1, 1
    while size * 2 <= wide:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < wide:
        least = np.minimum(least[:len(least) - (wide - size)], least[wide - size:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    bounds = _bounds(at)
    starts, ends = bounds[:-1], bounds[1:] - 1 + window
    anchors = at[starts]
    content = mix(run_hashes(raw, starts, ends - starts) + (anchors - starts).astype(np.uint64))
    return grams[anchors].view(np.int64), content.view(np.int64), starts, ends


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _repeated_windows(rows: pa.Table, window: int) -> pa.Table:
    """The byte ranges, in each row's text, of windows that two rows of one task and anchor share."""
    rows = rows.combine_chunks()
    contents = rows["bytes"].to_pylist()
    sizes = np.array([len(c) for c in contents], dtype=np.int64)
    raw = np.frombuffer(b"".join(contents), dtype=np.uint8)
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)

    # phrases end where the last 8 bytes' hash says so, which equal bytes decide alike
    grams = run_hashes(raw, np.arange(max(0, len(raw) - 7)), 8)
    cuts = np.flatnonzero((grams & np.uint64(31)) == 0) + 8
    cuts = cuts[(cuts < len(raw)) & (owner[np.minimum(cuts, len(raw) - 1)] == owner[cuts - 8])]
    marks = np.unique(np.concatenate([offsets, cuts]))
    lengths = np.diff(np.append(marks, len(raw)))
    _, names = np.unique(run_hashes(raw, marks, lengths), return_inverse=True)
    # a row's last phrase goes on beyond its end, so it gets a name of its own
    last = np.searchsorted(marks, offsets + sizes) - 1
    names[last] = len(names) + np.arange(len(last))
    symbols = names.tolist()
    repeats = longest_repeats(symbols, suffix_array(symbols))

    starts = np.flatnonzero(np.arange(len(raw)) + window <= np.repeat(offsets + sizes, sizes))
    # phrases inside a window, counting only ends that the window's own bytes decide
    first = np.searchsorted(cuts, starts + 8)
    whole = np.searchsorted(cuts, starts + window) - 1 - first
    symbol = np.searchsorted(marks, cuts[np.minimum(first, len(cuts) - 1)]) if len(cuts) else np.zeros(len(starts), dtype=np.int64)
    likely = starts[(whole <= 0) | (repeats[np.minimum(symbol, len(repeats) - 1)] >= whole)]

    keys = run_hashes(raw, likely, window) if len(likely) else np.empty(0, np.uint64)
    keys = mix(keys ^ rows["anchor"].to_numpy().view(np.uint64)[owner[likely]]) + rows["task"].to_numpy().view(np.uint64)[owner[likely]]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    found = likely[counts[inverse] > 1]
    if not len(found):
        return pa.table({"mark": pa.array([], pa.int64()), "start": pa.array([], pa.int32()), "end": pa.array([], pa.int32())})
    breaks = np.flatnonzero((np.diff(found) > 1) | (owner[found[1:]] != owner[found[:-1]])) + 1
    low, high = found[np.append(0, breaks)], found[np.append(breaks - 1, len(found) - 1)] + window
    row = owner[low]
    base = rows["start"].to_numpy()[row] - offsets[row]
    return pa.table({"mark": rows["mark"].to_numpy()[row], "start": (low + base).astype(np.int32), "end": (high + base).astype(np.int32)})


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 200, mass: int = 8_000_000) -> DataFrame:
    """Add ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    ``kept`` holds the text's UTF-8 bytes without those covered by a run of ``window`` bytes that begins
    anywhere else too, in the same text or another; runs never cross texts and are judged on the texts as they
    came. ``n_spans`` counts the stretches removed. A null text is empty. Repeated rows count as repeats of each
    other. Anchors whose different spans exceed ``mass`` bytes are dealt to several tasks. Columns of those names are replaced.
    """
    if window < 2 * _GRAM:
        raise ValueError(f"window must be at least {2 * _GRAM}")
    base = docs.select(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("mark"), F.struct("*").alias("row"))
    value = F.col(f"row.`{text}`")

    @F.arrow_udf(_SPANS)
    def cut(values: pa.Array) -> pa.Array:
        found = [anchored_spans(_bytes(t.as_py()), window) for t in values]
        ends = np.cumsum([0, *(len(x[0]) for x in found)]).astype(np.int32)
        columns = [np.concatenate([np.empty(0, np.int64), *(x[i] for x in found)]).astype(kind) for i, kind in enumerate((np.int64, np.int64, np.int32, np.int32))]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "start", "end"]))

    spans = base.select("mark", F.explode(cut(value)).alias("x")).select("mark", "x.*")
    kinds = stored(spans.groupBy("anchor", "content").agg(F.count("*").alias("times")), "passage-kinds")
    anchors = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("several"), F.min("times").alias("least"), F.max("times").alias("most"))
    # an anchor's spans need comparing if they differ and one of them isn't settled by counting
    open_ = F.col("several") & (F.col("least") == 1)
    repeated = kinds.join(anchors.filter("several OR most > 1"), "anchor").select("anchor", "content", "times", open_.alias("open")).filter("times > 1 OR open")
    found = spans.select("mark", "content", "start", (F.col("end") - F.col("start")).alias("size")).join(repeated, "content")
    found = stored(found.select("mark", "start", "size", "times", *[F.when(F.col("open"), F.col(c)).alias(c) for c in ("anchor", "content")]), "passages")
    whole = found.filter("times > 1").select("mark", "start", (F.col("start") + F.col("size")).alias("end"))
    edges = found.filter("anchor IS NOT NULL").groupBy("anchor", "content").agg(F.min(F.struct("mark", "start", "size")).alias("at"))
    dealt = spread(edges, "anchor", "content", F.col("at.size"), mass)
    wanted = dealt.select("at.mark", F.struct("anchor", "task", "at.start", "at.size").alias("x")).groupBy("mark").agg(F.collect_list("x").alias("wanted"))

    @F.arrow_udf("array<binary>")
    def contents(values: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(values, places.to_pylist(), strict=True):
            raw = _bytes(t.as_py()).tobytes()
            out.append([raw[x["start"]:x["start"] + x["size"]] for x in own])
        return pa.array(out, pa.list_(pa.binary()))

    read = base.join(wanted, "mark").withColumn("bytes", contents(value, "wanted"))
    read = read.select("mark", F.explode(F.arrays_zip("wanted", "bytes")).alias("x")).select("mark", "x.wanted.*", "x.bytes")
    partly = by_task(read.drop("size"), lambda t: _repeated_windows(t, window), "mark long, start int, end int")

    ranges = whole.union(partly).groupBy("mark").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def keep(values: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(values, places, strict=True):
            raw = _bytes(t.as_py())
            if not own.is_valid:
                out.append((raw.tobytes(), 0, 0))
                continue
            low, high = (own.values.field(i).to_numpy() for i in (0, 1))
            edge = np.bincount(low, minlength=len(raw) + 1) - np.bincount(high, minlength=len(raw) + 1)
            gone = np.cumsum(edge)[:len(raw)] > 0
            out.append((raw[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.int64())], ["kept", "n_removed", "n_spans"])

    rows = base.join(ranges, "mark", "left").withColumn("x", keep(value, "ranges"))
    replaced = {"kept", "n_bytes", "n_removed", "n_spans"}
    return rows.select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in replaced], F.coalesce(F.octet_length(f"row.`{text}`"), F.lit(0)).cast("long").alias("n_bytes"), "x.kept", "x.n_removed", "x.n_spans")
