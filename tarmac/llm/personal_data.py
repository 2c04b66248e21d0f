"""Personal data in texts: strict formats first, then identifiers that stand where such data stands.

Four kinds are found by format. These seeds teach lexical patterns: the word before them, as after a
label (``Tel:``), and the two words before them, as in a sentence.
Patterns and loosely formatted candidates form a graph: a pattern is as sure as the share of its
different instances that are known to be of its kind, and a candidate as sure as the patterns it
follows. After some rounds, candidates that reliable patterns point at count as personal data too.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Loose formats of candidates, tried in this order: an address with its sign spelt out, a longer number, a shorter one.
_LOOSE = re.compile(r"(?<![\w.%+-])(?P<email>[\w.%+-]+ ?(?:\(at\)|\[at\]) ?[\w-]+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]+)+)|(?<![\w.])(?P<card>[0-9](?:[ -]?[0-9]){11,18})(?![\w-])|(?<![\w.])(?P<phone>\(?[0-9](?:[ ().-]{0,2}[0-9]){6,10})(?![\w-])")
_SPAN = "array<struct<kind: string, start: int, end: int, contexts: array<string>, value: string>>"


def luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, place of the kind, end) of data in the four formats, leftmost first and without overlaps in a kind."""
    out, after = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            low = m.start()
            while low > after and (text[low - 1] in "._%+-" or (text[low - 1].isascii() and text[low - 1].isalnum())):
                low -= 1
            if low < m.start():
                out.append((low, 0, m.end()))
                after = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def mentions(text: str | None) -> tuple[list[dict], list[dict]]:
    """Strict spans and loose candidates beside them, each with its contexts (the word and the two words before it) and its value."""
    if not text:
        return [], []
    found = strict_spans(text)

    def row(kind: str, start: int, end: int) -> dict:
        before = text[max(0, start - 80):start].lower().split()[-2:]
        return {"kind": kind, "start": start, "end": end, "contexts": [" ".join(before[-n:]) for n in range(1, len(before) + 1)], "value": text[start:end].lower()}

    loose = [(m.lastgroup, *m.span()) for m in _LOOSE.finditer(text)]
    taken = [(s, e) for s, _, e in found]
    free = [x for x in loose if not any(s < x[2] and x[1] < e for s, e in taken)] if loose else []
    return [row(KINDS[k], s, e) for s, k, e in found], [row(*x) for x in free]


def find_personal_data(docs: DataFrame, text: str = "text", rounds: int = 3, support: int = 5, sure: float = 0.8) -> DataFrame:
    """Add ``strict_spans`` and ``learned_spans`` to every row: arrays of (kind, start, end) in characters, ends exclusive.

    Patterns need ``support`` different known instances and a share of at least ``sure``. Whole texts are
    read; null and empty ones hold nothing. Columns of those two names are replaced.
    """
    @F.arrow_udf(f"struct<strict: {_SPAN}, loose: {_SPAN}>")
    def read(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("contexts", pa.list_(pa.string())), ("value", pa.string())]))
        found = [mentions(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], kind) for i in (0, 1)], ["strict", "loose"])

    found = docs.withColumn("found_spans", read(F.col(text)))
    patterns = learn_patterns(found.select("found_spans"), rounds, support, sure)

    strict, loose = (F.expr(f"transform(found_spans.{x}, x -> named_struct('kind', x.kind, 'start', x.start, 'end', x.end))") for x in ("strict", "loose"))
    none = F.filter(loose, lambda x: F.lit(False))
    if patterns is None:
        return found.withColumns({"strict_spans": strict, "learned_spans": none}).drop("found_spans")
    # equal rows have equal spans, so a hash of the row tells which spans are its own
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    learned = (
        found.select(mark.alias("span_mark"), "found_spans").filter(F.size("found_spans.loose") > 0)
        .select("span_mark", F.explode("found_spans.loose").alias("x")).select("span_mark", "x.*", F.explode("x.contexts").alias("context")).join(patterns, ["kind", "context"])
        .groupBy("span_mark").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("span_learned"))
    )
    joined = found.withColumn("span_mark", mark).join(learned, "span_mark", "left")
    return joined.withColumns({"strict_spans": strict, "learned_spans": F.coalesce("span_learned", none)}).drop("found_spans", "span_mark", "span_learned")


def learn_patterns(found: DataFrame, rounds: int, support: int, sure: float) -> DataFrame | None:
    """The (kind, context) pairs that reliably precede personal data; None if no candidate could follow any."""
    def pairs(which: str, known: bool) -> Column:
        return F.transform(f"found_spans.{which}", lambda s: F.struct(s.kind.alias("kind"), s.contexts.alias("contexts"), s.value.alias("value"), F.lit(known).alias("known")))

    both = F.concat(pairs("strict", True), pairs("loose", False))
    graph = found.select(F.explode(both).alias("x")).select("x.kind", F.explode("x.contexts").alias("context"), "x.value", "x.known").distinct().checkpoint()
    loose = graph.filter("NOT known").select("context").distinct()
    graph = graph.join(loose, "context", "left_semi").checkpoint()
    if graph.filter("known").isEmpty():
        return None
    trust = graph.withColumn("trust", F.col("known").cast("double"))
    patterns = None
    for _ in range(rounds):
        mass = trust.groupBy("context").agg(F.sum("trust").alias("all_known"), F.count("*").alias("n"))
        per_kind = trust.groupBy("context", "kind").agg(F.sum("trust").alias("score"))
        patterns = per_kind.join(mass, "context").filter((F.col("score") >= support) & (F.col("score") >= sure * F.col("all_known")) & (2 * F.col("score") >= F.col("n"))).select("kind", "context")
        reached = graph.join(patterns, ["kind", "context"]).select("kind", "value").distinct().withColumn("hit", F.lit(True))
        trust = graph.join(reached, ["kind", "value"], "left").select("context", "kind", "value", F.when(F.col("known"), 1.0).when(F.col("hit"), 0.9).otherwise(0.0).alias("trust")).checkpoint()
    return None if patterns.isEmpty() else patterns


def redact(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows with each piece of personal data in ``text`` replaced by its kind in angle brackets, columns as they were."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, strict: pa.Array, learned: pa.Array) -> pa.Array:
        out = []
        for t, a, b in zip(texts.to_pylist(), strict.to_pylist(), learned.to_pylist(), strict=True):
            parts, at = [], 0
            for x in sorted([*(a or ()), *(b or ())], key=lambda x: (x["start"], -x["end"])):
                if x["end"] > at:
                    parts += [t[at:x["start"]], f"<{x['kind']}>"]
                    at = x["end"]
            out.append(t if not parts else "".join([*parts, t[at:]]))
        return pa.array(out, pa.string())

    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), "text", **options)
    masked = found.withColumn("text", mask("text", "strict_spans", "learned_spans"))
    return masked.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
