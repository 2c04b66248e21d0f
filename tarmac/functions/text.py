"""Column expressions for cleaning delivered text and parsing it leniently.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the extract files use for "no value"; compared case-sensitively, after trimming.
NULL_TOKENS = ("", "NULL", "null", "N/A")

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the value is one of the null tokens, else the value unchanged."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trim surrounding spaces, then turn a null token into null."""
    return null_tokens(F.trim(_col(c)), tokens)


def is_numeral(c: str | Column) -> Column:
    """True when the text is a decimal numeral (sign, digits, fraction, exponent)."""
    return _col(c).rlike(NUMERAL_PATTERN)


def parse_whole_number(c: str | Column) -> Column:
    """Read a decimal numeral as a bigint, rounding half away from zero.

    Null for text that is not a numeral or whose value lies outside the bigint
    range. The decimal cast rounds half-up on the magnitude, which is half away
    from zero; the second cast returns null on overflow.
    """
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast("decimal(38,0)").try_cast("bigint"))


def to_whole_number(c: str | Column, source_type: str) -> Column:
    """``parse_whole_number`` for text columns; integral columns pass through."""
    if source_type == "string":
        return parse_whole_number(F.trim(_col(c)))
    return _col(c).cast("bigint")


def parse_mdy_date(c: str | Column) -> Column:
    """Parse strict month/day/year text into a date; null when it is not a real date."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def exact_pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, rounded half up to one decimal place, computed in integers.

    Floating point would put 23/80 on either side of 28.75 depending on the order of
    operations, so the tenths are computed as (2000 * part + whole) div (2 * whole).
    Null when whole is zero or null.
    """
    part, whole = _col(part).cast("bigint"), _col(whole).cast("bigint")
    num, den = part * 2000 + whole, whole * 2
    # num - num % den is an exact multiple of den, so the division below is exact.
    tenths = (num - num % den) / den
    return F.when(whole > 0, (tenths / F.lit(10.0)).cast("double"))


def count_if(cond: Column, weight: str | Column | None = None) -> Column:
    """Sum of ``weight`` (1 by default) over rows where ``cond`` is true; 0 on no match."""
    w = F.lit(1) if weight is None else _col(weight)
    return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def row_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 (32 bytes) of a row's values: equal for equal rows, two nulls counting as equal.

    Each value is preceded by its length in bytes and a null is ``-``, so that neighbouring values can't run together.
    """
    texts = [_col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))
