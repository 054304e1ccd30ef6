"""Lenient text-to-number casts that keep ANSI mode on.

Raw extracts deliver every field as text. These casts turn unreadable text into
NULL instead of failing the job, and accept only the number forms the incident
extracts use. Both stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double: decimal or exponent form, optional sign and surrounding spaces, or NaN / Infinity.
DOUBLE_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*$"

# An integer written with optional spaces, sign and one decimal point; at least one digit.
INT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column) -> Column:
    """Text to double; NULL for anything that is not a plain number, NaN or Infinity."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_TEXT), F.trim(c).try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Text to int, truncating toward zero ('12.7' -> 12, '.5' -> 0).

    NULL for other text and for values outside the int range.
    """
    c = _col(c)
    sign = F.regexp_extract(c, r"^\s*([+-]?)", 1)
    whole = F.regexp_extract(c, r"^\s*[+-]?(\d*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    as_long = F.concat(sign, digits).try_cast("bigint")
    return F.when(
        c.rlike(INT_TEXT) & as_long.between(INT_MIN, INT_MAX), as_long.cast("int")
    )


def is_finite(c: str | Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))
