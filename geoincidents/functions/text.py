"""Text helpers for categories and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_category(c: str | Column) -> Column:
    """Trim, collapse inner runs of white space to one space and upper-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def is_clean_flag(c: str | Column) -> Column:
    """True when the text is exactly 'true' or 'false' (case and spaces matter)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isin("true", "false")
