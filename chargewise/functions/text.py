"""Strict text predicates and conversions used by validation.

Spark's casts trim white space and accept forms a strict reader should not,
so every conversion is guarded by a pattern first and then done with a
``try_`` cast that never throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal amount: optional sign, digits, optional point followed by digits.
# (\z is the very end of the text; $ would let a final newline pass.)
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# At least one character outside the Unicode White_Space property
# (so tab, space and the ideographic space U+3000 all count as blank).
NOT_BLANK_PATTERN = r"[^\p{IsWhite_Space}]"


def is_blank(c: Column) -> Column:
    """NULL, empty or made only of Unicode white space."""
    return c.isNull() | ~c.rlike(NOT_BLANK_PATTERN)


def equals_ignore_case(c: Column, expected: str) -> Column:
    """Case-insensitive equality by lower-casing, without trimming."""
    return F.lower(c) == F.lit(expected.lower())


def strict_decimal(c: Column, scale: int = 2) -> Column:
    """The amount rounded half up to ``scale`` digits as DECIMAL(18, scale).

    NULL when the text is not a plain decimal or does not fit.
    """
    exact = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(38,18)"))
    return F.round(exact, scale).try_cast(f"decimal(18,{scale})")


def strict_int(c: Column) -> Column:
    """The text as INT when it is a whole number in range, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_bigint(c: Column) -> Column:
    """The text as BIGINT when it is a whole number in range, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def number_text(c: Column) -> Column:
    """Stored counter text read as an exact decimal (NULL when not a number)."""
    return c.try_cast("decimal(38,18)")

