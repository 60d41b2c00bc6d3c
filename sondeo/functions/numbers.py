"""Numeric scalars: score parsing and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeo.functions.text import col_of

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_decimal(c) -> Column:
    """Remove spaces, read a comma as the decimal point, and accept only
    ``[+-]digits[.digits]``; anything else (``7d``, ``NaN``, ``inf``) is null."""
    s = F.translate(col_of(c), ", ", ".")
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def is_whole(x) -> Column:
    x = col_of(x)
    return x == F.floor(x)


def whole_or_null(x) -> Column:
    """The number as BIGINT when it is whole, else null."""
    x = col_of(x)
    return F.when(is_whole(x), x.try_cast("bigint"))


def round_half_even(x, digits: int) -> Column:
    """Scale, round half to even, unscale (NumPy's ``round``)."""
    scale = float(10 ** digits)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)
