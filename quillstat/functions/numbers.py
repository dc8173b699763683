"""Typed reading of numbers held as text, and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillstat.functions._col import as_col

# A whole number written as text: optional sign, then digits (checked after trimming blanks).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def whole_number(c: Column | str) -> Column:
    """Text to bigint: optional sign and digits after trimming blanks; anything else is null.

    Empty text, decimals such as ``12.0`` and values outside the bigint range give null,
    never an error, so one dirty row cannot abort a job.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def whole_or_null(c: Column | str) -> Column:
    """Floating value to bigint when it is whole; fractions, NaN, infinities and nulls give null."""
    x = as_col(c)
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.try_cast("bigint"))


def decimal_text(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``; malformed text gives null."""
    return F.trim(as_col(c)).try_cast(f"decimal({precision},{scale})")


def ratio(num: Column | str, den: Column | str, scale: float | None = None) -> Column:
    """``num / den`` (times ``scale``); a zero or null divisor or a null numerator gives null."""
    q = F.try_divide(as_col(num), as_col(den))
    return q if scale is None else q * F.lit(scale)


def to_double(c: Column | str) -> Column:
    """Text or number to double; malformed text and the text ``NaN`` give null."""
    x = F.trim(as_col(c).cast("string")).try_cast("double")
    return F.when(~F.isnan(x), x)
