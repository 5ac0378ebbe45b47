"""Lenient parsing of raw text into typed values.

Raw exports carry numbers and dates as text that may be padded, malformed or
impossible. Every parser here returns NULL for text it cannot read instead of
failing the job, and every one is a built-in Spark expression, so it stays
inside whole-stage code generation. When the raw column already has the
target type (a typed Parquet export), the value passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole number with an optional decimal part that is truncated, e.g. "12", "12.0", "3.7".
WHOLE_NUMBER_PATTERN = r"^[ \t]*([+-]?[0-9]+)([.][0-9]*)?[ \t]*$"
# A plain decimal number, optionally in exponent form, e.g. "78", "78.5", ".5", "1e2".
DECIMAL_NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"
# The first date-shaped substring of a text.
DATE_SHAPE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
EXACT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def whole_number(c: Column, dtype: T.DataType, target: str = "bigint") -> Column:
    """Read a whole number; a decimal part is truncated, anything else is NULL."""
    if isinstance(dtype, _INTEGRAL):
        return c.cast(target)
    if isinstance(dtype, _NUMERIC):
        return F.floor(c).try_cast(target)
    digits = F.regexp_extract(_as_text(c), WHOLE_NUMBER_PATTERN, 1)
    return F.when(digits != "", digits).try_cast(target)


def decimal_number(c: Column, dtype: T.DataType) -> Column:
    """Read a decimal number as double; malformed text is NULL."""
    if isinstance(dtype, _NUMERIC):
        return c.cast("double")
    text = _as_text(c)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), F.trim(text, F.lit(" \t")).try_cast("double"))


def in_range(c: Column, lo: float, hi: float) -> Column:
    """Keep a value inside the inclusive bounds, NULL otherwise."""
    return F.when((c >= F.lit(lo)) & (c <= F.lit(hi)), c)


def tolerant_date(c: Column) -> Column:
    """Date from messy text: trim, turn '/' into '-', take the first yyyy-MM-dd
    found anywhere and keep it only when it is a real calendar date."""
    normalized = F.translate(F.trim(_as_text(c)), "/", "-")
    # The extracted text is empty or in the yyyy-MM-dd shape, so a plain cast
    # reads it; empty text and impossible dates such as 2023-02-30 become NULL.
    return F.regexp_extract(normalized, DATE_SHAPE, 1).try_cast("date")


def strict_date(c: Column) -> Column:
    """Date only when the whole text is exactly yyyy-MM-dd and a real date."""
    text = _as_text(c)
    return F.when(text.rlike(EXACT_DATE_SHAPE), text.try_cast("date"))
