"""Exact means rounded half up to two decimals.

Reports average values that are themselves rounded averages, and thresholds
apply to the result, so a floating-point mean that lands a hair below a
half-hundredth would flip a student across a cut-off. These helpers sum in
integers or fixed-point decimals, which is exact and independent of the order
in which partial aggregates are merged across partitions, and round half up
with integer division: for a non-negative total ``s`` of ``n`` values,
``round_half_up(s / n) = (2 s + n) div (2 n)``.

Every input here is non-negative (scores 0-100, flags 0/1, percentages), which
the division relies on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals that raw scores of up to three whole digits are carried with, all that a double has.
SCORE_SCALE = 15


def _div(a: Column, b: Column) -> Column:
    """Exact integral division (SQL ``a div b``), also for decimals."""
    return F.call_function("div", a, b)


def hundredths(c: Column) -> Column:
    """A value already rounded to two decimals, as a whole number of hundredths."""
    return F.round(c * F.lit(100)).cast("bigint")


def fixed_point(c: Column) -> Column:
    """A raw double as an exact fixed-point decimal."""
    return c.cast(f"decimal(18,{SCORE_SCALE})")


def mean_of_hundredths(total: Column, n: Column) -> Column:
    """Half-up mean, in two decimals, of ``n`` values summing to ``total`` hundredths."""
    return F.when(n > 0, _div(total * 2 + n, n * 2).cast("double") / F.lit(100.0))


def mean_of_fixed_point(total: Column, n: Column) -> Column:
    """Half-up mean, in two decimals, of ``n`` values summing to the decimal ``total``."""
    total = total.cast(f"decimal(28,{SCORE_SCALE})")  # leaves room for the factor within 38 digits
    return F.when(n > 0, _div(total * 200 + n, n * 2).cast("double") / F.lit(100.0))


def percentage_of_count(part: Column, n: Column) -> Column:
    """100 * part / n, rounded half up to two decimals."""
    return F.when(n > 0, _div(part * 20000 + n, n * 2).cast("double") / F.lit(100.0))


def half_up_avg(c: Column) -> Column:
    """Aggregate: half-up two-decimal mean of non-null values already in two decimals."""
    return mean_of_hundredths(F.sum(hundredths(c)), F.count(c))
