"""Text normalisation rules shared by the cleaners.

Spark's ``trim`` removes space characters only, so tabs survive, and
``initcap`` upper-cases the first letter of each space-separated word. Both
rules are part of the cleaned values, so they are used as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def spaces_trimmed(c: Column) -> Column:
    """Strip leading and trailing space characters (tabs stay)."""
    return F.trim(c.cast("string"))


def capitalized(c: Column) -> Column:
    """Trim spaces, lower-case, then upper-case the first letter of each word."""
    return F.initcap(F.lower(spaces_trimmed(c)))


def normalized_key(c: Column) -> Column:
    """Identifier form used for joins: trimmed and upper-cased."""
    return F.upper(spaces_trimmed(c))


def whitelisted(c: Column, canonical: Iterable[str]) -> Column:
    """Map text to its canonical spelling when it matches one ignoring case
    and surrounding spaces; anything else is NULL."""
    key = F.lower(spaces_trimmed(c))
    out = None
    for value in canonical:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out
