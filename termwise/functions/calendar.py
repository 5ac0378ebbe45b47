"""The academic calendar: terms, semesters and term boundaries.

Spring runs January-April, Summer May-June and Fall July-December. Spring and
Summer make up semester 1, Fall is semester 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


TERMS = ("Spring", "Summer", "Fall")
# Term labels that stand for a term by number.
NUMBERED_TERM_LABELS = {"1": "Spring", "Semester 1": "Spring", "2": "Fall", "Semester 2": "Fall"}


def term_of_date(d: Column) -> Column:
    """Term name of a date; NULL for a NULL date."""
    m = F.month(d)
    return F.when(m <= 4, F.lit("Spring")).when(m <= 6, F.lit("Summer")).when(m.isNotNull(), F.lit("Fall"))


def semester_of_term(term: Column) -> Column:
    """1 for Spring and Summer, 2 for Fall, NULL otherwise."""
    return F.when(term.isin("Spring", "Summer"), F.lit(1)).when(term == "Fall", F.lit(2))


def term_from_label(label: Column, strip_all_whitespace: bool = False) -> Column:
    """Term name from a registration label such as 'spring ', '1' or 'Semester 2'.

    The label is trimmed and capitalised first, so any casing matches. Seed
    tables strip every kind of surrounding white space, cleaned tables only
    spaces.
    """
    text = label.cast("string")
    trimmed = F.trim(text, F.lit(" \t\n\r")) if strip_all_whitespace else F.trim(text)
    norm = F.initcap(F.lower(trimmed))
    out = None
    for raw, term in NUMBERED_TERM_LABELS.items():
        cond = norm == F.lit(raw)
        out = F.when(cond, F.lit(term)) if out is None else out.when(cond, F.lit(term))
    return out.when(norm.isin(*TERMS), norm)


def term_start(year: Column, term: Column) -> Column:
    """First day of a term of a year."""
    first_month = F.when(term == "Spring", F.lit(1)).when(term == "Summer", F.lit(5)).when(term == "Fall", F.lit(7))
    return F.make_date(year, first_month, F.lit(1))


def term_end(year: Column, term: Column) -> Column:
    """Last day of a term of a year."""
    last_month = (
        F.when(term == "Spring", F.lit(4)).when(term == "Summer", F.lit(6)).when(term == "Fall", F.lit(12))
    )
    return F.last_day(F.make_date(year, last_month, F.lit(1)))
