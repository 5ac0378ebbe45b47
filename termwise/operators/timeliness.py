"""How late records reach the system relative to the end of their term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.calendar import term_end
from termwise.operators.cleaning import valid_attendance_rows, valid_grade_rows

# Days after a term ends within which a record still counts as on time.
DEFAULT_GRACE_DAYS = 30


def late_arrivals_by_term(raw_grades: DataFrame, raw_attendance: DataFrame,
                          grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Per source, course and term: valid records, those recorded more than
    ``grace_days`` after the term's last day, and the largest delay in days.

    Every raw row that passes cleaning counts, repeats included. Delays use the
    UTC calendar date of RecordedAt.
    """
    def measure(rows: DataFrame, source: str) -> DataFrame:
        delay = F.datediff(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("_recorded").cast("timestamp")) / 86400).cast("int")), term_end(F.col("year"), F.col("term_name")))
        return rows.select(
            F.lit(source).alias("source_table"), "course_id", "year", "term_name", delay.alias("_delay")
        )

    g = measure(valid_grade_rows(raw_grades, F.col("RecordedAt").alias("_recorded")), "grades")
    a = measure(valid_attendance_rows(raw_attendance, F.col("RecordedAt").alias("_recorded")), "attendance")
    return g.unionByName(a).groupBy("source_table", "course_id", "year", "term_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_delay") > F.lit(grace_days)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )
