"""Finds a place for events that match no enrollment.

A session held in June belongs to the Summer term, but its student may be
registered for Spring. Such events reach no report. Here each one is given to
the nearest term in which the same student takes the same course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.calendar import term_end, term_start

# Days that an event may lie outside of its term: the length of Summer.
REACH_DAYS = 61


def recovered_term_events(grades: DataFrame, attendance: DataFrame, enrollments: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """Clean events without an enrollment, with the student's nearest term of that course.

    The nearest term has the fewest days between the event and its first or
    last day; of two equally near ones, it is the earlier. Where none is within
    reach, enrolled_year, enrolled_term and days_apart are null. Every event
    without an enrollment appears once, so equal events appear as often as
    they occur.

    The terms of a student and course are few, so they travel as one array and
    events are neither repeated nor joined twice.
    """
    key = ["student_id", "course_id"]
    term = F.struct(F.col("year"), F.col("term_name"), term_start(F.col("year"), F.col("term_name")).alias("first_day"),
                    term_end(F.col("year"), F.col("term_name")).alias("last_day"))
    terms = enrollments.groupBy(*key).agg(F.collect_set(term).alias("terms"))
    shared = [*key, "event_date", "year", "term_name"]
    events = grades.select(F.lit("grades").alias("source_table"), *shared, "assignment_type", "score").unionByName(
        attendance.select(F.lit("attendance").alias("source_table"), *shared, "attendance_status"), allowMissingColumns=True)

    date = F.col("event_date")
    distance = F.array_min(F.transform("terms", lambda t: F.struct(
        F.greatest(F.datediff(t["first_day"], date), F.datediff(date, t["last_day"])).alias("days"), t["first_day"], t["year"], t["term_name"])))
    enrolled = F.exists("terms", lambda t: (t["year"] == F.col("year")) & (t["term_name"] == F.col("term_name")))
    placed = events.join(terms, key, "left").where(~F.coalesce(enrolled, F.lit(False))).withColumn("nearest", distance)
    near = F.when(F.col("nearest.days") <= reach, F.col("nearest"))
    return placed.select("source_table", *key, "event_date", "assignment_type", "score", "attendance_status", near["year"].alias("enrolled_year"),
                         near["term_name"].alias("enrolled_term"), near["days"].alias("days_apart"))
