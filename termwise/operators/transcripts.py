"""Transcripts: every student's courses, credits and letters, term by term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.calendar import TERMS
from termwise.functions.rounding import mean_of_hundredths

GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}


def _grade_average(points: Column, credits: Column) -> Column:
    return mean_of_hundredths(points * 100, credits)


def student_transcripts(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """One row per enrolled student with an array of terms in time order.

    ``enrollments`` are clean ones of known students and courses with their final
    letters. Grade point averages weigh each letter by its course's credits and
    are rounded half up; enrollments without a letter don't count, and an average
    without any letter is null. The cumulative one covers all terms so far, and
    a course taken twice counts twice.
    """
    points = F.coalesce(*[F.when(F.col("enrollment_grade") == letter, worth) for letter, worth in GRADE_POINTS.items()])
    taken = enrollments.select("student_id", "course_id", "year", "term_name", "enrollment_grade", points.alias("points")).join(
        courses.select("course_id", "course_name", "credits"), "course_id")
    terms = taken.groupBy("student_id", "year", "term_name").agg(
        F.array_sort(F.collect_list(F.struct("course_id", "course_name", "credits", F.col("enrollment_grade").alias("letter")))).alias("courses"),
        F.coalesce(F.sum(F.col("points") * F.col("credits")), F.lit(0)).alias("points"),
        F.coalesce(F.sum(F.when(F.col("points").isNotNull(), F.col("credits"))), F.lit(0)).alias("credits"))
    place = F.array_position(F.array(*map(F.lit, TERMS)), F.col("term_name"))
    so_far = Window.partitionBy("student_id").orderBy("year", "place")
    terms = terms.withColumn("place", place).withColumns({
        "term_gpa": _grade_average(F.col("points"), F.col("credits")),
        "cumulative_gpa": _grade_average(F.sum("points").over(so_far), F.sum("credits").over(so_far))})
    entry = F.struct("year", "place", "term_name", "courses", "term_gpa", "cumulative_gpa")
    listed = terms.groupBy("student_id").agg(F.array_sort(F.collect_list(entry)).alias("terms"))
    shown = F.transform("terms", lambda term: term.dropFields("place"))
    names = students.select("student_id", F.concat_ws(" ", "first_name", "last_name").alias("full_name"))
    return listed.join(names, "student_id").select("student_id", "full_name", shown.alias("terms"))


def write_transcripts(transcripts: DataFrame, path: str) -> None:
    """Write one JSON line per student, nulls included, in place of any earlier output."""
    transcripts.write.mode("overwrite").option("ignoreNullFields", False).json(path)
