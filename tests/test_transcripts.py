"""Transcripts list every enrollment once and weigh letters by credits."""

import json
import os

from pyspark.sql import functions as F

from termwise.operators import transcripts
from termwise.plans import runs


def test_averages_weigh_credits_and_accumulate(spark, tmp_path):
    students = spark.createDataFrame([(1, "Ada", "Byron"), (2, None, "Noether"), (3, "Not", "Enrolled")],
                                     "student_id long, first_name string, last_name string")
    courses = spark.createDataFrame([("C1", "Sets", 1), ("C2", "Rings", 3), ("C3", "Waves", 4)],
                                    "course_id string, course_name string, credits int")
    taken = [(1, "C2", 2024, "Fall", "B"), (1, "C1", 2024, "Spring", "A"), (1, "C3", 2024, "Summer", None),
             (1, "C1", 2024, "Fall", "F"), (1, "C3", 2025, "Spring", "C"), (2, "C1", 2023, "Fall", None)]
    enrollments = spark.createDataFrame(taken, "student_id long, course_id string, year int, term_name string, enrollment_grade string")
    made = transcripts.student_transcripts(enrollments, students, courses)
    rows = {r.student_id: r for r in made.collect()}
    assert {i: r.full_name for i, r in rows.items()} == {1: "Ada Byron", 2: "Noether"}
    assert [(t.year, t.term_name, t.term_gpa, t.cumulative_gpa) for t in rows[1].terms] == [
        (2024, "Spring", 4.0, 4.0), (2024, "Summer", None, 4.0), (2024, "Fall", 2.25, 2.6), (2025, "Spring", 2.0, 2.33)]
    assert [tuple(c) for c in rows[1].terms[2].courses] == [("C1", "Sets", 1, "F"), ("C2", "Rings", 3, "B")]
    assert [(t.term_gpa, t.cumulative_gpa) for t in rows[2].terms] == [(None, None)]

    for _ in range(2):
        transcripts.write_transcripts(made, str(tmp_path / "out"))
    lines = [json.loads(line) for part in (tmp_path / "out").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(line["student_id"] for line in lines) == [1, 2]
    assert next(line for line in lines if line["student_id"] == 2)["terms"][0]["courses"][0]["letter"] is None


def test_transcripts_hold_exactly_the_enrollments(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    listed = runs.student_transcripts(spark, folder).select("student_id", F.explode("terms").alias("term")).select(
        "student_id", "term.year", "term.term_name", F.explode("term.courses.course_id").alias("course_id"))
    enrolled = runs.enforce_references(spark, folder).select("student_id", "year", "term_name", "course_id")
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, enrolled.collect()))
