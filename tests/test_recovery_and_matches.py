"""Events are given to the nearest term, and likely repeated students are found, as a plain search does."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from termwise.operators import cleaning, likely_matches, recovery, risk_model

DAY = datetime.date


def test_events_go_to_the_nearest_term_within_reach(spark):
    enrollments = spark.createDataFrame(
        [(1, "C1", 2024, "Spring"), (1, "C1", 2024, "Fall"), (2, "C1", 2023, "Fall"), (1, "C2", 2024, "Summer")],
        "student_id long, course_id string, year int, term_name string")
    days = [(1, "C1", DAY(2024, 5, 31)), (1, "C1", DAY(2024, 5, 30)), (1, "C1", DAY(2024, 6, 1)), (1, "C1", DAY(2024, 3, 1)),
            (1, "C1", DAY(2025, 3, 2)), (1, "C1", DAY(2025, 3, 3)), (2, "C1", DAY(2024, 1, 1)), (3, "C1", DAY(2024, 1, 1)), (3, "C1", DAY(2024, 1, 1))]
    keyed = cleaning.with_calendar(spark.createDataFrame(days, "student_id long, course_id string, event_date date"))
    grades = keyed.withColumns({"assignment_type": F.lit("Quiz"), "score": F.lit(50.0)})
    found = recovery.recovered_term_events(grades, keyed.withColumn("attendance_status", F.lit("Absent")).limit(0), enrollments).collect()
    assert sorted((r.student_id, r.event_date, r.enrolled_year or 0, r.enrolled_term, r.days_apart) for r in found) == [
        (1, DAY(2024, 5, 30), 2024, "Spring", 30), (1, DAY(2024, 5, 31), 2024, "Spring", 31), (1, DAY(2024, 6, 1), 2024, "Fall", 30),
        (1, DAY(2025, 3, 2), 2024, "Fall", 61), (1, DAY(2025, 3, 3), 0, None, None), (2, DAY(2024, 1, 1), 2023, "Fall", 1),
        (3, DAY(2024, 1, 1), 0, None, None), (3, DAY(2024, 1, 1), 0, None, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_likely_same_students_match_a_comparison_of_all(spark):
    pick, names = random.Random(4), ["Änna Bo-Li", "Jo", "Maximilian van Oak", "Ann Lee", "𝒜na Lee", ""]
    rows = [(900, "J", None, None), (901, None, "Oak", None)]
    for number in range(150):
        name = list(pick.choice(names))
        for _ in range(pick.randrange(4)):  # made-up typing errors
            at = pick.randrange(len(name) + 1)
            name[at:at + pick.randrange(2)] = pick.choice(["", "a", "é", "N"])
        rows.append((number, "".join(name), pick.choice(["Po", "PO", "Pof"]), pick.choice([None, DAY(2001, 1, 1), DAY(2001, 1, 2)])))
    found = likely_matches.likely_same_students(spark.createDataFrame(rows, "student_id long, first_name string, last_name string, date_of_birth date"))
    people = [(i, f"{first} {last}".lower(), born) for i, first, last, born in rows if first is not None and last is not None]
    expected = [(i, j, edits(a, b), True if x and y else None) for i, a, x in people for j, b, y in people
                if i < j and (x is None or y is None or x == y) and edits(a, b) <= 2]
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_names_meet_without_being_sent_to_every_executor(spark, capsys):
    students = spark.range(50).select(F.col("id").alias("student_id"), F.concat(F.lit("Ann"), F.col("id").cast("string")).alias("first_name"),
                                      F.lit("Lee").alias("last_name"), F.when(F.col("id") % 2 == 0, F.lit(DAY(2001, 1, 1))).alias("date_of_birth"))
    found = likely_matches.likely_same_students(students)
    assert found.count() == 50 * 49 // 2
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_mean_just_below_the_limit_rounds_up_and_is_no_risk(spark):
    scores = [59.30, 58.69, 57.66, 64.33]  # their mean is exactly 59.995
    rows = [(1, 2024, semester, 3.0, score, 90.0) for semester in (1, 2) for score in scores]
    master = spark.createDataFrame(rows, "student_id long, year int, semester int, gpa double, average_score double, attendance_percentage double")
    assert [r.was_at_risk for r in risk_model.next_semester_risk(master, 2024, 2).collect()] == [False]


def test_the_mean_gpa_is_not_rounded(spark):
    students = spark.createDataFrame([(str(i), "A", "B", "Male", None, "Physics", gpa) for i, gpa in enumerate(["1", "1", "2", None])],
                                     "StudentID string, FirstName string, LastName string, Gender string, DateOfBirth string, Major string, GPA string")
    assert cleaning.clean_students(students).where("student_id = 3").first().gpa == 4 / 3
