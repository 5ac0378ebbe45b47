"""Edge cases of the cleaning rules and reports on rows built by the tests."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.functions.calendar import term_from_label, term_of_date
from termwise.functions.parse import strict_date, tolerant_date, whole_number
from termwise.operators import cleaning, reports


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_whole_numbers_truncate_and_reject_junk(spark):
    df = _col(spark, ["12.0", " 12 ", "abc", "1e2", "3.7", None])
    got = [r[0] for r in df.select(whole_number(F.col("v"), T.StringType(), "bigint")).collect()]
    assert got == [12, 12, None, None, 3, None]


def test_tolerant_and_strict_dates(spark):
    df = _col(spark, ["2024/03/05", "2024-03-05 10:00", "2024-3-5", "2023-02-30", " 2024-03-05", None])
    got = [r[0] for r in df.select(tolerant_date(F.col("v"))).collect()]
    d = datetime.date(2024, 3, 5)
    assert got == [d, d, None, None, d, None]
    strict = [r[0] for r in _col(spark, ["2004/03/05", "2004-03-05", "2004-03-05 "]).select(
        strict_date(F.col("v"))).collect()]
    assert strict == [None, datetime.date(2004, 3, 5), None]


def test_term_labels_and_dates(spark):
    labels = [r[0] for r in _col(spark, ["1", "semester 2", "SUMMER", "Winter", " fall ", None]).select(
        term_from_label(F.col("v"))).collect()]
    assert labels == ["Spring", "Fall", "Summer", None, "Fall", None]
    dates = spark.createDataFrame([(datetime.date(2024, m, d),) for m, d in [(4, 30), (5, 1), (6, 30), (7, 1)]],
                                  "v date")
    assert [r[0] for r in dates.select(term_of_date(F.col("v"))).collect()] == ["Spring", "Summer", "Summer", "Fall"]


def test_students_gpa_imputed_with_mean_of_valid(spark):
    raw = spark.createDataFrame(
        [(1, "ann", "lee", "FEMALE", "2004-01-02", "biology", "0"),
         (2, "bo", None, "m", "2004/01/02", None, "4"),
         (3, None, None, None, None, None, "4.5"),
         (4, " carl ", "x", "male ", "bad", "physics", None),
         (4, " carl ", "x", "male ", "bad", "physics", None)],
        "StudentID long, FirstName string, LastName string, Gender string, DateOfBirth string, Major string, "
        "GPA string")
    rows = {r.student_id: r for r in cleaning.clean_students(raw).collect()}
    assert len(rows) == 4
    assert [rows[i].gpa for i in (1, 2, 3, 4)] == [0.0, 4.0, 2.0, 2.0]
    assert rows[1].gender == "Female" and rows[2].gender is None and rows[4].gender == "Male"
    assert rows[4].first_name == "Carl" and rows[2].date_of_birth is None


def test_students_fallback_gpa_when_none_valid(spark):
    raw = spark.createDataFrame([(1, None, None, None, None, None, "n/a")],
                                "StudentID long, FirstName string, LastName string, Gender string, "
                                "DateOfBirth string, Major string, GPA string")
    assert cleaning.clean_students(raw).first().gpa == 2.75


def test_course_credits_and_defaults(spark):
    raw = spark.createDataFrame(
        [("c1", "intro", "bio", "0", None), ("C2 ", "x", "bio", "1", "ann"), ("c3", "y", "bio", "6", "b"),
         ("c4", "z", "bio", "7", "c"), ("c5", "w", "bio", "3.0", "d"), ("c5 ", "w", "bio", "3.0", "d")],
        "CourseID string, CourseName string, Department string, Credits string, Instructor string")
    rows = {r.course_id: r for r in cleaning.clean_courses(raw).collect()}
    assert [rows[c].credits for c in ("C1", "C2", "C3", "C4", "C5")] == [3, 1, 6, 3, 3]
    assert rows["C1"].instructor == "Unknown" and rows["C1"].department == "Bio"


def _master(spark, rows):
    return spark.createDataFrame(
        rows, "student_id long, course_id string, average_score double, attendance_percentage double, "
              "first_name string, last_name string, gender string, major string")


def test_overall_score_weights_enrollments_equally(spark):
    master = _master(spark, [(1, "A", 100.0, 80.0, "a", None, None, None), (1, "B", 50.0, 90.0, "a", None, None, None)])
    row = reports.student_summary(master).first()
    assert row.overall_average_score == 75.0 and row.full_name == "a"


def test_course_failed_twice_counts_twice_and_is_a_risk(spark):
    master = _master(spark, [(1, "A", 30.0, 90.0, "a", "b", None, None), (1, "A", 35.0, 90.0, "a", "b", None, None)])
    summary = reports.student_summary(master)
    row = summary.first()
    assert row.course_count == 1 and row.failed_courses == 2
    risk = reports.at_risk_students(summary).first()
    assert risk.risk_failed_courses and "Multiple failed courses" in risk.risk_reasons


def test_student_without_grades_at_risk_on_attendance(spark):
    master = _master(spark, [(1, "A", None, 50.0, "a", "b", None, None)])
    risk = reports.at_risk_students(reports.student_summary(master)).collect()
    assert len(risk) == 1 and risk[0].risk_low_score is None and risk[0].risk_reasons == "Low attendance"


def test_thresholds_are_inclusive_where_stated(spark):
    master = _master(spark, [(1, "A", 85.0, 65.0, "a", "b", None, None), (2, "A", 60.0, 70.0, "c", "d", None, None)])
    summary = reports.student_summary(master)
    assert [r.student_id for r in reports.high_performers(summary).collect()] == [1]
    assert reports.low_performers(summary).count() == 0
    assert reports.at_risk_students(summary).count() == 0


def test_half_up_rounding_of_means(spark):
    master = _master(spark, [(1, "A", 72.33, None, "a", None, None, None), (1, "B", 72.34, None, "a", None, None, None)])
    assert reports.student_summary(master).first().overall_average_score == 72.34
