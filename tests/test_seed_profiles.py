"""Profiles of a seed, grown courses, fitted lines and profile lists, on rows whose results are plain to see."""

import pytest

from termwise.operators import fits, reports

COURSES = "CourseID string, CourseName string, Department string, Credits string, Instructor string"


@pytest.fixture
def courses(spark):
    return spark.createDataFrame([("COURSE9", "Sets", "Physics", "3", None), ("course12", "Waves", "physics", "3", "X"),
                                  ("COURSE40 ", "Rings", None, "4", "Y"), ("SEMINAR", "Talks", "Physics", None, "Z")], COURSES)


def test_attendance_line_ignores_enrollments_without_attendance(spark):
    rows = [(2.0, 60.0), (3.0, 70.0), (4.0, 80.0), (1.0, None)]
    line = fits.attendance_gpa_fit(spark.createDataFrame(rows, "gpa double, attendance_percentage double")).first()
    assert (line.slope, line.intercept, line.n_rows) == (pytest.approx(0.1), pytest.approx(0.4), 3)


def test_profile_lists_take_the_first_of_their_order(spark):
    scores = [(1, 91.0, 70.0), (2, 88.5, 99.0), (3, 95.0, 50.0), (4, 91.0, 60.0), (5, None, 10.0)]
    rows = [(i, f"Student {i}", "Physics", score, attendance, i % 2, "Low attendance") for i, score, attendance in scores]
    cohort = spark.createDataFrame(rows, "student_id long, full_name string, major string, overall_average_score double, "
                                         "overall_attendance_percentage double, failed_courses long, risk_reasons string")
    graded = cohort.where("overall_average_score IS NOT NULL")
    assert [r.student_id for r in reports.high_performer_profiles(graded, 3).collect()] == [3, 1, 4]
    assert [r.student_id for r in reports.low_performer_profiles(graded, 3).collect()] == [2, 1, 4]
    assert reports.low_performer_profiles(graded.where("false")).isEmpty()
    at_risk = reports.at_risk_profiles(cohort, 3)
    assert [r.student_id for r in at_risk.collect()] == [5, 2, 4] and at_risk.columns == cohort.columns
