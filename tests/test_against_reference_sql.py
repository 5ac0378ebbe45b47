"""Each job equals an independent DuckDB statement of the same rules."""

import os

import pytest

from termwise.operators import reference_sql as R
from termwise.plans import runs

from compare import assert_same_rows

CASES = {
    "clean_students": R.CLEAN_STUDENTS_SQL,
    "clean_courses": R.CLEAN_COURSES_SQL,
    "clean_enrollments": R.CLEAN_ENROLLMENTS_SQL,
    "clean_grades": R.CLEAN_GRADES_SQL,
    "clean_attendance": R.CLEAN_ATTENDANCE_SQL,
    "enforce_references": R.ENFORCE_REFERENCES_SQL,
    "grade_summary": R.GRADE_SUMMARY_SQL,
    "attendance_summary": R.ATTENDANCE_SUMMARY_SQL,
    "aligned_grade_summary": R.ALIGNED_GRADE_SUMMARY_SQL,
    "aligned_attendance_summary": R.ALIGNED_ATTENDANCE_SUMMARY_SQL,
    "unaligned_summaries": R.UNALIGNED_SUMMARIES_SQL,
    "performance_master": R.PERFORMANCE_MASTER_SQL,
    "student_summary": R.STUDENT_SUMMARY_SQL,
    "high_performers": R.HIGH_PERFORMERS_SQL,
    "low_performers": R.LOW_PERFORMERS_SQL,
    "at_risk_students": R.AT_RISK_STUDENTS_SQL,
    "top_students": R.TOP_STUDENTS_SQL,
    "bottom_students": R.BOTTOM_STUDENTS_SQL,
    "average_marks_by_subject": R.AVERAGE_MARKS_BY_SUBJECT_SQL,
    "average_marks_by_semester": R.AVERAGE_MARKS_BY_SEMESTER_SQL,
    "subject_pass_fail": R.SUBJECT_PASS_FAIL_SQL,
    "department_performance": R.DEPARTMENT_PERFORMANCE_SQL,
    "analytics_overview": R.ANALYTICS_OVERVIEW_SQL,
    "semester_trend": R.SEMESTER_TREND_SQL,
    "classification_counts": R.CLASSIFICATION_COUNTS_SQL,
    "risk_factor_counts": R.RISK_FACTOR_COUNTS_SQL,
    "top_subjects": R.TOP_SUBJECTS_SQL,
    "attach_gpa": R.ATTACH_GPA_SQL,
    "preferred_courses": R.PREFERRED_COURSES_SQL,
    "term_load": R.TERM_LOAD_SQL,
    "null_profile": R.NULL_PROFILE_SQL,
    "year_coverage": R.YEAR_COVERAGE_SQL,
    "baseline_present_rate": R.BASELINE_PRESENT_RATE_SQL,
    "quarantine_rejected_rows": R.QUARANTINE_REJECTED_ROWS_SQL,
    "backfill_letter_grades": R.BACKFILL_LETTER_GRADES_SQL,
    "late_arrivals_by_term": R.LATE_ARRIVALS_BY_TERM_SQL,
    "assignment_types": R.ASSIGNMENT_TYPES_SQL,
    "student_term_trend": R.STUDENT_TERM_TREND_SQL,
    "department_term_failures": R.DEPARTMENT_TERM_FAILURES_SQL,
    "consecutive_absences": R.CONSECUTIVE_ABSENCES_SQL,
    "student_credit_progress": R.STUDENT_CREDIT_PROGRESS_SQL,
    "term_early_warnings": R.TERM_EARLY_WARNINGS_SQL,
    "letter_grade_changes": R.LETTER_GRADE_CHANGES_SQL,
    "raw_quality_report": R.RAW_QUALITY_REPORT_SQL,
    "recovered_term_events": R.RECOVERED_TERM_EVENTS_SQL,
    "performance_by_every_group": R.PERFORMANCE_BY_EVERY_GROUP_SQL,
}
ORDERED = {"high_performers", "low_performers", "at_risk_students", "top_students", "bottom_students",
           "average_marks_by_semester", "analytics_overview", "semester_trend", "classification_counts",
           "year_coverage", "null_profile"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    df = getattr(runs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, CASES[name], ordered=name in ORDERED)
