"""Ready-to-run jobs over a raw dataset folder.

Every function here takes a Spark session and the folder holding the five raw
tables (Parquet) and returns the job's result as a DataFrame, without running
it. They compose the operators in ``termwise.operators`` over the lazily built
clean model, so Spark plans each job as a whole from the raw scans.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from termwise.operators import advising, cleaning, fits, likely_matches, model, profiling, recovery, reports, risk_model, timeliness, transcripts
from termwise.plans.model import CleanModel, build_model
from termwise.sources.raw import read_raw_tables, with_stored_order


def load_model(spark: SparkSession, data_dir: str) -> CleanModel:
    return build_model(read_raw_tables(spark, data_dir))


# Cleaning -----------------------------------------------------------------

def clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).students


def clean_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).courses


def clean_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).all_enrollments


def clean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).grades


def clean_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).attendance


def enforce_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).enrollments


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return cleaning.quarantine_rejected_rows(raw.grades, raw.attendance)


def prepare_seed_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _seed(spark, data_dir)[1]


def backfill_letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return model.backfill_letter_grades(m.all_enrollments, cleaning.valid_grade_rows(m.raw.grades))


# Summaries and the master ------------------------------------------------

def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).grade_summary


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).attendance_summary


def aligned_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).aligned_grade_summary


def aligned_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).aligned_attendance_summary


def unaligned_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return model.unaligned_summaries(m.grade_summary, m.attendance_summary, m.enrollments)


def performance_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).master


def attach_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return model.attach_gpa(m.all_enrollments, m.students)


def preferred_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return model.preferred_courses(m.students, m.courses)


def term_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.term_load(load_model(spark, data_dir).all_enrollments)


# Reports -------------------------------------------------------------------

def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_summary(load_model(spark, data_dir).master)


def average_marks_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_marks_by_subject(load_model(spark, data_dir).master)


def approx_subject_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_subject_student_counts(load_model(spark, data_dir).master)


def average_marks_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_marks_by_semester(load_model(spark, data_dir).master)


def subject_pass_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subject_pass_fail(load_model(spark, data_dir).master)


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_performance(load_model(spark, data_dir).master)


def high_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_performers(student_summary(spark, data_dir))


def low_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_performers(student_summary(spark, data_dir))


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.at_risk_students(student_summary(spark, data_dir))


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_students(student_summary(spark, data_dir))


def bottom_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bottom_students(student_summary(spark, data_dir))


def high_performer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_performer_profiles(high_performers(spark, data_dir))


def low_performer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_performer_profiles(low_performers(spark, data_dir))


def at_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.at_risk_profiles(at_risk_students(spark, data_dir))


def analytics_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return reports.analytics_overview(m.students, m.courses, m.master)


def top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_subjects(average_marks_by_subject(spark, data_dir))


def semester_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.semester_trend(average_marks_by_semester(spark, data_dir))


def classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classification_counts(student_summary(spark, data_dir))


def risk_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_factor_counts(at_risk_students(spark, data_dir))


def score_gpa_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fits.score_gpa_fit(load_model(spark, data_dir).master)


def attendance_gpa_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fits.attendance_gpa_fit(load_model(spark, data_dir).master)


def late_arrivals_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return timeliness.late_arrivals_by_term(raw.grades, raw.attendance)


# Profiles of raw tables ------------------------------------------------------

def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, seed = _seed(spark, data_dir)
    return profiling.category_distribution(raw.students, raw.courses, seed)


def assignment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.assignment_types(read_raw_tables(spark, data_dir).grades)


def baseline_present_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.baseline_present_rate(read_raw_tables(spark, data_dir).attendance)


def next_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, seed = _seed(spark, data_dir)
    return profiling.next_keys(raw.students, raw.courses, seed)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return profiling.null_profile(raw.grades, raw.attendance)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return profiling.year_coverage(raw.enrollments, raw.grades, raw.attendance)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.plans.jobs import stage_row_counts as counts

    m = load_model(spark, data_dir)
    return counts(m.raw, m)


# Deliberate faults and renumbering (shown with the fault rates the scale-up uses) --------

DEFAULT_SEED = 42


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from termwise.sources.raw import read_raw_table

    return read_raw_table(spark, data_dir, name)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import faults

    return faults.inject_nulls(_raw(spark, data_dir, "grades"), "Score", 0.02, DEFAULT_SEED, ["GradeID"])


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import faults

    return faults.inject_duplicates(_raw(spark, data_dir, "attendance"), 0.01, DEFAULT_SEED, ["AttendanceID"])


def inject_case_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import faults

    return faults.inject_case_noise(_raw(spark, data_dir, "attendance"), "AttendanceStatus", 0.03, DEFAULT_SEED,
                                    ["AttendanceID"])


def inject_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import faults

    return faults.inject_bad_values(_raw(spark, data_dir, "grades"), "Score", 0.01, ["-10", "-5", "105", "120"],
                                    DEFAULT_SEED, ["GradeID"])


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import faults

    att = _raw(spark, data_dir, "attendance")
    return faults.assign_dense_ids(att, "AttendanceID", ["RecordedAt", "AttendanceID"], start=1)


# Scaling a seed dataset up (the raw tables serve as the seed) ------------------------

def _seed(spark: SparkSession, data_dir: str):
    raw = read_raw_tables(spark, data_dir)
    seed_enrollments = cleaning.prepare_seed_enrollments(with_stored_order(raw.enrollments), raw.students, raw.courses)
    return raw, seed_enrollments


def expand_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubles the seed student table."""
    from termwise.operators import expand

    students = read_raw_tables(spark, data_dir).students
    return expand.expand_students(students, 2 * students.count(), DEFAULT_SEED)


def expand_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubles the seed course catalogue."""
    from termwise.operators import expand

    courses = read_raw_tables(spark, data_dir).courses
    return expand.expand_courses(courses, 2 * courses.count(), DEFAULT_SEED)


def expand_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import expand

    raw, seed_enrollments = _seed(spark, data_dir)
    return expand.expand_enrollments(raw.students, raw.courses, seed_enrollments, DEFAULT_SEED)


def expand_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import expand

    raw, seed_enrollments = _seed(spark, data_dir)
    types = [r[0] for r in profiling.assignment_types(raw.grades).collect()]
    return expand.expand_grades(seed_enrollments, raw.students, sorted(types), DEFAULT_SEED)


def expand_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    from termwise.operators import expand

    raw, seed_enrollments = _seed(spark, data_dir)
    rate = profiling.baseline_present_rate(raw.attendance).first()[0]
    return expand.expand_attendance(seed_enrollments, raw.students, rate, DEFAULT_SEED)


def student_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_term_trend(load_model(spark, data_dir).master)


def department_term_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_term_failures(load_model(spark, data_dir).master)


def subject_attendance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subject_attendance_gap(load_model(spark, data_dir).master)


def course_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.course_load_outcomes(load_model(spark, data_dir).master)


def performance_by_every_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.performance_by_every_group(load_model(spark, data_dir).master)


def recovered_term_events(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return recovery.recovered_term_events(m.grades, m.attendance, m.enrollments)


def likely_same_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return likely_matches.likely_same_students(load_model(spark, data_dir).students)


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    letters = model.backfill_letter_grades(m.enrollments, cleaning.valid_grade_rows(m.raw.grades))
    return transcripts.student_transcripts(letters, m.students, m.courses)


# Reports for advisers ------------------------------------------------------

def consecutive_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    return advising.consecutive_absences(load_model(spark, data_dir).attendance)


def student_credit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return advising.student_credit_progress(load_model(spark, data_dir).master)


def term_early_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings as of 15 October 2025, half-way through that year's Fall term."""
    m = load_model(spark, data_dir)
    return advising.term_early_warnings(m.enrollments, m.raw.grades, m.raw.attendance, datetime(2025, 10, 15, tzinfo=timezone.utc))


def next_semester_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk in the second semester of 2025, the last of the calendar."""
    return risk_model.next_semester_risk(load_model(spark, data_dir).master, 2025, 2)


def letter_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    return model.letter_grade_changes(m.all_enrollments, cleaning.valid_grade_rows(m.raw.grades))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_quality_report(read_raw_tables(spark, data_dir))
