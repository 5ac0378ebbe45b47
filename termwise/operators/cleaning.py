"""Cleaners that turn raw registrar tables into typed, deduplicated tables.

Each cleaner is a pure ``DataFrame -> DataFrame`` function made of built-in
expressions. The order of steps matters and is part of the result: event
tables drop their repeats while score, status and date are still raw text, so
``quiz`` and ``Quiz`` both survive while two identical deliveries collapse.

Where a key repeats and any one row may survive, the survivor is the smallest
raw row of the key. It is found with a grouped ``min`` over a struct, which
aggregates partially before the shuffle, so a key holding a large share of the
rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.calendar import semester_of_term, term_from_label, term_of_date
from termwise.functions.parse import decimal_number, in_range, strict_date, tolerant_date, whole_number
from termwise.functions.rounding import fixed_point
from termwise.functions.text import capitalized, normalized_key, spaces_trimmed, whitelisted
from termwise.schemas import CLEAN_COLUMNS

LETTER_GRADES = ("A", "B", "C", "D", "F")
GENDERS = ("Male", "Female")
ATTENDANCE_STATUSES = ("Present", "Absent")
# GPA used when no student has a valid one.
FALLBACK_GPA = 2.75
# Credits given to a course whose credits are missing or invalid.
DEFAULT_CREDITS = 3
VALID_YEARS = (2000, 2100)


def _typed(df: DataFrame, name: str):
    return df.schema[name].dataType


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key: the smallest by the remaining columns."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_survivor"))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_survivor.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def student_number(df: DataFrame) -> Column:
    """StudentID of a raw table as a whole number, also where it is written like ``7.0``; null if it is none."""
    return whole_number(F.col("StudentID"), _typed(df, "StudentID"), "bigint")


def clean_students(raw: DataFrame) -> DataFrame:
    """One clean row per student id, invalid GPAs replaced by the mean valid GPA."""
    keyed = raw.select(
        student_number(raw).alias("student_id"),
        "FirstName", "LastName", "Gender", "DateOfBirth", "Major", "GPA",
    ).filter(F.col("student_id").isNotNull())
    survivors = one_row_per_key(keyed, ["student_id"])
    shaped = survivors.select(
        "student_id",
        capitalized(F.col("FirstName")).alias("first_name"),
        capitalized(F.col("LastName")).alias("last_name"),
        whitelisted(F.col("Gender"), GENDERS).alias("gender"),
        strict_date(F.col("DateOfBirth")).alias("date_of_birth"),
        capitalized(F.col("Major")).alias("major"),
        in_range(decimal_number(F.col("GPA"), _typed(raw, "GPA")), 0.0, 4.0).alias("gpa"),
    )
    # The mean valid GPA is a scalar subquery: computed once, then used as a value.
    mean_gpa = shaped.agg(F.try_divide(F.sum(fixed_point(F.col("gpa"))).cast("double"), F.count("gpa"))).scalar()
    return shaped.select(
        *[c for c in CLEAN_COLUMNS["students"] if c != "gpa"],
        F.coalesce(F.col("gpa"), mean_gpa, F.lit(FALLBACK_GPA)).alias("gpa"),
    )


def clean_courses(raw: DataFrame) -> DataFrame:
    """One clean row per normalised course id, with default credits and instructor."""
    keyed = raw.select(
        normalized_key(F.col("CourseID")).alias("course_id"), "CourseName", "Department", "Credits", "Instructor"
    ).filter(F.col("course_id").isNotNull())
    survivors = one_row_per_key(keyed, ["course_id"])
    credits = in_range(whole_number(F.col("Credits"), _typed(raw, "Credits"), "int"), 1, 6)
    return survivors.select(
        "course_id",
        capitalized(F.col("CourseName")).alias("course_name"),
        capitalized(F.col("Department")).alias("department"),
        F.coalesce(credits, F.lit(DEFAULT_CREDITS)).alias("credits"),
        F.coalesce(capitalized(F.col("Instructor")), F.lit("Unknown")).alias("instructor"),
    )


def clean_enrollments(raw: DataFrame) -> DataFrame:
    """Typed enrollments with normalised labels; one row per id, then per term registration."""
    term = term_from_label(F.col("Semester"))
    grade = F.upper(spaces_trimmed(F.col("Grade")))
    source = spaces_trimmed(F.col("Source"))
    shaped = raw.select(
        whole_number(F.col("EnrollmentID"), _typed(raw, "EnrollmentID"), "bigint").alias("enrollment_id"),
        student_number(raw).alias("student_id"),
        normalized_key(F.col("CourseID")).alias("course_id"),
        term.alias("term_name"),
        semester_of_term(term).alias("semester"),
        whole_number(F.col("Year"), _typed(raw, "Year"), "int").alias("year"),
        F.when(grade.isin(*LETTER_GRADES), grade).alias("enrollment_grade"),
        F.when(F.length(source) > 0, capitalized(F.col("Source"))).otherwise(F.lit("Unknown")).alias("source"),
    )
    valid = shaped.dropna(subset=["enrollment_id", "student_id", "course_id", "term_name", "year"]).filter(
        F.col("year").between(*VALID_YEARS)
    )
    by_id = one_row_per_key(valid, ["enrollment_id"])
    by_term = one_row_per_key(
        by_id.select("student_id", "course_id", "year", "term_name", "enrollment_id", "semester",
                     "enrollment_grade", "source"),
        ["student_id", "course_id", "year", "term_name"],
    )
    return by_term.select(*CLEAN_COLUMNS["enrollments"])


def _event_keys(raw: DataFrame) -> list[Column]:
    return [student_number(raw).alias("student_id"), normalized_key(F.col("CourseID")).alias("course_id")]


def with_calendar(df: DataFrame) -> DataFrame:
    """Add year, term_name and semester of event_date, which isn't null in any row.

    The fallbacks are never used. They tell Spark that these join keys can't be
    null; it would otherwise check that in the scan, parsing every date again.
    """
    term = term_of_date(F.col("event_date"))
    return df.withColumns({"year": F.coalesce(F.year("event_date"), F.lit(0)), "term_name": F.coalesce(term, F.lit("")),
                           "semester": F.coalesce(semester_of_term(term), F.lit(0))})


# Raw rows equal in these columns are one delivery repeated (ids aside).
GRADE_REPEAT_KEY = ["student_id", "course_id", "AssignmentType", "Score", "Date"]
ATTENDANCE_REPEAT_KEY = ["student_id", "course_id", "AttendanceStatus", "Date"]


def parse_grade_values(keyed: DataFrame, score_type) -> DataFrame:
    return keyed.withColumns({
        "assignment_type": capitalized(F.col("AssignmentType")),
        "score": in_range(decimal_number(F.col("Score"), score_type), 0.0, 100.0),
        "event_date": tolerant_date(F.col("Date")),
    })


def parse_attendance_values(keyed: DataFrame) -> DataFrame:
    return keyed.withColumns({
        "attendance_status": whitelisted(F.col("AttendanceStatus"), ATTENDANCE_STATUSES),
        "event_date": tolerant_date(F.col("Date")),
    })


def by_course_of_student(events: DataFrame) -> DataFrame:
    """Bring the events of a student's course together. Repeats and terms are then found without moving rows again."""
    return events.repartition("student_id", "course_id")


def grade_rows(raw: DataFrame, *extra: Column, by_course: bool = False) -> DataFrame:
    """Every raw assessment with normalised keys and parsed values; repeats kept.

    by_course also brings the rows of a student's course together, before their
    values are parsed, so that only the raw text is moved.
    """
    keyed = raw.select(*_event_keys(raw), "AssignmentType", "Score", "Date", *extra)
    return parse_grade_values(by_course_of_student(keyed) if by_course else keyed, _typed(raw, "Score"))


def attendance_rows(raw: DataFrame, *extra: Column, by_course: bool = False) -> DataFrame:
    """Every raw session with normalised keys and parsed values; repeats kept. by_course is that of ``grade_rows``."""
    keyed = raw.select(*_event_keys(raw), "AttendanceStatus", "Date", *extra)
    return parse_attendance_values(by_course_of_student(keyed) if by_course else keyed)


def _valid_grades(parsed: DataFrame) -> DataFrame:
    valid = parsed.dropna(subset=["student_id", "course_id", "score", "event_date"])
    return with_calendar(valid).select(*CLEAN_COLUMNS["grades"])


def _valid_attendance(parsed: DataFrame) -> DataFrame:
    valid = parsed.dropna(subset=["student_id", "course_id", "attendance_status", "event_date"])
    flagged = valid.withColumn("attended_flag", F.when(F.col("attendance_status") == "Present", 1).otherwise(0))
    return with_calendar(flagged).select(*CLEAN_COLUMNS["attendance"])


def clean_grades(raw: DataFrame) -> DataFrame:
    """Clean assessments: raw repeats removed first, then invalid scores and dates dropped."""
    distinct_raw = by_course_of_student(raw.select(*_event_keys(raw), "AssignmentType", "Score", "Date")).distinct()
    return _valid_grades(parse_grade_values(distinct_raw, _typed(raw, "Score")))


def clean_attendance(raw: DataFrame) -> DataFrame:
    """Clean sessions: raw repeats removed first, then unknown statuses and bad dates dropped."""
    distinct_raw = by_course_of_student(raw.select(*_event_keys(raw), "AttendanceStatus", "Date")).distinct()
    return _valid_attendance(parse_attendance_values(distinct_raw))


def valid_grade_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Assessments that pass cleaning, before raw repeats are removed (every raw row counts)."""
    parsed = grade_rows(raw, *extra)
    valid = parsed.dropna(subset=["student_id", "course_id", "score", "event_date"])
    return with_calendar(valid)


def valid_attendance_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Sessions that pass cleaning, before raw repeats are removed (every raw row counts)."""
    parsed = attendance_rows(raw, *extra)
    valid = parsed.dropna(subset=["student_id", "course_id", "attendance_status", "event_date"])
    return with_calendar(valid.withColumn(
        "attended_flag", F.when(F.col("attendance_status") == "Present", 1).otherwise(0)
    ))


# Why cleaning drops a row that is no repeat, and when; the first reason counts.
_GRADE_CHECKS = [("bad_key", "student_id is null or course_id is null"), ("bad_score", "score is null"), ("bad_date", "event_date is null")]
_ATTENDANCE_CHECKS = [_GRADE_CHECKS[0], ("bad_status", "attendance_status is null"), _GRADE_CHECKS[2]]


def _with_copies(events: DataFrame, repeat_key: list[str]) -> DataFrame:
    """Mark the first row of each repeat group, by record id, and the rows that repeat it under another id."""
    copies = Window.partitionBy(*repeat_key).orderBy(F.col("record_id").asc_nulls_last())
    first_id = F.first_value("record_id").over(copies.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.withColumns({"is_first": F.row_number().over(copies) == 1, "is_repeat": F.col("record_id") != first_id})


def _reason(checks: list[tuple[str, str]]) -> Column:
    """The first reason for which cleaning drops a row; null if there is none."""
    reason = F.when(F.col("is_repeat"), F.lit("repeat"))
    for name, condition in checks:
        reason = reason.when(F.expr(condition), F.lit(name))
    return reason.alias("reason")


def _rejected(parsed: DataFrame, repeat_key: list[str], checks: list[tuple[str, str]]) -> DataFrame:
    """Rows of one parsed event table that cleaning drops, with the first failing reason.

    The kept copy of a repeat group is its smallest record id.
    """
    return _reasons(_with_copies(parsed, repeat_key).select(F.col("record_id").cast("bigint").alias("record_id"), _reason(checks)))


def _reasons(judged: DataFrame) -> DataFrame:
    return judged.select("record_id", "reason").filter(F.col("reason").isNotNull())


def _by_source(grades: DataFrame, attendance: DataFrame) -> DataFrame:
    return grades.select(F.lit("grades").alias("source_table"), "record_id", "reason").unionByName(
        attendance.select(F.lit("attendance").alias("source_table"), "record_id", "reason"))


def quarantine_rejected_rows(raw_grades: DataFrame, raw_attendance: DataFrame) -> DataFrame:
    """Every raw event row that cleaning removes, with the first reason it fails:
    'repeat', then 'bad_score' (grades) or 'bad_status' (attendance), then 'bad_date'.
    Kept plus rejected rows equal the raw row count of each table."""
    return _by_source(
        _rejected(grade_rows(raw_grades, F.col("GradeID").alias("record_id")), GRADE_REPEAT_KEY, _GRADE_CHECKS),
        _rejected(attendance_rows(raw_attendance, F.col("AttendanceID").alias("record_id")), ATTENDANCE_REPEAT_KEY, _ATTENDANCE_CHECKS))


def judged_grades(raw: DataFrame) -> DataFrame:
    """Every raw assessment with its parsed values, the reason for which cleaning drops it, and whether it is the first of its copies.

    For callers that need clean and rejected rows: the raw text is moved and
    sorted once, and left out of the result, which is small enough to keep.
    """
    keyed = by_course_of_student(raw.select(*_event_keys(raw), "AssignmentType", "Score", "Date", F.col("GradeID").alias("record_id")))
    parsed = parse_grade_values(_with_copies(keyed, GRADE_REPEAT_KEY), _typed(raw, "Score"))
    return parsed.select("student_id", "course_id", "assignment_type", "score", "event_date",
                         F.col("record_id").cast("bigint").alias("record_id"), _reason(_GRADE_CHECKS), "is_first")


def judged_attendance(raw: DataFrame) -> DataFrame:
    """Every raw session in the way of ``judged_grades``."""
    keyed = by_course_of_student(raw.select(*_event_keys(raw), "AttendanceStatus", "Date", F.col("AttendanceID").alias("record_id")))
    parsed = parse_attendance_values(_with_copies(keyed, ATTENDANCE_REPEAT_KEY))
    return parsed.select("student_id", "course_id", "attendance_status", "event_date",
                         F.col("record_id").cast("bigint").alias("record_id"), _reason(_ATTENDANCE_CHECKS), "is_first")


def passed_grades(judged: DataFrame) -> DataFrame:
    """``clean_grades`` of a raw table from its ``judged_grades``."""
    return _valid_grades(judged.where(F.col("is_first") & F.col("reason").isNull()))


def passed_attendance(judged: DataFrame) -> DataFrame:
    """``clean_attendance`` of a raw table from its ``judged_attendance``."""
    return _valid_attendance(judged.where(F.col("is_first") & F.col("reason").isNull()))


def rejected_rows(grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """``quarantine_rejected_rows`` of raw tables from their judged rows."""
    return _by_source(_reasons(grades), _reasons(attendance))


def prepare_seed_enrollments(raw: DataFrame, raw_students: DataFrame, raw_courses: DataFrame,
                             years: tuple[int, ...] = (2022, 2023, 2024, 2025)) -> DataFrame:
    """Seed enrollments for scaling up a dataset.

    Numbers are coerced, the course id trimmed (case kept), the term label
    normalised, letters kept only when A-F, a missing source becomes
    'Original'. Rows must name a known student, a known course (exact raw id)
    and a listed year. Then the first row in input order is kept per
    EnrollmentID and per (StudentID, CourseID, Year, term). Input order is that
    of column _pos (see ``sources.raw.with_stored_order``), or of the rows as
    they come if raw has none.
    """
    ordered = raw if "_pos" in raw.columns else raw.withColumn("_pos", F.monotonically_increasing_id())
    term = term_from_label(F.col("Semester"), strip_all_whitespace=True)
    grade = F.upper(F.trim(F.col("Grade").cast("string"), F.lit(" \t\n\r")))
    shaped = ordered.select(
        whole_number(F.col("EnrollmentID"), _typed(raw, "EnrollmentID"), "bigint").alias("EnrollmentID"),
        student_number(raw).alias("StudentID"),
        F.trim(F.col("CourseID").cast("string"), F.lit(" \t\n\r")).alias("CourseID"),
        term.alias("Semester"),
        whole_number(F.col("Year"), _typed(raw, "Year"), "int").alias("Year"),
        F.when(grade.isin(*LETTER_GRADES), grade).alias("Grade"),
        (F.trim(F.col("Source").cast("string"), F.lit(" \t\n\r")) if "Source" in raw.columns else F.lit(None))
        .alias("_source"),
        "_pos",
    ).withColumn("Source", F.coalesce(F.col("_source"), F.lit("Original"))).drop("_source")
    complete = shaped.dropna(subset=["EnrollmentID", "StudentID", "CourseID", "Semester", "Year"]).filter(
        F.col("Year").isin(*years)
    )
    known_students = raw_students.select(student_number(raw_students).alias("StudentID")).dropna()
    known_courses = raw_courses.select(F.col("CourseID").cast("string").alias("CourseID")).dropna()
    known = complete.join(known_students, "StudentID", "left_semi").join(known_courses, "CourseID", "left_semi")
    first_by_id = _first_in_order(known, ["EnrollmentID"])
    first_by_term = _first_in_order(first_by_id, ["StudentID", "CourseID", "Year", "Semester"])
    return first_by_term.select("EnrollmentID", "StudentID", "CourseID", "Semester", "Year", "Grade", "Source")


def _first_in_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest row (by ``_pos``) of each key, via a grouped min over a struct led by the position."""
    rest = [c for c in df.columns if c not in keys and c != "_pos"]
    picked = df.groupBy(*keys).agg(F.min(F.struct("_pos", *rest)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in ["_pos", *rest]])
