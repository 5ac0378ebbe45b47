"""Per-term summaries, referential-integrity checks and the enrollment master table.

Events reach enrollments through the term key (student, course, year,
semester, term name): each event's term comes from its date. Events are
aggregated per term key *before* they meet enrollments, so grades and
attendance never multiply each other, and every aggregate merges partial
results before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.rounding import fixed_point, mean_of_fixed_point, percentage_of_count
from termwise.schemas import CLEAN_COLUMNS, TERM_KEY

# GPA assumed for a student with no record, and the range GPAs are held to when modelling.
UNKNOWN_STUDENT_GPA = 2.8
MODEL_GPA_RANGE = (1.5, 4.0)
# Letter bands: lowest mean score of each letter, best first; anything lower is F.
LETTER_BANDS = (("A", 85), ("B", 70), ("C", 55), ("D", 40))


def grade_summary(clean_grades: DataFrame) -> DataFrame:
    """Mean score (exact, half up to two decimals) and assessment count per term key."""
    return clean_grades.groupBy(*TERM_KEY).agg(
        F.sum(fixed_point(F.col("score"))).alias("_total"),
        F.count(F.lit(1)).alias("assessment_count"),
    ).select(*TERM_KEY, mean_of_fixed_point(F.col("_total"), F.col("assessment_count")).alias("average_score"),
             "assessment_count")


def attendance_summary(clean_attendance: DataFrame) -> DataFrame:
    """Attendance percentage (exact, half up to two decimals) and session count per term key."""
    return clean_attendance.groupBy(*TERM_KEY).agg(
        F.sum("attended_flag").cast("bigint").alias("_present"),
        F.count(F.lit(1)).alias("class_count"),
    ).select(*TERM_KEY, percentage_of_count(F.col("_present"), F.col("class_count")).alias("attendance_percentage"),
             "class_count")


def enforce_references(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments whose student and course both exist among the clean tables.

    Semi joins only test membership, so no enrollment is repeated or widened.
    """
    return enrollments.join(students.select("student_id"), "student_id", "left_semi").join(
        courses.select("course_id"), "course_id", "left_semi"
    ).select(*CLEAN_COLUMNS["enrollments"])


def align_summary(summary: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Summary rows whose term key belongs to a valid enrollment."""
    return summary.join(enrollments.select(*TERM_KEY), TERM_KEY, "left_semi")


def unaligned_summaries(grade_sum: DataFrame, attendance_sum: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Term keys with cleaned events but no valid enrollment, with their event counts."""
    keys = enrollments.select(*TERM_KEY)
    g = grade_sum.join(keys, TERM_KEY, "left_anti").select(
        F.lit("grades").alias("source_table"), *TERM_KEY, F.col("assessment_count").alias("event_rows"))
    a = attendance_sum.join(keys, TERM_KEY, "left_anti").select(
        F.lit("attendance").alias("source_table"), *TERM_KEY, F.col("class_count").alias("event_rows"))
    return g.unionByName(a)


def performance_master(enrollments: DataFrame, grade_sum: DataFrame, attendance_sum: DataFrame,
                       students: DataFrame, courses: DataFrame) -> DataFrame:
    """One wide row per valid enrollment: its term measures, student and course.

    Clean students and courses have one row per id, so inner joins to them
    both keep exactly the enrollments of known students and courses and attach
    their attributes, without a separate membership check (and its shuffle).
    Left joins to the summaries keep every enrollment; missing measures stay
    NULL, never 0. The summaries may be aligned or not: a left join only picks
    matching keys. Measures come first, so that enrollments are moved to them
    before names and other texts make the rows wide.
    """
    measured = enrollments.join(grade_sum, TERM_KEY, "left").join(attendance_sum, TERM_KEY, "left")
    known = measured.join(students, "student_id", "inner").join(courses, "course_id", "inner")
    return known.select(*CLEAN_COLUMNS["master"])


def letter_for_mean(total, n):
    """Letter band of the exact mean ``total / n`` (compared without dividing)."""
    out = None
    for letter, floor in LETTER_BANDS:
        cond = total >= F.lit(floor) * n
        out = F.when(cond, F.lit(letter)) if out is None else out.when(cond, F.lit(letter))
    return F.when(n > 0, out.otherwise(F.lit("F")))


def _with_derived_letters(enrollments: DataFrame, scored_rows: DataFrame) -> DataFrame:
    """Enrollments with column derived_grade: the band of the term's mean score, or the old letter without scores."""
    key = ["student_id", "course_id", "year", "term_name"]
    derived = scored_rows.groupBy(*key).agg(
        F.sum(fixed_point(F.col("score"))).alias("_total"), F.count(F.lit(1)).alias("_n")
    ).select(*key, letter_for_mean(F.col("_total"), F.col("_n")).alias("_derived"))
    return enrollments.join(derived, key, "left").withColumn("derived_grade", F.coalesce("_derived", "enrollment_grade"))


def backfill_letter_grades(enrollments: DataFrame, scored_rows: DataFrame) -> DataFrame:
    """Replace each enrollment's letter with the band of its term's mean score.

    ``scored_rows`` are assessments with a valid score and date, repeats
    included. An enrollment without scores keeps its cleaned letter.
    """
    return _with_derived_letters(enrollments, scored_rows).withColumn("enrollment_grade", F.col("derived_grade")).select(
        *CLEAN_COLUMNS["enrollments"])


def letter_grade_changes(enrollments: DataFrame, scored_rows: DataFrame) -> DataFrame:
    """Enrollments per pair of recorded letter and the letter that ``backfill_letter_grades`` gives, null included."""
    return _with_derived_letters(enrollments, scored_rows).groupBy(
        F.col("enrollment_grade").alias("recorded_grade"), "derived_grade").agg(F.count(F.lit(1)).alias("enrollment_count"))


def modelling_gpa(gpa: Column) -> Column:
    """A clean GPA for modelling: 2.8 when unknown, held to 1.5-4.0."""
    lo, hi = MODEL_GPA_RANGE
    return F.least(F.greatest(F.coalesce(gpa, F.lit(UNKNOWN_STUDENT_GPA)), F.lit(lo)), F.lit(hi))


def attach_gpa(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Each enrollment's student GPA for modelling: 2.8 when unknown, held to 1.5-4.0."""
    joined = enrollments.select("enrollment_id", "student_id").join(
        students.select("student_id", "gpa"), "student_id", "left"
    )
    return joined.select("enrollment_id", "student_id", modelling_gpa(F.col("gpa")).alias("gpa"))


def preferred_courses(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Every (student, course) where the student's major equals the course's department.

    An equi-join on major = department; students with a NULL major match nothing.
    There are only a handful of departments, so the students of each are salted
    over many tasks (see ``termwise.operators.joins``).
    """
    from termwise.operators.joins import join_dimension

    s = students.select("student_id", F.col("major").alias("department")).filter(F.col("department").isNotNull())
    c = courses.select("course_id", "department").filter(F.col("department").isNotNull())
    return join_dimension(s, c, ["department"], "inner", salt_source=["student_id"]).select(
        "student_id", "course_id", "department")


def term_load(enrollments: DataFrame) -> DataFrame:
    """Number of courses per student and term (Spring and Summer are separate terms)."""
    return enrollments.groupBy("student_id", "year", "term_name").agg(F.count(F.lit(1)).alias("enrollment_count"))
