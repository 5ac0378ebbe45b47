"""The expansion job: grow a seed dataset and dirty it on purpose.

Students and courses grow to their targets and receive their faults first,
so a blanked major or a lower-cased department loses its course preference,
as in real exports. Enrollments are topped up, assessments and sessions are
generated for every enrollment, their faults are injected, repeated records
are renumbered, and letter grades are backfilled from the generated scores.
The five raw tables are written as headered CSV folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.config import require_checkpoint_dir
from termwise.functions.text import normalized_key
from termwise.operators import cleaning, expand, faults, model, profiling
from termwise.sources.csv_io import write_table_csv
from termwise.sources.raw import read_raw_tables, with_stored_order

# Fault rates and invalid-value pools of each generated table.
STUDENT_FAULTS = {"major_null": 0.003, "gender_upper": 0.005, "gpa_bad": 0.003}
BAD_GPAS = ("4.5", "-0.5", "5.0")
COURSE_FAULTS = {"instructor_null": 0.02, "department_lower": 0.01}
GRADE_FAULTS = {"score_null": 0.02, "score_bad": 0.01, "type_case": 0.02, "date_bad": 0.003, "duplicates": 0.01}
BAD_SCORES = ("-10", "-5", "105", "120")
BAD_GRADE_DATES = ("2024/13/01", "not_a_date", "2023-02-30")
ATTENDANCE_FAULTS = {"status_null": 0.02, "status_case": 0.03, "date_bad": 0.003, "duplicates": 0.01}
BAD_ATTENDANCE_DATES = ("2025/15/02", "wrong_date", "2022-02-31")


def scale_up_dataset(spark: SparkSession, seed_dir: str, output_dir: str, target_students: int,
                     target_courses: int, seed: int = 42, seed_format: str = "parquet") -> DataFrame:
    """Write five grown, deliberately dirty raw tables; returns (table_name, row_count).

    seed_format is parquet or csv, as the seed's tables are stored.
    """
    require_checkpoint_dir(spark)
    raw = read_raw_tables(spark, seed_dir, seed_format)
    types = sorted(r[0] for r in profiling.assignment_types(raw.grades).collect())
    present_rate = profiling.baseline_present_rate(raw.attendance).first()[0]

    students = expand.expand_students(raw.students, target_students, seed)
    students = faults.inject_nulls(students, "Major", STUDENT_FAULTS["major_null"], seed, ["StudentID", "GPA"])
    students = faults.inject_case_noise(students, "Gender", STUDENT_FAULTS["gender_upper"], seed,
                                        ["StudentID", "GPA"], forms=("upper",))
    students = faults.inject_bad_values(students, "GPA", STUDENT_FAULTS["gpa_bad"], BAD_GPAS, seed,
                                        ["StudentID", "FirstName"]).checkpoint()

    courses = expand.expand_courses(raw.courses, target_courses, seed)
    courses = faults.inject_nulls(courses, "Instructor", COURSE_FAULTS["instructor_null"], seed, ["CourseID", "CourseName"])
    courses = faults.inject_case_noise(courses, "Department", COURSE_FAULTS["department_lower"], seed,
                                       ["CourseID", "CourseName"], forms=("lower",)).checkpoint()

    seed_enrollments = cleaning.prepare_seed_enrollments(with_stored_order(raw.enrollments), students, courses)
    enrollments = expand.expand_enrollments(students, courses, seed_enrollments, seed).checkpoint()

    grades = expand.expand_grades(enrollments, students, types, seed)
    found = faults.cut_offs(grades, {"null:Score": GRADE_FAULTS["score_null"], "bad:Score": GRADE_FAULTS["score_bad"],
                                     "case:AssignmentType": GRADE_FAULTS["type_case"], "bad:Date": GRADE_FAULTS["date_bad"],
                                     "duplicate": GRADE_FAULTS["duplicates"]}, seed, ["GradeID"])
    grades = faults.inject_nulls(grades, "Score", GRADE_FAULTS["score_null"], seed, ["GradeID"], known=found)
    grades = faults.inject_bad_values(grades, "Score", GRADE_FAULTS["score_bad"], BAD_SCORES, seed, ["GradeID"], known=found)
    grades = faults.inject_case_noise(grades, "AssignmentType", GRADE_FAULTS["type_case"], seed, ["GradeID"], known=found)
    grades = faults.inject_bad_values(grades, "Date", GRADE_FAULTS["date_bad"], BAD_GRADE_DATES, seed, ["GradeID"], known=found)
    grades = faults.inject_duplicates(grades, GRADE_FAULTS["duplicates"], seed, ["GradeID"], known=found)
    grades = faults.assign_dense_ids(grades.withColumn("_copy", F.monotonically_increasing_id()), "GradeID",
                                     ["GradeID", "_copy"]).drop("_copy").checkpoint()

    attendance = expand.expand_attendance(enrollments, students, present_rate, seed)
    found = faults.cut_offs(attendance, {"null:AttendanceStatus": ATTENDANCE_FAULTS["status_null"],
                                         "case:AttendanceStatus": ATTENDANCE_FAULTS["status_case"],
                                         "bad:Date": ATTENDANCE_FAULTS["date_bad"],
                                         "duplicate": ATTENDANCE_FAULTS["duplicates"]}, seed, ["AttendanceID"])
    attendance = faults.inject_nulls(attendance, "AttendanceStatus", ATTENDANCE_FAULTS["status_null"], seed,
                                     ["AttendanceID"], known=found)
    attendance = faults.inject_case_noise(attendance, "AttendanceStatus", ATTENDANCE_FAULTS["status_case"], seed,
                                          ["AttendanceID"], known=found)
    attendance = faults.inject_bad_values(attendance, "Date", ATTENDANCE_FAULTS["date_bad"], BAD_ATTENDANCE_DATES,
                                          seed, ["AttendanceID"], known=found)
    attendance = faults.inject_duplicates(attendance, ATTENDANCE_FAULTS["duplicates"], seed, ["AttendanceID"], known=found)
    attendance = faults.assign_dense_ids(attendance.withColumn("_copy", F.monotonically_increasing_id()),
                                         "AttendanceID", ["AttendanceID", "_copy"]).drop("_copy")

    scored = cleaning.valid_grade_rows(grades)
    keyed = enrollments.select(
        F.col("EnrollmentID").alias("enrollment_id"), F.col("StudentID").alias("student_id"),
        normalized_key(F.col("CourseID")).alias("course_id"), F.col("Semester").alias("term_name"), F.lit(None).alias("semester"),
        F.col("Year").alias("year"), F.col("Grade").alias("enrollment_grade"), F.col("Source").alias("source"))
    letters = model.backfill_letter_grades(keyed, scored).select(
        F.col("enrollment_id").alias("EnrollmentID"), F.col("enrollment_grade").alias("Grade"))
    backfilled = enrollments.drop("Grade").join(letters, "EnrollmentID").select(*enrollments.columns)

    outputs = {"students": students, "courses": courses, "enrollments": backfilled, "grades": grades,
               "attendance": attendance}
    sizes = []
    for name, df in outputs.items():
        write_table_csv(df, os.path.join(output_dir, f"{name}.csv"))
        sizes.append((name, spark.read.option("header", True).csv(os.path.join(output_dir, f"{name}.csv")).count()))
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")
