"""Large jobs move and store their rows no more often than they have to."""

import re

from pyspark.sql import functions as F

from termwise.operators import cleaning, model, risk_model
from termwise.schemas import TERM_KEY
from termwise.sources.csv_io import read_typed_csv, write_table_csv


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def events(spark):
    # Made-up assessments, every tenth one delivered twice.
    number = F.col("id") % 90
    return spark.range(100).select(
        F.col("id").alias("GradeID"), (number % 7).alias("StudentID"), F.concat(F.lit("C"), number % 3).alias("CourseID"), F.lit("Quiz").alias("AssignmentType"),
        number.cast("string").alias("Score"), F.lit("2024-03-01").alias("Date"))


def test_assessments_are_cleaned_and_summed_up_in_one_move(spark, capsys):
    summary = model.grade_summary(cleaning.clean_grades(events(spark)))
    assert plan(summary, capsys).count("Exchange") == 1
    assert sum(r.assessment_count for r in summary.collect()) == 90


def test_rejected_rows_are_found_in_one_move(spark, capsys):
    rejected = cleaning._rejected(cleaning.grade_rows(events(spark), F.col("GradeID").alias("record_id")), cleaning.GRADE_REPEAT_KEY, [])
    assert plan(rejected, capsys).count("Exchange") == 1
    assert sorted(map(tuple, rejected.collect())) == [(number, "repeat") for number in range(90, 100)]


def test_the_risk_model_keeps_what_it_learns_from(spark, capsys):
    master = spark.range(80).select(
        (F.col("id") % 20).alias("student_id"), F.lit(2024).alias("year"), (1 + F.col("id") % 40 / 20).cast("int").alias("semester"),
        F.lit(3.0).alias("gpa"), (F.col("id") % 20 * 5.0).alias("average_score"), F.lit(90.0).alias("attendance_percentage"))
    assert "Window" not in plan(risk_model.next_semester_risk(master, 2024, 2), capsys)


def test_tables_are_stored_compressed_and_read_back(spark, tmp_path):
    table = spark.range(3).select(F.col("id").alias("student_id"), F.lit(' a "b", c').alias("first_name"))
    write_table_csv(table, str(tmp_path / "t"))
    assert {part.suffix for part in (tmp_path / "t").glob("part-*")} == {".gz"}
    assert sorted(map(tuple, read_typed_csv(spark, str(tmp_path / "t")).collect())) == [(n, ' a "b", c') for n in range(3)]


def test_event_rows_are_moved_before_their_values_are_parsed(spark, capsys):
    dated = events(spark).withColumn("Date", F.concat(F.lit("2024-03-1"), F.col("GradeID") % 9))
    parsed, moved = plan(cleaning.grade_rows(dated, by_course=True), capsys).split("Exchange")
    assert "regexp_extract" in parsed and "regexp_extract" not in moved


def test_clean_and_rejected_rows_come_from_one_sorted_move_without_raw_text(spark, capsys):
    # Made up: repeats, a repeated id, a missing id, and bad scores and dates.
    odd = events(spark).withColumns({
        "GradeID": F.when(F.col("GradeID") == 95, 5).when(F.col("GradeID") == 96, None).otherwise(F.col("GradeID")),
        "Score": F.when(F.col("GradeID") % 11 == 0, "absent").otherwise(F.col("Score")),
        "Date": F.when(F.col("GradeID") % 13 == 0, "2024-02-30").otherwise(F.col("Date"))})
    judged = cleaning.judged_grades(odd)
    assert not {"AssignmentType", "Score", "Date"} & set(judged.columns) and judged.count() == 100
    assert plan(judged, capsys).count("Exchange") == 1 and plan(judged, capsys).count("Sort ") == 1
    attendance = cleaning.judged_attendance(spark.createDataFrame([], "AttendanceID long, StudentID long, CourseID string, Date string, AttendanceStatus string"))

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(cleaning.passed_grades(judged)) == rows(cleaning.clean_grades(odd))
    whole = cleaning._rejected(cleaning.grade_rows(odd, F.col("GradeID").alias("record_id")), cleaning.GRADE_REPEAT_KEY, cleaning._GRADE_CHECKS)
    assert rows(cleaning.rejected_rows(judged, attendance).drop("source_table")) == rows(whole)


def test_enrollments_meet_their_measures_before_they_get_wide(spark, capsys):
    term = "student_id long, course_id string, year int, semester int, term_name string"
    key = (1, "C1", 2024, 1, "Spring")
    # Made up: one row of each table.
    enrollments = spark.createDataFrame([(*key, 7, "A", "x")], f"{term}, enrollment_id long, enrollment_grade string, source string")
    grades = spark.createDataFrame([(*key, 50.0, 2)], f"{term}, average_score double, assessment_count long")
    sessions = spark.createDataFrame([(*key, 80.0, 5)], f"{term}, attendance_percentage double, class_count long")
    students = spark.createDataFrame([(1, *"abcdef")], "student_id long, first_name string, last_name string, gender string, date_of_birth string, major string, gpa string")
    courses = spark.createDataFrame([("C1", *"abcd")], "course_id string, course_name string, department string, credits string, instructor string")
    master = model.performance_master(enrollments, grades, sessions, students, courses)
    # Keys of each join, the last join first.
    keys = re.findall(r"Join \[([^]]*)\]", plan(master, capsys))
    assert [len(join.split(",")) for join in keys] == [1, 1, 5, 5]
    assert [(r.enrollment_id, r.average_score, r.class_count, r.major) for r in master.collect()] == [(7, 50.0, 5, "e")]
