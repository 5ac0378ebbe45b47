"""Rules at their edges, on rows made up here."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from termwise.functions.parse import strict_date
from termwise.functions.rounding import fixed_point, mean_of_fixed_point
from termwise.operators import advising, cleaning, model, reports
from termwise.sources.csv_io import write_table_csv
from termwise.sources.raw import read_text_csv, with_stored_order


def test_means_just_below_a_limit(spark):
    df = spark.createDataFrame([(72.334999999,), (84.999999999,), (100.0,), (0.1,)], "score double")
    mean = mean_of_fixed_point(F.sum(fixed_point(F.col("score"))), F.count("score"))
    assert [r[1] for r in df.groupBy("score").agg(mean).orderBy("score").collect()] == [0.1, 72.33, 85.0, 100.0]
    letter = model.letter_for_mean(F.sum(fixed_point(F.col("score"))), F.count("score"))
    assert df.where("score between 84 and 85").agg(letter).first()[0] == "B"


def test_strict_date_refuses_a_line_break(spark):
    df = spark.createDataFrame([("2004-05-06",), ("2004-05-06\n",)], "d string")
    assert [r[0] is None for r in df.select(strict_date(F.col("d"))).collect()] == [False, True]


def test_text_survives_csv(spark, tmp_path):
    rows = [('a "b", c', "1"), ("back\\slash", "2"), ('"', "3"), (" padded ", "4")]
    write_table_csv(spark.createDataFrame(rows, "name string, n string"), str(tmp_path / "t"))
    assert sorted(map(tuple, read_text_csv(spark, str(tmp_path / "t")).collect())) == sorted(rows)
    (tmp_path / "own.csv").write_text('name,n\n"x ""y"", z",1\n"two\nlines",2\n')
    assert [r[0] for r in read_text_csv(spark, str(tmp_path / "own.csv"), multiline=True).collect()] == ['x "y", z', "two\nlines"]


def master(spark, rows):
    columns = "student_id long, course_id string, year int, term_name string, average_score double, attendance_percentage double"
    return spark.createDataFrame(rows, columns).withColumns({"course_name": F.col("course_id"), "department": F.lit("D")})


def test_attendance_gap_and_course_load(spark):
    df = master(spark, [(1, "A", 2022, "Fall", 80.0, 90.0), (1, "B", 2022, "Fall", 30.0, 60.0), (2, "A", 2022, "Fall", 60.01, 64.99),
                        (2, "B", 2022, "Fall", None, 70.0), (3, "A", 2022, "Fall", 70.0, 65.0), (3, "A", 2023, "Fall", None, None)])
    gap = {r.course_id: tuple(r)[3:] for r in reports.subject_attendance_gap(df).collect()}
    assert gap == {"A": (1, 2, 60.01, 75.0, 14.99), "B": (1, 0, 30.0, None, None)}
    load = {r.course_load: tuple(r)[1:] for r in reports.course_load_outcomes(df).collect()}
    assert load == {1: (2, 1, 70.0, 0.0), 2: (2, 3, pytest.approx(57.51), 33.33)}


def test_late_days_are_utc_days(spark):
    from termwise.operators.timeliness import late_arrivals_by_term

    late = datetime(2022, 5, 30, 20, tzinfo=timezone.utc)
    grades = spark.createDataFrame([(1, 1, "C1", "Quiz", "50", "2022-04-01", late)],
                                   "GradeID long, StudentID long, CourseID string, AssignmentType string, Score string, Date string, RecordedAt timestamp")
    attendance = spark.createDataFrame([], "AttendanceID long, StudentID long, CourseID string, Date string, AttendanceStatus string, RecordedAt timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert late_arrivals_by_term(grades, attendance).first().max_delay_days == 30
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_first_seed_row_is_the_first_as_stored(spark, tmp_path):
    columns = "EnrollmentID long, StudentID long, CourseID string, Semester string, Year int, Grade string, Source string"
    row = (1, 1, "C1", "Fall", 2024)
    spark.createDataFrame([(*row, "A", "first")], columns).coalesce(1).write.parquet(str(tmp_path / "t" / "a"))
    # The second file is larger, so Spark reads it first.
    larger = [(*row, "B", "second")] + [(n, n, "C1", "Fall", 2024, "C", f"filler {n}") for n in range(2, 3000)]
    spark.createDataFrame(larger, columns).coalesce(1).write.parquet(str(tmp_path / "t" / "b"))
    stored = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "t"))
    seed = cleaning.prepare_seed_enrollments(with_stored_order(stored.select(*stored.columns)), stored.select("StudentID"),
                                             stored.select("CourseID"))
    assert [r.Source for r in seed.where("EnrollmentID = 1").collect()] == ["first"]


def test_longest_run_of_missed_days(spark):
    # Made-up sessions of one term: missed on the 1st, 4th and 5th, again on the 8th and 9th.
    days = [("2024-03-01", 0), ("2024-03-02", 0), ("2024-03-02", 1), ("2024-03-04", 0), ("2024-03-05", 0), ("2024-03-06", 1),
            ("2024-03-08", 0), ("2024-03-09", 0)]
    rows = spark.createDataFrame([(1, "C1", 2024, "Spring", *day) for day in days],
                                 "student_id long, course_id string, year int, term_name string, event_date string, attended_flag int")
    found = advising.consecutive_absences(rows.withColumn("event_date", F.to_date("event_date"))).first()
    assert (found.class_days, found.longest_run, str(found.run_start), str(found.run_end)) == (7, 2, "2024-03-04", "2024-03-05")
