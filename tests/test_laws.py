"""Laws, brute-force checks and exact round trips for jobs without a single SQL statement."""

import datetime
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwise.operators import cleaning, fits, reports
from termwise.plans import jobs, runs
from termwise.sources.raw import RAW_COLUMNS, read_text_csv


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quarantine_plus_kept_equals_raw(spark, medium):
    raw_g = runs._raw(spark, medium, "grades")
    q = runs.quarantine_rejected_rows(spark, medium)
    kept = cleaning.valid_grade_rows(raw_g).count() - (
        raw_g.count() - raw_g.select("StudentID", "CourseID", "AssignmentType", "Score", "Date").distinct().count())
    rejected = q.filter(F.col("source_table") == "grades").count()
    assert q.select("source_table", "record_id").distinct().count() == q.count()
    assert rejected + runs.clean_grades(spark, medium).count() == raw_g.count()
    assert kept <= runs.clean_grades(spark, medium).count()


def test_approximate_counts_match_exact_below_one_hundred(spark, medium):
    exact = {r.course_id: r.student_count for r in runs.average_marks_by_subject(spark, medium).collect()}
    approx = {r.course_id: r.approx_student_count for r in runs.approx_subject_student_counts(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    for course, n in exact.items():
        if n < 100:
            assert approx[course] == n
        else:
            assert abs(approx[course] - n) <= 0.03 * n


def test_fits_equal_numpy_least_squares(spark, medium):
    master = runs.performance_master(spark, medium)
    pts = [(r.gpa, r.average_score) for r in master.filter(F.col("average_score").isNotNull()).collect()]
    x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    got = fits.score_gpa_fit(master).first()
    assert got.n_rows == len(pts)
    assert got.slope == pytest.approx(slope, rel=1e-9)
    assert got.intercept == pytest.approx(intercept, rel=1e-9)
    assert got.residual_sd == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-6)


def test_fit_is_null_without_two_gpa_values(spark):
    master = spark.createDataFrame([(3.0, 70.0, 50.0), (3.0, 80.0, 60.0)],
                                   "gpa double, average_score double, attendance_percentage double")
    row = fits.score_gpa_fit(master).first()
    assert row.slope is None and row.intercept is None and row.n_rows == 2


def test_seed_enrollments_keep_first_row_in_order(spark):
    students = spark.createDataFrame([(1,), (2,)], "StudentID long")
    courses = spark.createDataFrame([("C1",), ("C2",)], "CourseID string")
    raw = spark.createDataFrame(
        [(10, 1, " C1", "spring", 2023, "a", None), (10, 2, "C2", "Fall", 2023, "B", "x"),
         (11, 1, "C1", "1", 2023, "z", " Original "), (12, 1, "c1", "Fall", 2023, None, None),
         (13, 2, "C2", "Winter", 2023, None, None), (14, 2, "C2", "Fall", 1999, None, None)],
        "EnrollmentID long, StudentID long, CourseID string, Semester string, Year int, Grade string, Source string")
    out = sorted(map(tuple, cleaning.prepare_seed_enrollments(raw.coalesce(1), students, courses).collect()))
    assert out == [(10, 1, "C1", "Spring", 2023, "A", "Original")]


def test_csv_round_trip_of_the_cleaning_job(spark, small, tmp_path):
    raw_dir = tmp_path / "raw"
    for name, cols in RAW_COLUMNS.items():
        df = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        df.select(*[F.col(c).cast("string") for c in cols]).write.option("header", True) \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .csv(str(raw_dir / f"{name}.csv"))
    scanned = read_text_csv(spark, str(raw_dir / "students.csv"), RAW_COLUMNS["students"])
    original = spark.read.parquet(os.path.join(small, "students.parquet")).select(
        *[F.col(c).cast("string") for c in RAW_COLUMNS["students"]])
    assert scanned.exceptAll(original).count() == 0 and original.exceptAll(scanned).count() == 0
    master, counts = jobs.clean_and_build_master(spark, str(raw_dir), str(tmp_path / "clean"))
    direct = runs.performance_master(spark, small)
    assert master.exceptAll(direct).count() == 0 and direct.exceptAll(master).count() == 0
    rows = {r.table_name: r.row_count for r in counts.collect()}
    assert rows["student_performance_master"] == rows["enrollments_clean"]
    overview = jobs.publish_analytics_reports(spark, str(tmp_path / "clean"), str(tmp_path / "reports"))
    assert [r.metric for r in overview.collect()][0] == "total_students"
    sizes = {r.report_name: r.row_count for r in jobs.report_row_counts(spark, str(tmp_path / "reports")).collect()}
    assert sizes["analytics_overview"] == 8
    assert sizes["average_marks_by_subject"] == runs.average_marks_by_subject(spark, small).count()
    shown = jobs.publish_presentation_tables(spark, str(tmp_path / "reports"), str(tmp_path / "shown")).collect()
    trend = [json.loads(r.row) for r in sorted(shown, key=lambda r: r.position) if r.table_name == "semester_trend"]
    assert [(r["period"], r["average_mark"]) for r in trend] == [(r.period, r.average_mark) for r in runs.semester_trend(spark, small).collect()]
    assert (tmp_path / "shown" / "top_subjects_csv" / "_SUCCESS").exists()
    rejected = read_text_csv(spark, str(tmp_path / "clean" / "quarantined_rows_csv"))
    assert rejected.count() == runs.quarantine_rejected_rows(spark, small).count()
    with pytest.raises(FileNotFoundError, match="average_marks_by_semester.*at_risk_students"):
        jobs.reload_reports(spark, str(tmp_path / "missing"))


def test_results_do_not_depend_on_input_partitioning(spark, medium):
    from termwise.plans.model import build_model
    from termwise.sources.raw import RawTables, read_raw_tables

    raw = read_raw_tables(spark, medium)
    shuffled = RawTables(**{n: df.repartition(5, F.rand(3)) for n, df in raw.as_dict().items()})
    a, b = build_model(raw), build_model(shuffled)
    for name in ("students", "courses", "all_enrollments", "master"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name
    sa = reports.student_summary(a.master)
    sb = reports.student_summary(b.master)
    assert sa.exceptAll(sb).count() == 0
