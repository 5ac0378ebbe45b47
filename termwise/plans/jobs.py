"""The batch jobs: clean and build the master, publish the reports, refresh
everything end to end, and derive presentation tables from published reports.

The jobs take input and output locations as arguments. Tables that several
outputs reuse are persisted for the run (memory, spilling to disk) and
released at the end; a lost executor only costs recomputing its blocks from
the lineage. Every output replaces the earlier one through Spark's overwrite
mode (see ``termwise.sources.csv_io``), so a rerun after a stop rewrites each
output whole.
"""

from __future__ import annotations

import logging
import os
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.config import DEFAULT_THRESHOLDS, Thresholds
from termwise.operators import reports
from termwise.operators.cleaning import (
    judged_attendance,
    judged_grades,
    passed_attendance,
    passed_grades,
    rejected_rows,
)
from termwise.operators.model import performance_master
from termwise.plans.model import CleanModel, build_model
from termwise.schemas import CLEAN_COLUMNS, STUDENT_REPORT_COLUMNS, TERM_KEY
from termwise.sources.csv_io import (
    read_typed_csv,
    require_paths,
    write_report_csv,
    write_single_csv_file,
    write_table_csv,
)
from termwise.sources.raw import RAW_TABLES, RawTables, read_raw_tables

log = logging.getLogger(__name__)

CLEAN_OUTPUTS = {
    "students_csv": "students",
    "courses_csv": "courses",
    "enrollments_csv": "enrollments",
    "grades_csv": "grades",
    "attendance_csv": "attendance",
    "grade_summary_csv": "grade_summary",
    "attendance_summary_csv": "attendance_summary",
    "student_performance_master_csv": "master",
}
REPORT_FOLDERS = {
    "average_marks_by_subject": "average_marks_by_subject_csv",
    "average_marks_by_semester": "average_marks_by_semester_csv",
    "high_performing_students": "high_performing_students_csv",
    "low_performing_students": "low_performing_students_csv",
    "at_risk_students": "at_risk_students_csv",
    "subject_pass_fail_summary": "subject_pass_fail_summary_csv",
    "department_performance_summary": "department_performance_summary_csv",
    "top_10_students": "top_10_students_csv",
    "bottom_10_students": "bottom_10_students_csv",
}
OVERVIEW_FILE = "analytics_overview.csv"
# Reports with one row per student, whose size grows with the data.
STUDENT_LEVEL_REPORTS = {"high_performing_students", "low_performing_students", "at_risk_students"}


def stage_row_counts(raw: RawTables, m: CleanModel) -> DataFrame:
    """Rows of every raw input and every cleaned and derived table."""
    tables = {f"{name}_raw": getattr(raw, name) for name in RAW_TABLES} | {
        "students_clean": m.students, "courses_clean": m.courses, "grades_clean": m.grades, "attendance_clean": m.attendance}
    # The master has one row per valid enrollment, with a count wherever a summary has a row.
    in_master = {"enrollments_clean": F.count(F.lit(1)), "grade_summary": F.count("assessment_count"),
                 "attendance_summary": F.count("class_count"), "student_performance_master": F.count(F.lit(1))}
    order = [*[f"{name}_raw" for name in RAW_TABLES], *[f"{name}_clean" for name in RAW_TABLES], *list(in_master)[1:]]
    return reports.row_counts(tables, "table_name", (m.master, in_master), order)


def _persisted(m: CleanModel) -> list[DataFrame]:
    # Each of these is written, counted and read by later tables.
    keep = [m.students, m.courses, m.enrollments, m.aligned_grade_summary, m.aligned_attendance_summary, m.master]
    for df in keep:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    return keep


def clean_and_build_master(spark: SparkSession, input_dir: str, output_dir: str,
                           input_format: str = "csv") -> tuple[DataFrame, DataFrame]:
    """Read the five raw tables, clean them, build the master and write eight tables.

    Returns the master table and the stage row counts. The written tables are
    students_csv, courses_csv, enrollments_csv (valid enrollments), grades_csv,
    attendance_csv, grade_summary_csv and attendance_summary_csv (aligned to
    valid enrollments) and student_performance_master_csv. Beside them,
    quarantined_rows_csv lists the raw events that cleaning removed, with the
    reason.
    """
    raw = read_raw_tables(spark, input_dir, input_format)
    m = build_model(raw)
    # Events are read, moved and parsed once, for the clean rows, the rejected ones and their number.
    grades = judged_grades(raw.grades).persist(StorageLevel.MEMORY_AND_DISK)
    attendance = judged_attendance(raw.attendance).persist(StorageLevel.MEMORY_AND_DISK)
    m.grades, m.attendance = passed_grades(grades), passed_attendance(attendance)
    # Both summaries and the master are joined with enrollments by term key, so those are kept in that order.
    m.enrollments = m.enrollments.repartition(*TERM_KEY)
    # A report alone is faster without these tables; here they are at hand.
    m.master = performance_master(m.enrollments, m.aligned_grade_summary, m.aligned_attendance_summary, m.students, m.courses)
    kept = [grades, attendance, *_persisted(m)]
    try:
        tables = m.clean_tables()
        for folder, df in tables.items():
            write_table_csv(df, os.path.join(output_dir, folder))
        write_table_csv(rejected_rows(grades, attendance), os.path.join(output_dir, "quarantined_rows_csv"))
        counts = stage_row_counts(replace(raw, grades=grades, attendance=attendance), m)
        counts_rows = counts.collect()
        for row in counts_rows:
            log.info("%s: %d rows", row.table_name, row.row_count)
        counts_df = spark.createDataFrame(counts_rows, "table_name string, row_count bigint")
        write_table_csv(counts_df.coalesce(1), os.path.join(output_dir, "stage_row_counts_csv"))
    finally:
        for df in kept:
            if df is not m.master:
                df.unpersist()
    return m.master, counts_df


def load_clean_tables(spark: SparkSession, clean_dir: str) -> dict[str, DataFrame]:
    """Reload the written clean tables with their column types restored by name."""
    return {name: read_typed_csv(spark, os.path.join(clean_dir, folder), CLEAN_COLUMNS[name])
            for folder, name in CLEAN_OUTPUTS.items()}


def build_reports(clean: dict[str, DataFrame], thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, DataFrame]:
    """The nine reports and the overview over clean tables (by table name)."""
    master = clean["master"]
    summary = reports.student_summary(master, thresholds).select(*STUDENT_REPORT_COLUMNS)
    out = {
        "average_marks_by_subject": reports.average_marks_by_subject(master),
        "average_marks_by_semester": reports.average_marks_by_semester(master),
        "high_performing_students": reports.high_performers(summary, thresholds),
        "low_performing_students": reports.low_performers(summary, thresholds),
        "at_risk_students": reports.at_risk_students(summary, thresholds),
        "subject_pass_fail_summary": reports.subject_pass_fail(master, thresholds),
        "department_performance_summary": reports.department_performance(master),
        "top_10_students": reports.top_students(summary, thresholds),
        "bottom_10_students": reports.bottom_students(summary, thresholds),
    }
    out["analytics_overview"] = reports.analytics_overview(clean["students"], clean["courses"], master, thresholds)
    out["_summary"] = summary
    return out


def publish_analytics_reports(spark: SparkSession, clean_dir: str, output_dir: str,
                              thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Compute the nine reports and the overview from written clean tables and publish them.

    Each report becomes one ordered headered CSV file in its own folder and the
    overview one plain CSV file. Returns the overview.
    """
    clean = load_clean_tables(spark, clean_dir)
    master = clean["master"].persist(StorageLevel.MEMORY_AND_DISK)
    clean["master"] = master
    built = build_reports(clean, thresholds)
    # Five reports and the overview read the student summary; the cache is
    # matched by plan, so persisting it now serves all of them.
    summary = built.pop("_summary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, folder in REPORT_FOLDERS.items():
            write_report_csv(built[name], os.path.join(output_dir, folder),
                             grows_with_data=name in STUDENT_LEVEL_REPORTS)
        overview_rows = built["analytics_overview"].collect()
        overview = spark.createDataFrame(overview_rows, "metric string, value bigint")
        write_single_csv_file(spark, overview.columns, overview_rows, os.path.join(output_dir, OVERVIEW_FILE))
    finally:
        summary.unpersist()
        master.unpersist()
    return overview


def end_to_end_refresh(spark: SparkSession, raw_dir: str, clean_dir: str, reports_dir: str,
                       thresholds: Thresholds = DEFAULT_THRESHOLDS, input_format: str = "csv") -> DataFrame:
    """Raw tables to clean tables to all reports in one run; returns the stage row counts.

    Reports are published only after cleaning has finished; if cleaning
    fails, the exception stops the run before any report is written.
    """
    master, counts = clean_and_build_master(spark, raw_dir, clean_dir, input_format)
    master.unpersist()
    publish_analytics_reports(spark, clean_dir, reports_dir, thresholds)
    return counts


def report_paths(reports_dir: str) -> dict[str, str]:
    names = ["average_marks_by_subject", "average_marks_by_semester", "high_performing_students",
             "low_performing_students", "at_risk_students"]
    paths = {n: os.path.join(reports_dir, REPORT_FOLDERS[n]) for n in names}
    paths["analytics_overview"] = os.path.join(reports_dir, OVERVIEW_FILE)
    return paths


def reload_reports(spark: SparkSession, reports_dir: str) -> dict[str, DataFrame]:
    """Reload published reports (every part file), numeric columns restored.

    Fails naming every missing report when any is absent.
    """
    paths = report_paths(reports_dir)
    require_paths(spark, paths)
    return {name: read_typed_csv(spark, p) for name, p in paths.items()}


def report_row_counts(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Data rows of each reloaded report."""
    return reports.row_counts(reload_reports(spark, reports_dir), "report_name")


def presentation_tables(spark: SparkSession, reports_dir: str, k: int = 10) -> dict[str, DataFrame]:
    """Display tables derived from published reports: top subjects, semester trend,
    cohort sizes, the three profile lists and risk factor counts."""
    loaded = reload_reports(spark, reports_dir)
    return {
        "top_subjects": reports.top_subjects(loaded["average_marks_by_subject"], k),
        "semester_trend": reports.semester_trend(loaded["average_marks_by_semester"]),
        "classification_counts": reports.classification_counts_from_overview(loaded["analytics_overview"]),
        "high_performer_profiles": reports.high_performer_profiles(loaded["high_performing_students"], k),
        "low_performer_profiles": reports.low_performer_profiles(loaded["low_performing_students"], k),
        "at_risk_profiles": reports.at_risk_profiles(loaded["at_risk_students"], k),
        "risk_factor_counts": reports.risk_factor_counts(loaded["at_risk_students"]),
    }


def publish_presentation_tables(spark: SparkSession, reports_dir: str, output_dir: str, k: int = 10) -> DataFrame:
    """Write every presentation table as one ordered CSV file in its own folder.

    Returns their rows in one table: table_name, position (from 1) and the row
    as a JSON object. None of the tables grows with the number of students.
    """
    rows = []
    for name, table in presentation_tables(spark, reports_dir, k).items():
        path = os.path.join(output_dir, f"{name}_csv")
        write_report_csv(table, path)
        written = read_typed_csv(spark, path)
        rows.append(written.select(F.lit(name).alias("table_name"), (F.monotonically_increasing_id() + 1).alias("position"),
                                   F.to_json(F.struct(*written.columns), {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, rows)
