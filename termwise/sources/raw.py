"""Readers for the five raw registrar tables.

A raw dataset is a folder holding ``students``, ``courses``, ``enrollments``,
``grades`` and ``attendance``, either as Parquet (``<name>.parquet``) or as
headered CSV exports (``<name>.csv``, a file or a folder of part files).
CSV columns are always read as text and selected by header name, so reordered
or extra columns do not matter. Parquet columns keep their stored types; the
cleaners accept text or typed columns alike.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each raw table, in export order.
RAW_COLUMNS = {
    "students": ["StudentID", "FirstName", "LastName", "Gender", "DateOfBirth", "Major", "GPA"],
    "courses": ["CourseID", "CourseName", "Department", "Credits", "Instructor"],
    "enrollments": ["EnrollmentID", "StudentID", "CourseID", "Semester", "Year", "Grade", "Source"],
    "grades": ["GradeID", "StudentID", "CourseID", "AssignmentType", "Score", "Date", "RecordedAt"],
    "attendance": ["AttendanceID", "StudentID", "CourseID", "Date", "AttendanceStatus", "RecordedAt"],
}
RAW_TABLES = tuple(RAW_COLUMNS)


@dataclass(frozen=True)
class RawTables:
    students: DataFrame
    courses: DataFrame
    enrollments: DataFrame
    grades: DataFrame
    attendance: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None, multiline: bool = False) -> DataFrame:
    """Read a headered CSV file or folder with every column as text.

    Columns are picked by header name; a listed column missing from the file
    is an error. Values keep their surrounding spaces; empty fields are NULL.
    Quotes inside a quoted value are doubled. multiline also reads values with
    line breaks, but then each file is read by one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def _locate(base: str, name: str, fmt: str) -> str:
    return os.path.join(base, f"{name}.{fmt}")


def read_raw_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table, its known columns only."""
    cols = RAW_COLUMNS[name]
    if fmt == "csv":
        df = read_text_csv(spark, _locate(base, name, "csv"))
        # Arrival times are only exported by some systems; the other columns are required.
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols
                         if c in df.columns or c != "RecordedAt"])
    else:
        df = spark.read.parquet(_locate(base, name, "parquet"))
        df = df.select(*[c for c in cols if c in df.columns])
    return df


def with_stored_order(table: DataFrame) -> DataFrame:
    """Add column _pos, which orders the rows of a table read from files as they are
    stored: files by path, rows by their place in the file. Spark itself reads large files first."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    return table.withColumn("_pos", F.struct(*place, F.monotonically_increasing_id().alias("row")))


def read_raw_tables(spark: SparkSession, base: str, fmt: str = "parquet") -> RawTables:
    """All five raw tables of a dataset folder."""
    return RawTables(**{n: read_raw_table(spark, base, n, fmt) for n in RAW_TABLES})
