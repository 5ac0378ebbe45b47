"""The cleaned data model of one raw dataset, built lazily.

``build_model`` wires the cleaners, the referential-integrity check, the per-term
summaries and the enrollment master into one set of DataFrames that share
their upstream plans. Nothing runs until an action; callers that use several
outputs persist the ones they reuse (see the jobs in ``termwise.plans``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from termwise.operators import cleaning, model
from termwise.sources.raw import RawTables


class CleanModel:
    """Clean tables of one raw dataset. Each table is planned on first use,
    so a job pays only for the plans it needs."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def students(self) -> DataFrame:
        return cleaning.clean_students(self.raw.students)

    @cached_property
    def courses(self) -> DataFrame:
        return cleaning.clean_courses(self.raw.courses)

    @cached_property
    def all_enrollments(self) -> DataFrame:
        """Clean enrollments, unknown students and courses included."""
        return cleaning.clean_enrollments(self.raw.enrollments)

    @cached_property
    def enrollments(self) -> DataFrame:
        """Clean enrollments of known students and courses."""
        return model.enforce_references(self.all_enrollments, self.students, self.courses)

    @cached_property
    def grades(self) -> DataFrame:
        return cleaning.clean_grades(self.raw.grades)

    @cached_property
    def attendance(self) -> DataFrame:
        return cleaning.clean_attendance(self.raw.attendance)

    @cached_property
    def grade_summary(self) -> DataFrame:
        return model.grade_summary(self.grades)

    @cached_property
    def attendance_summary(self) -> DataFrame:
        return model.attendance_summary(self.attendance)

    @cached_property
    def aligned_grade_summary(self) -> DataFrame:
        return model.align_summary(self.grade_summary, self.enrollments)

    @cached_property
    def aligned_attendance_summary(self) -> DataFrame:
        return model.align_summary(self.attendance_summary, self.enrollments)

    @cached_property
    def master(self) -> DataFrame:
        return model.performance_master(
            self.all_enrollments, self.grade_summary, self.attendance_summary, self.students, self.courses)

    def clean_tables(self) -> dict[str, DataFrame]:
        """The eight tables the cleaning job writes, by output name."""
        return {
            "students_csv": self.students,
            "courses_csv": self.courses,
            "enrollments_csv": self.enrollments,
            "grades_csv": self.grades,
            "attendance_csv": self.attendance,
            "grade_summary_csv": self.aligned_grade_summary,
            "attendance_summary_csv": self.aligned_attendance_summary,
            "student_performance_master_csv": self.master,
        }


def build_model(raw: RawTables) -> CleanModel:
    return CleanModel(raw)
