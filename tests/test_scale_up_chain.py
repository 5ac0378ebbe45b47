"""Grow a seed, clean what was grown, and publish reports from it."""

import os

from pyspark.sql import functions as F

from termwise.plans import jobs
from termwise.plans.scale_up import scale_up_dataset
from termwise.sources.csv_io import write_table_csv
from termwise.sources.raw import RAW_TABLES


def test_scaled_dataset_feeds_the_cleaning_and_reporting_jobs(spark, data_root, tmp_path):
    seed_dir = os.path.join(data_root, "sf0.001")
    seed_students = spark.read.parquet(os.path.join(seed_dir, "students.parquet")).count()
    seed_courses = spark.read.parquet(os.path.join(seed_dir, "courses.parquet")).count()
    csv_seed = tmp_path / "seed"
    for name in RAW_TABLES:
        table = spark.read.parquet(os.path.join(seed_dir, f"{name}.parquet"))
        write_table_csv(table.select(*[F.col(c).cast("string") for c in table.columns]), str(csv_seed / f"{name}.csv"))
    out = str(tmp_path / "grown")
    sizes = {r.table_name: r.row_count for r in
             scale_up_dataset(spark, str(csv_seed), out, seed_students + 60, seed_courses + 20, seed=9, seed_format="csv").collect()}
    assert sizes["students"] == seed_students + 60 and sizes["courses"] == seed_courses + 20

    grades = spark.read.option("header", True).csv(os.path.join(out, "grades.csv"))
    ids = grades.agg(F.min(F.col("GradeID").cast("long")), F.max(F.col("GradeID").cast("long")),
                     F.countDistinct("GradeID"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[3] == ids[2]
    assert grades.filter(F.col("Score").isin("-10", "-5", "105", "120")).count() >= 1

    master, counts = jobs.clean_and_build_master(spark, out, str(tmp_path / "clean"))
    rows = {r.table_name: r.row_count for r in counts.collect()}
    assert rows["students_raw"] == seed_students + 60
    assert rows["student_performance_master"] == rows["enrollments_clean"] > 0
    assert rows["grades_clean"] < rows["grades_raw"]
    overview = {r.metric: r.value for r in
                jobs.publish_analytics_reports(spark, str(tmp_path / "clean"), str(tmp_path / "reports")).collect()}
    assert overview["total_students"] <= seed_students + 60
    assert overview["total_enrollments"] == rows["enrollments_clean"]
