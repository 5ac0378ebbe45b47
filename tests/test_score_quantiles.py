"""Percentiles from merged sketches stay within one percentage point of rank of the exact ones."""

import os

from pyspark.sql import functions as F

from termwise.operators.cleaning import valid_grade_rows
from termwise.plans import score_quantiles
from termwise.sources.raw import read_raw_tables


def test_quantiles_of_merged_deliveries_are_close(spark, data_root, tmp_path):
    grades = valid_grade_rows(read_raw_tables(spark, os.path.join(data_root, "sf0.01")).grades, F.date_format("RecordedAt", "yyyy-MM").alias("delivery"))
    store = str(tmp_path / "sketches")
    late = F.col("delivery") > "2024-03"
    for part in (~late, late, late):  # the last deliveries come twice
        score_quantiles.add_deliveries(grades.where(part), store)
    scores = {r.course_id: sorted(r.scores) for r in grades.groupBy("course_id").agg(F.collect_list("score").alias("scores")).collect()}
    found = score_quantiles.read_score_quantiles(spark, store).collect()
    assert {r.course_id: r.score_count for r in found} == {course: len(own) for course, own in scores.items()}
    for r in found:
        own = scores[r.course_id]
        values = [r[f"p{p}"] for p in score_quantiles.PERCENTILES]
        assert values == sorted(values)
        for p, value in zip(score_quantiles.PERCENTILES, values):
            assert 100 * sum(s < value for s in own) <= (p + 1) * len(own) and 100 * sum(s <= value for s in own) >= (p - 1) * len(own)
