"""From raw documents to a training mix, in five stages.

Every stage takes (spark, docs, folder), where folder holds the tables
documents, labels and benchmark, and returns the documents that it keeps, with
the columns of docs. ``run`` writes each stage's result as Parquet and reads it
again for the next one, so a stage that fails can be run again from there.

All stages take null, empty and very long texts, repeated rows, empty tables
and further columns of any name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm import decontamination, line_quality, mixing, near_duplicates, queries, repeated_passages
from termwise.llm.storage import row_place, shared_folder

# Documents whose lines are good with a lower mean probability are rejected.
LEAST_QUALITY = 0.5


def _rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of docs whose place is in column row of kept."""
    placed = docs.select(row_place(docs).alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return placed.join(kept.select("row"), "row", "left_semi").select("doc.*")


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look like labelled bad ones; without labels, none."""
    model = line_quality.fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), queries.labels_to_learn(spark, folder))
    return line_quality.score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; texts without words all stay."""
    return _rows(docs, near_duplicates.near_duplicate_groups(docs).where("row = first_row"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 or more words that occur more than once; n_chars follows, and no document goes."""
    left = repeated_passages.remove_repeated_passages(docs)
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    own = {"text": F.col("text"), "n_chars": size.alias("n_chars")}
    return left.select(*[own.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _rows(docs, found.where("n_hit = 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of all words."""
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    return mix.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the documents in folder. Every stage's result stays in the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
