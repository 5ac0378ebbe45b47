"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.storage import durable


def distinct_texts(docs: DataFrame, labels: DataFrame | None, id_column: str, text_column: str, label_column: str, most: dict[int, int]) -> pa.Table:
    """Columns text and label: of every label in most, so many distinct texts at most, those with the lowest hashes.

    labels: columns id_column and label_column; without it, docs has the
    labels. Copies of a text count once, so a text with many copies can't crowd
    out the others. A text with several labels is there once for each of them.
    """
    label, key = F.col(label_column).cast("int").alias("label"), F.col(id_column).alias("id")
    texts = docs.select(key, F.xxhash64(text_column).alias("hash"), F.col(text_column).alias("text"))
    # Only ids and hashes are matched across the tables; texts are read once it is known which ones are wanted.
    if labels is None:
        marked = docs.select(key, F.xxhash64(text_column).alias("hash"), label)
    else:
        marked = texts.select("id", "hash").join(labels.select(key, label), "id")
    marked = durable(marked.where(F.col("label").isin(*most)).groupBy("label", "hash").agg(F.min("id").alias("id")))
    lowest = [marked.where(F.col("label") == value).orderBy("hash").limit(count) for value, count in most.items()]
    wanted = F.broadcast(reduce(DataFrame.unionByName, lowest).select("label", F.col("hash").alias("own"), F.col("id").alias("owner")))
    chosen = texts.join(wanted, (F.col("hash") == F.col("own")) & F.col("id").eqNullSafe(F.col("owner"))).select("label", "hash", "text")
    return chosen.distinct().toArrow().sort_by([("label", "descending"), ("hash", "ascending"), ("text", "ascending")]).select(["text", "label"])
