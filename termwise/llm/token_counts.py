"""Token totals of a changing corpus, kept current by signed changes.

Totals by source, language and tokenizer version are sums, so a change only
has to state what it adds and what it takes away: a new document counts once, a
deleted one minus once, and a revised one minus its old count plus its new one.
Each batch of changes is added up and stored; the totals are the sum over all
committed batches.

A batch has a name and counts once. It is written to a folder of its own, and
is only part of the totals once the list of commits names that folder, so a
batch that stopped halfway can be committed again.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.packing import ENCODED_BYTES, PartEncoder, loaded_tokenizer, token_sizes
from termwise.llm.word_hashes import pieces

KEYS = ["source", "lang", "tokenizer"]
_COMMITS = "batch string, folder string"


def _counts_by_part(tokenizer: dict) -> bool:
    """Whether a text has as many tokens as the parts in which ``PartEncoder`` encodes it."""
    split = tokenizer.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and all(token["special"] for token in tokenizer.get("added_tokens", []))
            and not any(tokenizer.get(step) for step in ("normalizer", "truncation", "padding")))


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text", source_column: str = "source",
                 language_column: str = "lang", version: str | None = None) -> DataFrame:
    """Columns source, lang, tokenizer and tokens, one row per row of docs.

    tokenizer_file is a JSON file of the tokenizers library, read here and sent
    to the tasks; version names it (its file name if not given). Special tokens
    are neither added nor recognised. Null and empty texts have 0 tokens.
    Byte-level tokenizers encode each distinct part of the texts once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stated = file.read()
    shared, by_part = docs.sparkSession.sparkContext.broadcast(stated), _counts_by_part(json.loads(stated))
    name = version or os.path.basename(tokenizer_file).rpartition(".")[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(shared.value)
        encoder = PartEncoder(tokenizer, token_sizes(tokenizer)) if by_part else None
        for batch in pieces(batches, "text", ENCODED_BYTES if encoder else 1 << 19):
            if encoder:
                counts = encoder.lengths(batch.column("text"))
            else:
                texts = batch.column("text").fill_null("").to_pylist()
                counts = [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), pa.array(counts, pa.int64())],
                                             ["source", "lang", "tokens"])

    rows = docs.select(F.col(source_column).alias("source"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["source"], rows.schema["lang"], T.StructField("tokens", T.LongType())])
    return rows.mapInArrow(run, schema).select("source", "lang", F.lit(name).alias("tokenizer"), "tokens")


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes from the counts of added and of removed documents; a revised document is in both."""
    sides = [side.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
             for side, sign in ((added, 1), (removed, -1)) if side is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


class TokenTotals:
    """Totals in a folder of shared storage. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMITS)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; false, and nothing happens, if one of that name is there."""
        if not self.commits().where(F.col("batch") == batch).isEmpty():
            return False
        folder = f"changes-{uuid.uuid4().hex}"
        summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        summed.write.parquet(f"{self.folder}/{folder}")
        self.spark.createDataFrame([(batch, folder)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, lang and tokenizer. Keys of which nothing is left are not listed."""
        folders = [f"{self.folder}/{row.folder}" for row in self.commits().select("folder").distinct().collect()]  # one per batch
        if not folders:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
        return (self.spark.read.parquet(*folders).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
