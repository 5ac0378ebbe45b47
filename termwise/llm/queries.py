"""Ready-to-run jobs over a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm import (
    collocations, decontamination, languages, line_quality, mixing, near_duplicates, nearest, packing, ranked_search, repeated_passages, token_counts,
    toxicity, warc,
)
from termwise.llm.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _fold(column: str, folds: int) -> Column:
    """A number from 0 up to folds by which rows are held out of learning; null for a null id."""
    return F.crc32(F.col(column).cast("string")) % folds


def labels_to_learn(spark: SparkSession, folder: str) -> DataFrame:
    """The labels without those held out."""
    return _table(spark, folder, "labels").where(_fold("doc_id", 4) != 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 5, 2, 1 by source name."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs), keep=["doc_id", "source"])
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "doc.source", "copies")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that occur twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs, window=35)
    blank = r"[\x20\x09-\x0D]+"
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "), "^ | $", "")
    return left.select("doc.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by its lines, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    model = line_quality.fit_quality(docs, labels_to_learn(spark, folder))
    scored = line_quality.score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc.doc_id", F.coalesce(_fold("doc.doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = languages.fit_languages(docs.where(_fold("doc_id", 3) != 1))
    found = languages.predict_language(docs, model, keep=["doc_id"])
    return found.select("doc.doc_id", F.coalesce(_fold("doc.doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of four words at a similarity of 0.8."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds ten words in a row of, and how many of its words that covers."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document's worst passage, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    network = toxicity.fit_toxicity(docs, labels_to_learn(spark, folder))
    scored = toxicity.score_toxicity(docs, network, keep=["doc_id"])
    return scored.select("doc.doc_id", F.coalesce(_fold("doc.doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    found = nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, most=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _page(uri: str) -> Column:
    return F.regexp_extract(uri, "^<urn:page:(.*)>$", 1).try_cast("long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives hold of each page after writing all pages to some and reading them again."""
    warc.register(spark)
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.page_records(_table(spark, folder, "pages")).write.format("warc").mode("append").save(archives)
    held = spark.read.format("warc").load(archives)
    stated = F.substring_index("payload_digest", ":", -1)
    return held.select(_page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                       F.coalesce(F.sha2("payload", 256), stated).alias("payload_digest"), "record_type",
                       _page("refers_to").alias("refers_to"), "target_uri")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after the batches of a growing corpus.

    Some documents are first there in an earlier version, half as long and of
    unknown language, some drafts are deleted, and some documents come late.
    One batch is committed twice and counts once. In the end, the totals are
    those of the documents table. The tokenizer's file is in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    docs, part = _table(spark, folder, "documents"), F.coalesce(_fold("doc_id", 16), F.lit(3))
    earlier = docs.withColumns({"text": F.expr("left(text, length(text) div 2)"), "lang": F.lit(None).cast("string")})

    def counted(rows: DataFrame) -> DataFrame:
        return token_counts.count_tokens(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    revised, late = part == 0, part == 2
    old, drafts = counted(earlier.where(revised)), counted(earlier.where(part == 1))
    revision = token_counts.signed_changes(added=counted(docs.where(revised)), removed=old)
    totals = token_counts.TokenTotals(spark, f"{shared_folder(spark)}/token-totals-{uuid.uuid4().hex}")
    totals.commit("load", token_counts.signed_changes(added=counted(docs.where(~revised & ~late)).unionByName(old).unionByName(drafts)))
    totals.commit("revise", revision)
    totals.commit("delete", token_counts.signed_changes(removed=drafts))
    totals.commit("revise", revision)
    totals.commit("late", token_counts.signed_changes(added=counted(docs.where(late))))
    return totals.totals()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 1,024.

    The tokenizer's file is in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    packed = packing.pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    found = ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
