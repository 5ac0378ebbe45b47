"""Benchmark passages inside documents, by a prefix-filtered join.

A window is a fixed number of consecutive words of a benchmark item. A
document contains it only if it contains every shingle of the window, so one
necessary shingle is enough to find all candidates: the one that is rarest in
the documents. The place of that shingle in the window says where the window
would begin; it has to fit into the document there, and its words have to be
the document's.

Documents state only those shingles that pass a fixed-size filter of the
benchmark's shingles. The filter loses none, and the join behind it is exact
and not bound to any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.storage import durable, row_place
from termwise.llm.word_hashes import LETTERS_AND_DIGITS, mix, pieces, sequence_hashes, split_words

SHINGLE = 5
# Bits that number the slots of the filter: 2 MB, whatever the benchmark's size.
FILTER_BITS = 24


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Names of the shingles of windows that are ``length`` words long."""
    return mix(sequence_hashes(hashes, min(SHINGLE, length)) + np.uint64(length))


def _item_windows(window: int) -> Callable:
    """Every window of every item: its name and length, and the name and place of each of its shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 18):
            words = split_words(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
            items, columns = [], []
            for item, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                length = int(min(window, end - start))
                if not length:
                    continue
                names, shingles = sequence_hashes(words.hashes[start:end], length), _shingles(words.hashes[start:end], length)
                for at in range(length - min(SHINGLE, length) + 1):
                    items.append(np.full(len(names), item))
                    columns.append((names, np.full(len(names), length), np.full(len(names), at), shingles[at:at + len(names)]))
            name, length, at, shingle = map(np.concatenate, zip(*columns)) if columns else (np.zeros(0, np.int64),) * 4
            item = batch.column("item").take(pa.array(np.concatenate(items) if items else [], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [item, pa.array(name.view(np.int64)), pa.array(length), pa.array(at), pa.array(shingle.view(np.int64))],
                ["item", "name", "length", "at", "shingle"])

    return run


def _filter(shingles: DataFrame) -> np.ndarray:
    """A bit for each of 2 ** FILTER_BITS slots, set where a shingle's first bits point."""
    slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    cells = (shingles.select(F.shiftright(slot, 6).alias("cell"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    packed = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for cell, bits in cells.collect():  # one row for 64 slots, at most
        packed[cell] = bits
    return packed.view(np.uint64)


def _document_shingles(lengths: list[int], window: int, filter_) -> Callable:
    """Each document's number of words, and its shingles that pass the filter.

    With a shingle come the names of the document's windows that hold it, by
    the shingle's place in the window; 0 where one would leave the document.
    """
    width = window - min(SHINGLE, window) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_.value
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
            texts = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, width), np.uint64))]
            for length in lengths:
                shingles, names = _shingles(words.hashes, length), sequence_hashes(words.hashes, length)
                slot = shingles >> np.uint64(64 - FILTER_BITS)
                place = np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                text = texts[place]
                first = place[:, None] - np.arange(width)
                fits = ((first >= words.bounds[text][:, None]) & (first + length <= words.bounds[text + 1][:, None]))
                around = np.where(fits, names[np.where(fits, first, 0)], np.uint64(0)) if len(names) else fits.astype(np.uint64)
                any_ = fits.any(axis=1)
                found.append((text[any_], place[any_] - words.bounds[text[any_]], shingles[place[any_]], around[any_]))
            text, place, shingle, around = map(np.concatenate, zip(*found))
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            names = pa.ListArray.from_arrays(np.arange(0, around.size + 1, width, dtype=np.int32), pa.array(around[order].view(np.int64).ravel()))
            entries = pa.StructArray.from_arrays([pa.array(place[order]), pa.array(shingle[order].view(np.int64)), names],
                                                 ["place", "shingle", "names"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(cuts, entries)],
                ["row", "id", "n_words", "entries"])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """What every row of docs holds of the benchmark's items.

    Returns one row per row of docs: row (its place in docs, as
    storage.row_place gives it), id, n_words, n_hit (words inside
    any occurrence of a window), items (sorted distinct ids, as text, of the
    items that such windows belong to). Words are runs of ASCII letters and
    digits and of all characters outside ASCII, A-Z in lower case. An item
    shorter than a window is one window; one without words is none. Null and
    empty texts have no words; an item without an id still marks words. Other
    columns aren't read. docs must give its rows in the same order when read
    again, as files do.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    windows = durable(items.mapInArrow(_item_windows(window), "item string, name long, length long, at long, shingle long"))
    lengths = sorted(int(r[0]) for r in windows.select("length").distinct().collect())  # window values at most
    texts = docs.select(row_place(docs).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([texts.schema["row"], texts.schema["id"], *T._parse_datatype_string(
        "n_words long, entries array<struct<place: long, shingle: long, names: array<long>>>").fields])
    filter_ = spark.sparkContext.broadcast(_filter(windows))
    stated = durable(texts.mapInArrow(_document_shingles(lengths, window, filter_), schema))

    entries = stated.select("row", F.explode("entries").alias("entry")).select("row", "entry.*")
    frequency = entries.groupBy("shingle").agg(F.count("*").alias("occurrences"))
    # A window with a shingle that no document has is in no document.
    rarest = F.min(F.struct("occurrences", "at", "shingle")).alias("rarest")
    every = F.count("*") == F.first("length") - F.least(F.first("length"), F.lit(SHINGLE)) + 1
    necessary = (windows.select("name", "length", "at", "shingle").distinct().join(frequency, "shingle")
                 .groupBy("name").agg(rarest, every.alias("complete"), F.first("length").alias("length"))
                 .where("complete").select("name", "length", "rarest.at", "rarest.shingle"))
    hits = durable(entries.join(necessary, "shingle").where(F.get("names", F.col("at").cast("int")) == F.col("name"))
                   .select("row", (F.col("place") - F.col("at")).alias("start"), "length", "name"))

    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    covered = (hits.select("row", "start", "length").distinct().withColumn("fresh", fresh)
               .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    owners = (hits.select("row", "name").distinct().join(windows.select("name", "item").distinct(), "name")
              .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (stated.select("row", "id", "n_words").join(covered, "row", "left").join(owners, "row", "left")
            .select("row", "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
