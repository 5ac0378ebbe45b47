"""Phrases whose words occur together more often than apart, by language.

Phrases are counted as stripes. A phrase's stripe says how often each word
follows it, so one row holds all extensions of a prefix. Tasks build stripes of
their texts, and the stripes of a prefix are merged word by word.

Lengths follow one another. A phrase is frequent only if both phrases of one
word less in it are, so stripes of longer phrases hold only what passes a
filter of the frequent shorter ones. Few prefixes can have more than a
thousandth of all words; their stripes are merged in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.hash_filter import hash_filter, passes
from termwise.llm.storage import durable
from termwise.llm.word_hashes import byte_class, byte_hashes, mix, pieces, split_words, text_bytes, whole_groups

# Bytes of text whose phrases a task counts before it hands on their stripes.
COUNTED_BYTES = 10 << 20
# Parts of a stripe whose prefix is a language (and so all of its words) or very frequent.
PARTS = 256
# A prefix with one in so many of all words is very frequent.
SHARE = 1000

_BREAKS = byte_class((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
_IN_WORD = ~(_BREAKS | byte_class((0x09, 0x09), (0x20, 0x20)))
_STEP = np.uint64(0x9E3779B97F4A7C15)

# words and counts hold 7 and 4 bytes a word. Single words are spelled instead, one a line; the hash of no letters is 0.
_STRIPE = ["prefix", "part", "words", "counts", "spelled"]


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Names of the phrases that a word after a prefix makes."""
    return mix(prefix * _STEP + word)


def _short(word: np.ndarray) -> np.ndarray:
    """Hashes of 7 bytes, which tell the frequent words of a language apart. Most of what is moved are such hashes."""
    return word >> np.uint64(8)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Values from each bound to the next as bytes."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]).cast(pa.binary())


def _unpacked(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _packed_words(short: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return _packed(np.ascontiguousarray(short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]).reshape(-1), bounds * 7)


def _unpacked_words(packed: pa.ChunkedArray) -> np.ndarray:
    held = _unpacked(packed, np.uint8).reshape(-1, 7)
    return np.pad(held, ((0, 0), (0, 1))).view("<u8").reshape(-1)


def _stripes(size: int, shared) -> Callable:
    """Stripes of all prefixes of size - 1 words. The prefix of a single word is its language."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, heavy = shared.value
        for batch in pieces(batches, "text", COUNTED_BYTES):
            words = split_words(batch.column("text"), _IN_WORD, lower=True)
            count = np.diff(words.bounds)
            # Words with equal numbers are in one piece of one text.
            piece = np.searchsorted(np.flatnonzero(_BREAKS[words.data]), words.starts) + np.repeat(np.arange(len(count)), count)
            prefix = np.repeat(batch.column("language").to_numpy().view(np.uint64), count)
            following = words.hashes
            for k in range(1, size):
                last = len(words.hashes) - k + 1
                prefix = _extended(prefix[:last], following[k - 1:])
                following = _short(words.hashes)
            at = np.flatnonzero(piece[:len(prefix) - (size > 1)] == piece[size - 1:]) if len(prefix) else np.zeros(0, np.int64)
            if size > 1:
                known = passes(frequent, prefix)
                at = at[known[at] & known[at + 1]]
            prefix, word = prefix[at], following[at + size - 1]
            _, first, n = np.unique(_extended(prefix, word), return_index=True, return_counts=True)
            at, prefix, word = at[first], prefix[first], word[first]
            if size == 1:  # word 0 stands for all words of the language
                every, total = np.unique(np.repeat(batch.column("language").to_numpy().view(np.uint64), count), return_counts=True)
                at, n = np.append(at, np.zeros(len(every), np.int64)), np.append(n, total)
                prefix, word = np.append(prefix, every), np.append(word, np.zeros(len(every), np.uint64))
            part = np.where(np.isin(prefix, heavy) if size > 1 else True, word % np.uint64(PARTS), np.uint64(0)).astype(np.int64)
            order = np.lexsort((part, prefix))
            prefix, part = prefix[order], part[order]
            edges = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])))[:len(prefix)])
            bounds = np.append(edges, len(prefix))
            if size > 1:
                hashes, spelled = _packed_words(word[order], bounds), pa.nulls(len(edges), pa.string())
            else:
                hashes = pa.nulls(len(edges), pa.binary())
                text, own = words.data.tobytes().lower(), at[order]
                ends = np.where(word[order] == 0, words.starts[own], words.ends[own])
                letters = [text[a:b] for a, b in zip(words.starts[own].tolist(), ends.tolist())]
                spelled = pa.array([b"\n".join(letters[a:b]).decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(prefix[edges].view(np.int64)), pa.array(part[edges]), hashes,
                                              _packed(n[order].astype(np.uint32), bounds), spelled], _STRIPE)

    return run


def _merged(least: int) -> Callable:
    """Add up the stripes of each prefix. Of its words, those that follow it often enough stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["prefix", "part"]):
            stripes = table.combine_chunks()
            counts, letters = _unpacked(stripes.column("counts"), np.uint32), None
            if stripes.column("spelled").null_count == 0:
                letters = pc.split_pattern(stripes.column("spelled"), "\n").combine_chunks().flatten()
                data, offsets = text_bytes(letters)
                word = byte_hashes(data, offsets[:-1], offsets[1:])
            else:
                word = _unpacked_words(stripes.column("words"))
            size = pc.binary_length(stripes.column("counts")).to_numpy() // 4
            prefix = np.repeat(stripes.column("prefix").to_numpy().view(np.uint64), size)
            name, first, place = np.unique(_extended(prefix, word), return_index=True, return_inverse=True)
            total = np.bincount(place, counts, len(name)).astype(np.int64)
            often = np.flatnonzero(total >= least)
            text = pa.nulls(len(often), pa.string()) if letters is None else letters.take(pa.array(first[often]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[often].view(np.int64)), pa.array(prefix[first[often]].view(np.int64)), pa.array(word[first[often]].view(np.int64)),
                 pa.array(total[often]), text], ["name", "prefix", "word", "n", "spelled"])

    return run


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_column: str = "text", language_column: str = "lang") -> list[DataFrame]:
    """Phrases of 1 word, 2 words, ... up to longest that occur at least so often in a language.

    Each table has the columns name, lang, phrase (an array of words), word
    (the last one's hash, after the first table a shorter one) and n. In the
    first, word 0 counts all words of the language. See ``collocations`` for what words and phrases are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    language = F.xxhash64("lang").alias("language")
    found: list[DataFrame] = []
    packed, heavy = np.zeros(1, np.uint64), np.zeros(0, np.uint64)
    for size in range(1, longest + 1):
        shared = spark.sparkContext.broadcast((packed, heavy))
        stripes = texts.select(language, "text").mapInArrow(
            _stripes(size, shared), "prefix long, part long, words binary, counts binary, spelled string")
        merged = (stripes.repartition("prefix", "part").sortWithinPartitions("prefix", "part")
                  .mapInArrow(_merged(least), "name long, prefix long, word long, n long, spelled string"))
        if size == 1:
            languages = texts.select("lang", language).distinct()
            phrases = merged.join(languages, merged.prefix == languages.language)
            phrases = phrases.select("name", "lang", F.array("spelled").alias("phrase"), "n", "word")
        else:
            spelling = found[0].select("lang", F.shiftrightunsigned("word", 8).alias("word"), F.col("phrase")[0].alias("last"))
            before = found[-1].select(F.col("name").alias("prefix"), "lang", "phrase")
            phrases = (merged.select("name", "prefix", "word", "n").join(before, "prefix").join(spelling, ["lang", "word"])
                       .select("name", "lang", F.concat("phrase", F.array("last")).alias("phrase"), "n", "word"))
        found.append(durable(phrases))
        packed = hash_filter(found[-1], "name")
        total = found[0].where("word = 0").agg(F.sum("n")).first()[0] or 0
        often = found[-1].where(F.col("n") > total / SHARE).select("name").toArrow()  # fewer than SHARE
        heavy = often.column("name").to_numpy().view(np.uint64)
    return found


def collocations(docs: DataFrame, most: int = 2000, longest: int = 4, least: int = 30, covered: int = 80, text_column: str = "text",
                 language_column: str = "lang") -> DataFrame:
    """The strongest phrases of 2 to longest words in each language.

    A-Z are lower-cased. Texts are cut at line ends and . , ; : ! ? and a piece
    at spaces and tabs into words; phrases lie within a piece. A phrase that
    occurs a times can be cut into two parts, which occur l and r times; its
    score is the lowest floor(2000000 a / (l + r)) of all cuts, and l and r are
    those of the first such cut. Phrases that occur less than ``least`` times
    don't count, and those are dropped of which ``covered`` percent or more lie
    inside the same longer phrase.

    Returns the first ``most`` phrases of each language by score, then a, both
    descending, then by text: lang, rank (from 1), phrase (words joined by a
    space), a, l, r, n (words of the language) and score. A null language is
    ``und``. Null and empty texts have no phrases; repeated rows count each.
    """
    single, *longer = frequent_phrases(docs, longest, least, text_column, language_column)
    words = single.where("word = 0").select("lang", F.col("n").alias("words"))
    single = single.where("word <> 0")
    text = F.array_join("phrase", " ")
    counts = reduce(DataFrame.unionByName, [single, *longer]).select("lang", text.alias("part"), "n")
    phrases = reduce(DataFrame.unionByName, longer).select("lang", "phrase", F.col("n").alias("a"))

    size = F.size("phrase")
    # One word more at either end is enough: what is inside a longer phrase is inside one of these, at least as often.
    inside = (phrases.where(size > 2)
              .select("lang", "a", F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = phrases.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    def words_of(first, count):
        return F.array_join(F.slice("phrase", first, count), " ")

    parts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("cut"), words_of(F.lit(1), k).alias("head"), words_of(k + 1, size - k).alias("tail")))
    cuts = left.select("lang", text.alias("whole"), "a", F.explode(parts).alias("parts")).select("lang", F.col("whole").alias("phrase"), "a", "parts.*")
    cuts = (cuts.join(counts.select("lang", F.col("part").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(counts.select("lang", F.col("part").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]))
    # Decimals hold the products; div rounds down.
    wide = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide["a"], wide["l"] + wide["r"])
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
