"""Language of a text by naive Bayes over hashed character n-grams.

Counting runs over all labelled documents, each task adding up its own before
the counts meet. The model is a table of log probabilities, one row per hash
bucket and one column per language, that every scoring task receives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.word_hashes import mix, pieces, text_bytes

BUCKET_BITS = 14
LENGTHS = (2, 3)
UNDETERMINED = "und"
_PIECE = 1 << 20


@dataclass
class LanguageModel:
    """table: log probability of [bucket, language]; prior: that of each language."""

    languages: list[str]
    table: np.ndarray
    prior: np.ndarray


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, anything but letters in ASCII as a space; and where each text begins."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    return np.where((points < 0x80) & ((points < 0x61) | (points > 0x7A)), np.uint64(0x20), points), starts


def _buckets(points: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram that has a letter and lies in one text, and where each text's begin."""
    count = max(0, len(points) - length + 1)
    packed, blank = np.zeros(count, np.uint64), np.ones(count, bool)
    for at in range(length):
        packed = (packed << np.uint64(21)) | points[at:at + count]
        blank &= points[at:at + count] == 0x20
    across = np.zeros(count, bool)
    for back in range(1, length):
        edge = starts[1:-1] - back
        across[edge[(edge >= 0) & (edge < count)]] = True
    kept = np.flatnonzero(~blank & ~across)
    return (mix(packed[kept]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(kept, starts)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in pieces(batches, "text", _PIECE):
        languages = batch.column("language").dictionary_encode()
        points, starts = _letters(batch.column("text"))
        owner = languages.indices.to_numpy()
        names = languages.dictionary.to_pylist()
        cells = np.zeros((len(names), 1 << BUCKET_BITS), np.int64)
        for length in LENGTHS:
            buckets, bounds = _buckets(points, starts, length)
            language = np.repeat(owner, np.diff(bounds))
            cells += np.bincount(language * cells.shape[1] + buckets, minlength=cells.size).reshape(cells.shape)
        for name, own in zip(names, cells):
            counts[name] = counts.get(name, 0) + own
    for name, own in counts.items():
        bucket = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(own[bucket])],
                                         ["language", "bucket", "n"])


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model of all rows whose language isn't null."""
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where("language is not null")
    shares = {r[0]: r[1] for r in rows.groupBy("language").count().collect()}
    languages = sorted(shares)
    counts = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    # At most one row for each bucket and language.
    found = rows.mapInArrow(_counts, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    place = {name: at for at, name in enumerate(languages)}
    column = np.array([place[x] for x in found.column("language").to_pylist()], np.int64)
    counts[found.column("bucket").to_numpy(), column] += found.column("n").to_numpy()
    prior = np.array([shares[x] for x in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()))


def _predictions(shared) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in pieces(batches, "text", _PIECE):
            texts = batch.column("text")
            points, starts = _letters(texts)
            total = np.tile(model.prior, (batch.num_rows, 1))
            for length in LENGTHS:
                buckets, bounds = _buckets(points, starts, length)
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    total[some] += np.add.reduceat(model.table[buckets], bounds[some], axis=0, dtype=np.float64)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                known[:], total = False, np.zeros((batch.num_rows, 1))
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array([*model.languages, UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, chance, 0.0))],
                ["doc", "language", "score"])

    return run


def predict_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Language of every row of docs.

    Returns doc (a struct of the columns in keep, or of all), language and
    score, its probability among the model's languages. A text that is null
    or has no letter is of language ``und`` with score 0, as is every text if
    the model knows no language.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema["doc"], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_predictions(shared), schema)
