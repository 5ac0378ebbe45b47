"""Document quality from a conditional random field over lines.

Every line is good or bad. What speaks for either are the line's own looks and
those of the lines around it; a linear chain ties neighbouring lines together.
A document's quality is the mean probability of its lines being good, weighted
by their length.

The model learns from documents with a known label, which all their lines
take. It has a few dozen weights, fitted in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.samples import distinct_texts
from termwise.llm.word_hashes import NOT_BLANK, byte_class, pieces, split_words, text_bytes

_UPPER, _LOWER, _DIGIT = byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A)), byte_class((0x30, 0x39))
# ASCII signs that running prose hardly uses.
_SIGNS = byte_class((0x21, 0x21), (0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_BREAK = 0x0A


@dataclass
class LineModel:
    """weights: what a line's features and its neighbours' add to its being good; moves: log weight of [from, to]."""

    weights: np.ndarray
    moves: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and where each text's lines begin.

    A null or empty text is one empty line. A line's features are its own, its
    predecessor's and its successor's; at a text's ends, those are 0.
    """
    words = split_words(texts, NOT_BLANK, lower=True)
    data, bounds = words.data, text_bytes(texts)[1]
    breaks = np.flatnonzero(data == _BREAK)
    count = np.diff(np.searchsorted(breaks, bounds)) + 1
    first = np.concatenate(([0], np.cumsum(count)))
    starts = np.empty(first[-1], np.int64)
    starts[first[:-1]] = bounds[:-1]
    after_break = np.ones(first[-1], bool)
    after_break[first[:-1]] = False
    starts[after_break] = breaks + 1
    ends = np.append(starts[1:], len(data)) - np.append(after_break[1:], False)

    def among(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[ends] - sums[starts]).astype(np.float64)

    size = np.maximum(ends - starts, 1)
    word, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n_words = np.maximum(last - word, 1)
    same = np.concatenate(([False], words.hashes[1:] == words.hashes[:-1])) if len(words.hashes) else np.zeros(0, bool)
    repeats = np.concatenate(([0], np.cumsum(same)))
    upper, signs = among(_UPPER[data]), among(_SIGNS[data])
    own = np.stack([
        np.ones(len(starts)),
        upper / np.maximum(upper + among(_LOWER[data]), 1),
        np.minimum(10 * signs / size, 2),
        np.minimum(signs / n_words, 2),
        among(_DIGIT[data]) / size,
        (repeats[last] - repeats[word]) / n_words,
        np.minimum(size / n_words / 10, 2),
        np.log1p(last - word) / 5,
        (last == word).astype(float),
        among(data >= 0x80) / size,
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][after_break[1:]] = own[:-1][after_break[1:]]
    after[:-1][after_break[1:]] = own[1:][after_break[1:]]
    return np.concatenate([own, before, after], axis=1), ends - starts, first


def marginals(good: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and the expected number of each move, by forward-backward.

    good: log odds of each line by its features alone. All texts advance
    together, a line at a time.
    """
    order = np.argsort(-np.diff(first), kind="stable")
    begin, length = first[:-1][order], np.diff(first)[order]
    own = np.stack([1 / (1 + np.exp(np.clip(good, -30, 30))), 1 / (1 + np.exp(np.clip(-good, -30, 30)))], axis=1)
    step = np.exp(moves)
    ahead, back, total = np.empty_like(own), np.ones_like(own), np.zeros((2, 2))
    live = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0))  # texts longer than t
    for t, n in enumerate(live):
        at = begin[:n] + t
        now = own[at] if t == 0 else (ahead[at - 1] @ step) * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(live) - 1, 0, -1):
        at = begin[:live[t]] + t
        now = own[at] * back[at]
        both = ahead[at - 1][:, :, None] * step * now[:, None, :]
        total += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = now @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), total


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> LineModel:
    """Weights of highest likelihood, every line labelled (1 good, 0 bad) as its text."""
    parts = [line_features(piece.column("text")) for piece in pieces([pa.record_batch({"text": texts})], "text", 1 << 20)]
    parts = parts or [line_features(texts)]
    features = np.concatenate([part[0] for part in parts])
    first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))))
    truth = np.repeat(labels.astype(float), np.diff(first))
    # A text counts the same whatever its length.
    share = np.repeat(1 / np.diff(first), np.diff(first)) / max(1, len(labels))
    stays = np.diff(first) - 1
    moved = np.diag([stays[labels == 0].sum(), stays[labels == 1].sum()]).astype(float)
    value = np.zeros(features.shape[1] + 4)
    speed, power = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1 if len(labels) else 1):
        found, moves = marginals(features @ value[:-4], first, value[-4:].reshape(2, 2))
        slope = np.concatenate([((truth - found) * share) @ features, ((moved - moves) / max(1, len(truth))).ravel()]) - decay * value
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        value = value + rate * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return LineModel(value[:-4], value[-4:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                sample: int = 3000) -> LineModel:
    """A model of the documents whose label in labels (or in docs, if there are no labels) is 0 or 1.

    Learns from ``sample`` distinct texts of each label at most, those with the
    lowest hashes. Without any, every text scores one half.
    """
    rows = distinct_texts(docs, labels, id_column, text_column, label_column, {1: sample, 0: sample})
    return fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy())


def _scores(model: LineModel) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            features, length, first = line_features(batch.column("text"))
            good, _ = marginals(features @ model.weights, first, model.moves)
            weight = np.maximum(length, 1e-9)
            score = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.clip(score, 0, 1))], ["doc", "score"])

    return run


def score_quality(docs: DataFrame, model: LineModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Quality of every row of docs: doc (a struct of the columns in keep, or of all) and score (0 bad to 1 good).

    Null and empty texts score as one empty line does.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_scores(model), T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))
