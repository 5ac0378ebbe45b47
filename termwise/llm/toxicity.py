"""Toxicity of texts by a small bidirectional recurrent network.

A text is read in overlapping windows of words, so nothing in it is skipped. A
word enters as its own vector next to the mean vector of its pairs of
characters; gated units read the window in both directions, attention weighs
the words, and the text's score is that of its worst window.

The network is trained in numpy on a bounded sample of labelled texts. A label
says nothing about where in a text the toxic words are, so in each pass a text
teaches by the window that scores highest. In scoring, a batch's distinct words
go through the input weights once, however often they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.samples import distinct_texts
from termwise.llm.word_hashes import LETTERS_AND_DIGITS, pieces, split_words

WINDOW, STRIDE = 48, 32
UNITS, WORD_SIZE, PAIR_SIZE = 8, 8, 8
WORD_ROWS, PAIR_ROWS = 1 << 14, 1 << 10
# A word gets a vector of its own if its share of toxic texts is so many standard errors off.
LEAST_DEVIATIONS = 3
_TOGETHER = 2048  # windows that are read side by side

Parameters = dict[str, np.ndarray]


def _windows(texts: pa.Array) -> dict[str, np.ndarray]:
    """Distinct words of the texts, and their windows as rows of word numbers.

    Word 0 fills up the window of a short text. first: each text's first window.
    """
    words = split_words(texts, LETTERS_AND_DIGITS, lower=True)
    names, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    stream = np.append(number + 1, np.zeros(WINDOW, np.int64))
    length = np.diff(words.bounds)
    count = 1 + np.maximum(0, -(-(length - WINDOW) // STRIDE))
    first = np.concatenate(([0], np.cumsum(count)))
    text = np.repeat(np.arange(len(length)), count)
    start = np.minimum((np.arange(first[-1]) - first[text]) * STRIDE, np.maximum(0, length[text] - WINDOW))
    place = np.arange(WINDOW)
    inside = place < length[text, None]
    windows = np.where(inside, stream[(words.bounds[text] + start)[:, None] + np.where(inside, place, 0)], 0)
    size = words.ends[at] - words.starts[at]
    owner = np.repeat(np.arange(len(names)), size)
    letter = np.repeat(words.starts[at] - np.concatenate(([0], np.cumsum(size)))[:-1], size) + np.arange(len(owner))
    data = words.data.astype(np.int64) | np.where((words.data >= 0x41) & (words.data <= 0x5A), 0x20, 0)
    before = np.where(letter > words.starts[at][owner], data[letter - 1], 0)
    return {"rows": np.append(0, 1 + (names % np.uint64(WORD_ROWS - 1)).astype(np.int64)), "windows": windows, "first": first,
            "pairs": (before * 31 + data[letter]) % PAIR_ROWS, "pair_owner": owner + 1, "pair_share": 1 / size[owner]}


def _inputs(p: Parameters, read: dict[str, np.ndarray]) -> np.ndarray:
    """The vector of every distinct word."""
    vectors = np.zeros((len(read["rows"]), WORD_SIZE + PAIR_SIZE), np.float32)
    vectors[:, :WORD_SIZE] = p["words"][read["rows"]]
    for column in range(PAIR_SIZE):
        vectors[:, WORD_SIZE + column] = np.bincount(read["pair_owner"], p["pairs"][read["pairs"], column] * read["pair_share"], len(vectors))
    return vectors


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(p: Parameters, side: str, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction after every word of every window."""
    state = np.zeros((len(windows), UNITS), np.float32)
    states = np.empty((WINDOW, len(windows), UNITS), np.float32)
    for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
        given = gates[windows[:, t]]
        both = _sigmoid(given[:, :2 * UNITS] + state @ p[side + "_gates"])
        update, reset = both[:, :UNITS], both[:, UNITS:]
        fresh = np.tanh(given[:, 2 * UNITS:] + (reset * state) @ p[side + "_fresh"])
        if trace is not None:
            trace.append((t, state, update, reset, fresh))
        state = state + update * (fresh - state)
        states[t] = state
    return states


def _attend(p: Parameters, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the words, pooled state and log odds of every window."""
    pull = states @ p["attention"] + np.where(windows.T > 0, 0, -30).astype(np.float32)
    pull = np.exp(pull - pull.max(axis=0))
    pull /= pull.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", pull, states)
    return pull, pooled, pooled @ p["out"] + p["bias"][0]


def window_odds(p: Parameters, read: dict[str, np.ndarray]) -> np.ndarray:
    """Log odds of every window being toxic."""
    vectors = _inputs(p, read)
    gates = {side: vectors @ p[side + "_in"] + p[side + "_bias"] for side in ("ahead", "back")}
    odds = []
    for start in range(0, len(read["windows"]), _TOGETHER):
        windows = read["windows"][start:start + _TOGETHER]
        states = np.concatenate([_read(p, side, gates[side], windows) for side in ("ahead", "back")], axis=2)
        odds.append(_attend(p, states, windows)[2])
    return np.concatenate(odds)


def _part(read: dict[str, np.ndarray], chosen: np.ndarray) -> dict[str, np.ndarray]:
    """The chosen windows with no more than their own words."""
    used, windows = np.unique(np.append(0, read["windows"][chosen]), return_inverse=True)
    number = np.full(len(read["rows"]), -1)
    number[used] = np.arange(len(used))
    own = number[read["pair_owner"]] >= 0
    return {"rows": read["rows"][used], "windows": windows[1:].reshape(len(chosen), WINDOW), "pairs": read["pairs"][own],
            "pair_owner": number[read["pair_owner"][own]], "pair_share": read["pair_share"][own]}


def _slopes(p: Parameters, read: dict[str, np.ndarray], truth: np.ndarray) -> Parameters:
    """Gradient of the mean log loss over all windows, by backpropagation through time."""
    vectors, windows = _inputs(p, read), read["windows"]
    traces: dict[str, list] = {"ahead": [], "back": []}
    states = np.concatenate([_read(p, side, vectors @ p[side + "_in"] + p[side + "_bias"], windows, traces[side])
                             for side in traces], axis=2)
    pull, pooled, odds = _attend(p, states, windows)
    error = ((_sigmoid(odds) - truth) / len(truth)).astype(np.float32)
    g = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
    from_pool = error[:, None] * p["out"]
    value = np.einsum("tnh,nh->tn", states, from_pool)
    from_pull = pull * (value - (pull * value).sum(axis=0))
    g["attention"] = np.einsum("tn,tnh->h", from_pull, states)
    from_states = pull[:, :, None] * from_pool + from_pull[:, :, None] * p["attention"]
    from_vectors = np.zeros_like(vectors)
    for side, half in (("ahead", slice(0, UNITS)), ("back", slice(UNITS, None))):
        gates, fresh_weights = p[side + "_gates"], p[side + "_fresh"]
        g[side + "_gates"], g[side + "_fresh"] = np.zeros_like(gates), np.zeros_like(fresh_weights)
        from_inputs = np.zeros((len(vectors), 3 * UNITS), np.float32)
        carry = np.zeros((len(windows), UNITS), np.float32)
        for t, state, update, reset, fresh in reversed(traces[side]):
            now = carry + from_states[t][:, half]
            to_fresh = now * update * (1 - fresh**2)
            through = to_fresh @ fresh_weights.T
            to_gates = np.concatenate([now * (fresh - state) * update * (1 - update), through * state * reset * (1 - reset)], axis=1)
            g[side + "_gates"] += state.T @ to_gates
            g[side + "_fresh"] += (reset * state).T @ to_fresh
            carry = now * (1 - update) + through * reset + to_gates @ gates.T
            np.add.at(from_inputs, windows[:, t], np.concatenate([to_gates, to_fresh], axis=1))
        g[side + "_in"], g[side + "_bias"] = vectors.T @ from_inputs, from_inputs.sum(axis=0)
        from_vectors += from_inputs @ p[side + "_in"].T
    g["words"], g["pairs"] = np.zeros_like(p["words"]), np.zeros_like(p["pairs"])
    np.add.at(g["words"], read["rows"], from_vectors[:, :WORD_SIZE])
    for column in range(PAIR_SIZE):
        g["pairs"][:, column] = np.bincount(read["pairs"], from_vectors[read["pair_owner"], WORD_SIZE + column] * read["pair_share"], PAIR_ROWS)
    return g


def _start(read: dict[str, np.ndarray], labels: np.ndarray) -> Parameters:
    """Small random weights; a word's first number is how much more often toxic texts hold it.

    Words that toxic texts hold about as often as others all have the vector 0;
    only their characters tell them apart.
    """
    random = np.random.default_rng(7)
    shape = {"words": (WORD_ROWS, WORD_SIZE), "pairs": (PAIR_ROWS, PAIR_SIZE), "attention": (2 * UNITS,), "out": (2 * UNITS,)}
    for side in ("ahead", "back"):
        shape |= {side + "_in": (WORD_SIZE + PAIR_SIZE, 3 * UNITS), side + "_gates": (UNITS, 2 * UNITS), side + "_fresh": (UNITS, UNITS)}
    p = {name: random.normal(0, 0.3 if name not in ("words", "pairs") else 0.1, size).astype(np.float32) for name, size in shape.items()}
    p |= {"ahead_bias": np.zeros(3 * UNITS, np.float32), "back_bias": np.zeros(3 * UNITS, np.float32), "bias": np.full(1, -1, np.float32)}
    text = np.repeat(np.arange(len(labels)), np.diff(read["first"]))
    held = np.unique(np.repeat(text, WINDOW) * WORD_ROWS + read["rows"][read["windows"]].ravel())
    texts = [np.bincount(held[labels[held // WORD_ROWS] == label] % WORD_ROWS, minlength=WORD_ROWS) for label in (0, 1)]
    share = [(n + 1) / ((labels == label).sum() + 2) for label, n in enumerate(texts)]
    odds, doubt = np.log(share[1] / share[0]), np.sqrt(1 / (texts[0] + 1) + 1 / (texts[1] + 1))
    p["words"][:, 0] = np.clip(odds / 2, -1, 1)
    p["words"][np.abs(odds) < LEAST_DEVIATIONS * doubt] = 0
    return p


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 200, rate: float = 0.01, batch: int = 64, decay: float = 1e-3) -> Parameters:
    """A network trained on texts with labels 1 (toxic) and 0."""
    read = _windows(texts)
    p = _start(read, labels)
    if not len(labels):
        return p
    speed, power = ({name: np.zeros_like(x) for name, x in p.items()} for _ in range(2))
    random, step = np.random.default_rng(11), 0
    common = p["words"].any(axis=1, keepdims=True)
    text = np.repeat(np.arange(len(labels)), np.diff(read["first"]))
    while step < steps:
        odds = window_odds(p, read)
        worst = np.lexsort((odds, text))[read["first"][1:] - 1]
        for own in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            step += 1
            for name, slope in _slopes(p, _part(read, worst[own]), labels[own]).items():
                slope = (slope + decay * p[name]) * (common if name == "words" else 1)
                speed[name] = 0.9 * speed[name] + 0.1 * slope
                power[name] = 0.99 * power[name] + 0.01 * slope**2
                p[name] -= (rate * speed[name] / (1 - 0.9**step) / (np.sqrt(power[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                 sample: int = 1000) -> Parameters:
    """A network trained on the documents whose label in labels (or in docs, if there are no labels) is 0 or 1.

    Learns from ``sample`` distinct toxic texts and twice as many others at
    most, those with the lowest hashes. Without any, scores mean nothing.
    """
    chosen = distinct_texts(docs, labels, id_column, text_column, label_column, {1: sample, 0: 2 * sample})
    return fit(chosen.column("text").combine_chunks(), chosen.column("label").to_numpy())


def _scores(shared) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 21):
            read = _windows(batch.column("text"))
            worst = np.maximum.reduceat(window_odds(shared.value, read), read["first"][:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(_sigmoid(worst.astype(np.float64)))], ["doc", "score"])

    return run


def score_toxicity(docs: DataFrame, network: Parameters, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Toxicity of every row of docs: doc (a struct of the columns in keep, or of all) and score (0 to 1).

    A text without words, an empty or a null one scores as an empty window.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return rows.mapInArrow(_scores(shared), T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))
