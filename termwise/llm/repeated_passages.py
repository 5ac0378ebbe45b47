"""Removal of long word sequences that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document. Every word
inside a window that also starts elsewhere is removed, so all copies of a long
passage go, and shorter repeats stay.

Few windows repeat, so comparing all of them would move the corpus for
nothing. Recompression finds the ones worth comparing: in every round, runs of
one symbol and chosen pairs of symbols get a new name, the same one wherever
they stand. Equal windows therefore hold equal symbols, away from their edges.
Each window picks one high-level symbol; only windows whose symbol, with the
words that decided it, occurs twice in the corpus are compared themselves.

Names are hashes of 64 bits, so tasks agree on them without exchanging a
dictionary. Both exchanges move packed arrays in which a block of documents
states every name once, however often a passage occurs in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.storage import row_place
from termwise.llm.word_hashes import Words, mix, pieces, range_hashes, sequence_hashes, split_words, whole_groups

ROUNDS = 4
# Consecutive rows that form a block, as a power of two.
BLOCK_BITS = 9
# Text whose names one task compares.
TEXT_PER_PART = 16 << 20

_NAME = np.uint64(0xC4CEB9FE1A85EC53)
_TWICE = np.uint64(1)


def _next_level(names: np.ndarray, begin: np.ndarray, end: np.ndarray, level: int):
    """One round: name runs, then the pairs of a left and a right symbol.

    begin and end bound the words that decide that a symbol stands there.
    """
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    after = np.append(first[1:], len(names))
    length = after - first
    begin, end = begin[np.maximum(first - 1, 0)], end[np.minimum(after, len(names) - 1)]
    names = np.where(length > 1, mix(names[first] + length.astype(np.uint64) * _NAME), names[first])

    left = (mix(names + np.uint64(level)) >> np.uint64(40)) & np.uint64(1) == 0
    here = np.arange(len(names))
    following, previous = np.minimum(here + 1, len(names) - 1), np.maximum(here - 1, 0)
    paired = left & ~left[following]
    kept = ~(paired[previous] & (here > 0) & ~left)
    names = np.where(paired, mix(names * _NAME + names[following]), names)
    begin, end = np.where(left, begin, begin[previous]), np.where(left, end[following], end)
    return names[kept], begin[kept], end[kept]


def _least_in_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place of the smallest value in each range from low up to high."""
    places = np.arange(len(values))
    span = (high - low).astype(np.int64)
    found = np.zeros(len(low), np.int64)
    width = 1
    while len(values) and width <= span.max(initial=0):
        rows = np.flatnonzero((span >= width) & (span < 2 * width))
        one, other = places[low[rows]], places[high[rows] - width]
        found[rows] = np.where(values[other] < values[one], other, one)
        ahead = np.minimum(np.arange(len(values)) + width, len(values) - 1)
        places = np.where(values[places[ahead]] < values[places], places[ahead], places)
        width *= 2
    return found


def _valid_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that lie within one text, and every word's text."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return np.flatnonzero(np.arange(len(texts)) + window <= words.bounds[1:][texts]), texts


def window_marks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window, the name of the symbol that it picks, and where that stands.

    Equal windows pick equal names: the choice only depends on symbols whose
    deciding words all lie inside the window.
    """
    windows, texts = _valid_windows(words, window)
    if not len(windows):
        return windows, np.zeros(0, np.uint64), windows
    # A name of its own stands between texts, so that no window sees across.
    stream = mix(np.arange(1, len(texts) + len(words.bounds) + 1, dtype=np.uint64) * _NAME)
    stream[np.arange(len(texts)) + texts + 1] = words.hashes
    starts = windows + texts[windows] + 1
    levels = [(stream, np.arange(len(stream)), np.arange(1, len(stream) + 1))]
    for level in range(1, ROUNDS + 1):
        levels.append(_next_level(*levels[-1], level))
    marks, places, todo = np.zeros(len(windows), np.uint64), np.zeros(len(windows), np.int64), np.arange(len(windows))
    for names, begin, end in reversed(levels):
        low = np.searchsorted(begin, starts[todo])
        high = np.searchsorted(end, starts[todo] + window, side="right")
        has = high > low
        pick = _least_in_ranges(mix(names), low[has], high[has])
        marks[todo[has]], places[todo[has]] = range_hashes(stream, begin[pick], end[pick]), begin[pick]
        todo = todo[~has]
        if not len(todo):
            break
    return windows, marks, places


def _packed(names: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Distinct names by the part that compares them; the lowest bit tells that one occurs twice here."""
    names, counts = np.unique(names & ~_TWICE, return_counts=True)
    names |= (counts > 1).astype(np.uint64)
    part = ((names >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(order)]):
        yield int(part[order[start]]), names[order[start:end]].tobytes()


_PACKED = "part int, block long, names binary"


def _packed_batch(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    part, block, names = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "block": pa.array(block, pa.int64()), "names": pa.array(names, pa.binary())})


def _marks_of_blocks(window: int, parts: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            block = table.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(block)]):
                marks = []
                for piece in pieces(table.slice(start, end - start).to_batches(), "text"):
                    _, names, places = window_marks(split_words(piece.column("text")), window)
                    # Neighbouring windows mostly pick the same symbol; that is one occurrence.
                    occurrences = mix(names + places.astype(np.uint64))
                    marks.append(names[np.unique(occurrences, return_index=True)[1]])
                yield from _packed_batch([(part, int(block[start]), packed) for part, packed
                                          in _packed(np.concatenate(marks), parts)]).to_batches()

    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block, its names that occur twice in the corpus."""
    for table in whole_groups(batches, ["part"]):
        part = table.column("part").to_numpy()
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(part)]):
            group = table.slice(start, end - start)
            arrays = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("names")]
            every = np.concatenate(arrays)
            _, inverse, counts = np.unique(every & ~_TWICE, return_inverse=True, return_counts=True)
            twice = counts > 1
            twice[inverse[(every & _TWICE) == 1]] = True
            rows, at = [], 0
            for block, names in zip(group.column("block").to_pylist(), arrays):
                if len(found := names[twice[inverse[at:at + len(names)]]] & ~_TWICE):
                    rows.append((int(part[start]), block, found.tobytes()))
                at += len(names)
            yield from _packed_batch(rows).to_batches()


def _known(table: pa.Table) -> np.ndarray:
    arrays = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("names")]
    return np.sort(np.concatenate(arrays)) if arrays else np.zeros(0, np.uint64)


def _among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(names), bool)
    names = names & ~_TWICE
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def _windows_of_blocks(window: int, parts: int) -> Callable:
    """Windows whose symbol is shared, packed for the comparison of the windows themselves."""

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        known, rows = _known(shared), []
        if docs.num_rows and len(known):
            windows = []
            for piece in pieces(docs.to_batches(), "text"):
                words = split_words(piece.column("text"))
                firsts, marks, _ = window_marks(words, window)
                windows.append(sequence_hashes(words.hashes, window)[firsts[_among(marks, known)]])
            block = docs.column("block")[0].as_py()
            rows = [(part, block, packed) for part, packed in _packed(np.concatenate(windows), parts)]
        return _packed_batch(rows)

    return run


def _cut(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """Texts without the words marked as gone, each with the white space that follows it."""
    size = len(words.data)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), out=bounds[1:])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    following = np.append(words.starts[1:], size)
    stops = np.minimum(following, bounds[1:][owner])
    change = np.zeros(size + 1, np.int8)
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, stops[gone], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    kept = np.concatenate(([0], np.cumsum(keep)))[bounds]
    cut = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes()))
    return pc.if_else(pc.is_null(texts), pa.scalar(None, pa.large_string()), cut)


def _without_repeats(window: int) -> Callable:
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        known, out = _known(shared), []
        for piece in pieces(docs.to_batches(), "text"):
            words = split_words(piece.column("text"))
            firsts, _ = _valid_windows(words, window)
            again = firsts[_among(sequence_hashes(words.hashes, window)[firsts], known)]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, again, 1)
            np.add.at(change, again + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.bounds])
            text = _cut(piece.column("text"), words, gone).cast(docs.schema.field("text").type)
            out.append(pa.table({"doc": piece.column("doc"), "text": text, "n_words": np.diff(words.bounds), "n_removed": removed}))
        return pa.concat_tables(out) if out else pa.table({"doc": docs.column("doc"), "text": docs.column("text"),
                                                           "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})

    return run


def remove_repeated_passages(docs: DataFrame, text_column: str = "text", window: int = 50) -> DataFrame:
    """docs without the words that lie in a repeated window of ``window`` words.

    Returns one row per row of docs: doc (a struct of its other columns), text
    (what is left, with its own white space), n_words and n_removed. Words are
    split at ASCII white space and compared exactly. Texts of fewer words than
    a window stay as they are, also if equal; a null text stays null and has
    no words. Repeated rows repeat each other's text. docs must give its rows
    in the same order when read again, as files do.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    texts = docs.select(F.shiftright(row_place(docs), BLOCK_BITS).alias("block"),
                        F.struct(*(others or [F.lit(0).alias("none")])).alias("doc"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = 1 + size // TEXT_PER_PART

    def shared(packed: DataFrame) -> DataFrame:
        return packed.repartition("part").sortWithinPartitions("part").mapInArrow(_shared, _PACKED).groupBy("block")

    blocks = texts.groupBy("block")
    marks = texts.select("block", "text").mapInArrow(_marks_of_blocks(window, parts), _PACKED)
    windows = blocks.cogroup(shared(marks)).applyInArrow(_windows_of_blocks(window, parts), _PACKED)
    schema = T.StructType([texts.schema["doc"], texts.schema["text"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return blocks.cogroup(shared(windows)).applyInArrow(_without_repeats(window), schema)
