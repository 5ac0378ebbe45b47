"""Packing tokenized documents into training sequences of a fixed length.

A document is cut into whole windows and a shorter rest. What matters for the
rests is only how many there are of each length, which is a table of no more
rows than a window has tokens:

1. Combinations of up to three lengths that fill a window exactly are listed,
   and non-negative least squares say how often to use each so that together
   they come close to the lengths at hand.
2. These counts are rounded, and what they leave over is solved once more. The
   last few rests are packed greedily, longest first: each begins where the one
   before ends, and is cut where its sequence is full.

The plan speaks of the first, second, ... rest of a length, so every document
finds its place by its number among the rests of its length.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.mixing import numbered
from termwise.llm.storage import durable
from termwise.llm.word_hashes import byte_class, byte_hashes, pieces, text_bytes

# Times that the lengths at hand are solved for, and refinements of each solution.
SOLUTIONS, STEPS = 3, 200
# Bytes of text that a task encodes at once, and parts of text whose ids it remembers.
ENCODED_BYTES, PARTS_KEPT = 2 << 20, 2_000_000
# Parts that are encoded as one text, and texts that the tokenizer gets in one call.
PARTS_AT_ONCE, TEXTS_AT_ONCE = 1000, 20

_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
_VISIBLE = byte_class((0x21, 0x7E))


@lru_cache(maxsize=1)
def loaded_tokenizer(stated: str):
    """The tokenizer that a JSON text states, without recognising special tokens. A worker keeps it for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(stated)
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_sizes(tokenizer) -> np.ndarray:
    """How many bytes each token of a byte-level tokenizer stands for, by id: one for each character of its name."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _cuts(data: np.ndarray) -> np.ndarray:
    """Flags of the places in data, end included, where white space follows a visible ASCII character or a letter from À to ÿ (lead byte C3)."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _SPACE[data[1:]] & _VISIBLE[data[:-1]]
    cut[2:-1] |= _SPACE[data[2:]] & (data[:-2] == 0xC3)
    return cut


class PartEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct part once.

    Such tokenizers never put white space after another character into one
    token, so texts are cut there. Parts are remembered from one call to the
    next, up to some PARTS_KEPT. With the ``token_sizes`` of the tokenizer, new
    parts are encoded together, which is faster.
    """

    def __init__(self, tokenizer, sizes: np.ndarray | None = None):
        self.tokenizer, self.token_bytes = tokenizer, sizes
        self._forget()

    def _forget(self) -> None:
        # Names of known parts in order, where each one's ids begin, and how many it has.
        self.names, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encode_ranges(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts data[bounds[n]:bounds[n + 1]] in a row, and how many each has."""
        ids = [np.zeros(0, np.uint32)]
        for at in range(0, len(bounds) - 1, TEXTS_AT_ONCE):
            some = bounds[at:at + TEXTS_AT_ONCE + 1].tolist()
            texts = [data[a:b].tobytes().decode() for a, b in zip(some, some[1:])]
            ids += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(ids), np.array(list(map(len, ids[1:])), np.int64)

    def _encode_parts(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``_encode_ranges`` of the parts between edges.

        Parts that could follow each other in a text are encoded as one text,
        which is faster than one by one. The bytes that its tokens stand for
        tell where each part ends.
        """
        if self.token_bytes is None:
            return self._encode_ranges(data, edges)
        apart = ~_cuts(data)[edges]
        apart[::PARTS_AT_ONCE] = apart[-1] = True
        ids, _ = self._encode_ranges(data, edges[apart])
        ends = np.append(0, np.cumsum(self.token_bytes[ids]))
        last = np.searchsorted(ends, edges)
        if ends[-1] == len(data) and (ends[last] == edges).all():
            return ids, np.diff(last)
        # Some token stands for other bytes than its name says, such as an added one.
        return self._encode_ranges(data, edges)

    def _learn(self, names: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        length = ends - starts
        edges = np.append(0, np.cumsum(length))
        ids, size = self._encode_parts(data[np.repeat(starts - edges[:-1], length) + np.arange(edges[-1])], edges)
        at = np.searchsorted(self.names, names)
        self.names = np.insert(self.names, at, names)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.append(self.ids, ids)

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of each part of the texts among the known ones, and the number of the part with which each text begins (and the last ends)."""
        data, offsets = text_bytes(texts)
        cut = _cuts(data)
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        names, at, part = np.unique(byte_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.names) > PARTS_KEPT:
            self._forget()
        new = np.flatnonzero(~np.isin(names, self.names, assume_unique=True))
        self._learn(names[new], data, starts[at[new]], ends[at[new]])
        return np.searchsorted(self.names, names)[part], np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, each text followed by the id end, and where each text begins (and the last ends)."""
        known, of_text = self._parts(texts)
        first, count = self.first[known], self.size[known]
        begin = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(first - begin[:-1], count) + np.arange(begin[-1])]
        bounds = begin[of_text]
        return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of token ids of each text."""
        known, of_text = self._parts(texts)
        return np.diff(np.concatenate(([0], np.cumsum(self.size[known])))[of_text])


def _tokenized(shared, window: int, end: int) -> Callable:
    """Whole windows and the rest of each document, as ids of two or four bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(shared.value)
        encoder, kind = PartEncoder(tokenizer, token_sizes(tokenizer)), id_type(tokenizer.get_vocab_size())
        for batch in pieces(batches, "text", ENCODED_BYTES):
            ids, bounds = encoder.encode(batch.column("text"), end)
            total = np.diff(bounds)
            count = -(-total // window)
            doc = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * window
            length = np.minimum(window, total[doc] - start)
            # Every window follows its predecessor in ids.
            edges = np.append(0, np.cumsum(length)) * kind.itemsize
            held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(total[doc]),
                                              held.cast(pa.binary())], ["id", "start", "length", "doc_tokens", "ids"])

    return run


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def _fillings(lengths: np.ndarray, window: int) -> np.ndarray:
    """Every way to fill a window with one, two or three of the lengths, as rows padded with zeros."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    found, some = [], np.append(0, lengths)
    for one in some[3 * some <= window]:
        two = some[(some >= one) & (2 * some <= window - one)]
        three = window - one - two
        found.append(np.stack([three, two, np.full(len(two), one)], axis=1)[there[three]])
    return np.concatenate(found)


def repeat_counts(fillings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each filling, so that the squared distance of all used lengths from counts is small."""
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.full(len(fillings), wanted.sum() / max(1, 3 * len(fillings)))
    # Multiplicative steps keep the solution non-negative and never raise the distance.
    pull = wanted[fillings].sum(axis=1)
    for _ in range(STEPS if len(fillings) else 0):
        used = np.bincount(fillings.ravel(), np.repeat(repeats, 3), len(counts))
        used[0] = 0
        repeats *= pull / np.maximum(used[fillings].sum(axis=1), 1e-12)
    return repeats


def plan_windows(counts: np.ndarray, window: int) -> np.ndarray:
    """Places for counts[n] rests of every length n up to the window.

    Rests are numbered in order of length, and sequences lie end to end. A
    place has the columns first, after, begin and step: of the rests numbered
    first up to after, the first begins at token begin and each other one step
    tokens further on. All tokens from 0 on are taken, once each.
    """
    left, number = counts.copy(), np.cumsum(counts) - counts
    places, sequence = [], 0
    for _ in range(SOLUTIONS):
        fillings = _fillings(np.flatnonzero(left), window)
        repeats = repeat_counts(fillings, left)
        for best in np.argsort(-repeats, kind="stable").tolist():
            lengths = [n for n in fillings[best].tolist() if n]
            times = min(math.ceil(repeats[best]), *(int(left[n]) // lengths.count(n) for n in lengths))
            offset = 0
            for n in lengths if times else ():
                places.append((number[n], number[n] + times, sequence * window + offset, window))
                number[n] += times
                left[n] -= times
                offset += n
            sequence += times
    begin = sequence * window
    for n in np.flatnonzero(left)[::-1].tolist():
        places.append((number[n], number[n] + left[n], begin, n))
        begin += n * int(left[n])
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def _placed(shared, window: int, tokens: int, kind: np.dtype) -> Callable:
    """Each rest's pieces, by its number."""
    # What the last full sequence leaves over is cut into powers of two.
    full = tokens // window
    powers = [1 << bit for bit in range(window.bit_length(), -1, -1) if (tokens - full * window) >> bit & 1]
    edges = full * window + np.cumsum([0, *powers])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            number, before, length = (batch.column(c).to_numpy() for c in ("number", "start", "length"))
            place = places[np.searchsorted(places[:, 0], number, side="right") - 1]
            begin = place[:, 2] + (number - place[:, 0]) * place[:, 3]
            end, row = begin + length, np.arange(len(begin))
            cuts = [(row, begin)]
            for edge in [np.minimum(begin // window + 1, full) * window, *edges[1:]]:
                inside = (begin < edge) & (edge < end)
                cuts.append((row[inside], np.broadcast_to(edge, len(row))[inside]))
            row, at = map(np.concatenate, zip(*cuts))
            order = np.lexsort((at, row))
            row, at = row[order], at[order]
            size = np.where(np.append(row[1:] == row[:-1], False), np.append(at[1:], 0), end[row]) - at
            last = np.searchsorted(edges, at, side="right") - 1
            sequence = np.where(last < 0, at // window, full + last)
            offset = at - np.where(last < 0, sequence * window, edges[last])
            start, ids = at - begin[row], batch.column("ids")
            cut = [np.frombuffer(ids[one].as_buffer(), kind)[a:a + n].astype("<u4").tobytes() for one, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), pa.array(before[row] + start), pa.array(size), batch.column("doc_tokens").take(rows),
                 pa.array(sequence), pa.array(offset), pa.array(cut, pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024, end: int = 0, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every document's tokens, laid out in sequences of window tokens without padding.

    tokenizer_file is a JSON file of the tokenizers library for a byte-level
    tokenizer; it is read here and sent to the tasks. A document is its ids,
    then the id end; special tokens are neither added nor recognised.

    Returns one row per piece of a document: id, start (the document's tokens
    before it), length, doc_tokens (all of the document's, with end),
    sequence_id (from 0), offset (the piece's place there) and ids (unsigned,
    32 bits each, little-endian). Only the last few sequences are shorter than
    window; their lengths are powers of two. Null and empty texts are their
    end alone. Rows with equal ids are separate documents, and other columns
    aren't read. A task encodes a text in one go, which takes some 40 times
    its bytes in memory.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        stated = file.read()
    context = docs.sparkSession.sparkContext
    kind = id_type(Tokenizer.from_str(stated).get_vocab_size())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    numbers = [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens")]
    cut = texts.mapInArrow(_tokenized(context.broadcast(stated), window, end),
                           T.StructType([texts.schema["id"], *numbers, T.StructField("ids", T.BinaryType())]))
    cut = durable(cut).withColumn("row", F.monotonically_increasing_id())
    counts = np.zeros(window + 1, np.int64)
    for length, count in cut.groupBy("length").count().collect():  # one row per length, so no more than window
        counts[length] = count
    shared = context.broadcast(plan_windows(counts, window))
    tokens = int(counts @ np.arange(window + 1))
    order = numbered(cut.select(F.struct("length", "row").alias("at")), "at").select("at.row", F.col("place").cast("long").alias("number"))
    pieces_of = T.StructType([texts.schema["id"], *numbers, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
                              T.StructField("ids", T.BinaryType())])
    return cut.join(order, "row").drop("row").mapInArrow(_placed(shared, window, tokens, kind), pieces_of)
