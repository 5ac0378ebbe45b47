"""Split Arrow text columns into words and hash them, whole batches at a time.

All texts of a batch are handled as one byte array: a table of 256 flags says
which bytes belong to words, and a word's hash is a difference of prefix sums,
so no Python code runs per word. Bytes of 0x80 and above belong to characters
outside ASCII; word patterns that treat all of those alike can therefore be
stated as a byte table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that a task works on at once; a longer single text is one piece.
PIECE_BYTES = 4 << 20
# Bytes whose prefix sums are in memory at once.
HASHED_BYTES = 1 << 20
# Longer words can be made to share a sum, so they are hashed one by one.
SUMMED_BYTES = 128

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BASE = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(32)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of 256 byte values: true inside any of the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


# Everything but the space and the control characters tab to carriage return.
NOT_BLANK = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
# ASCII letters and digits, and every character outside ASCII.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


@dataclass
class Words:
    """Words of consecutive texts. Text t has words bounds[t] to bounds[t + 1];
    word w is data[starts[w]:ends[w]]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(factor: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (and the last ends)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, in_word: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """Words of all texts: longest runs of the bytes that ``in_word`` marks.

    lower turns A-Z into a-z first. A null text has no words.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    inside = in_word[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return Words(byte_hashes(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets), data)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes from each start up to, not including, its end; ranges are in order and don't overlap."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    hashes, at = np.empty(len(starts), np.uint64), 0
    long = ends - starts > SUMMED_BYTES
    last = np.where(long, starts, ends)
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(last, base + HASHED_BYTES, side="right")))
        hashes[at:to] = range_hashes(values[data[base:last[to - 1]]], starts[at:to] - base, last[at:to] - base)
        at = to
    for word in np.flatnonzero(long):
        own = data[starts[word]:ends[word]].tobytes()
        hashes[word] = int.from_bytes(hashlib.blake2b(own.lower() if lower else own, digest_size=8).digest(), "little")
    return hashes


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to, not including, its end."""
    size = 1 << max(16, len(hashes).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return range_hashes(hashes, starts, starts + length)


def pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text at most."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``keys`` so that no group lies in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
            changed[0] |= bool(held) and column[0] != held[-1].column(key)[-1].as_py()
        cuts = np.flatnonzero(changed)
        if len(cuts):
            head = batch.slice(0, cuts[-1])
            if held or head.num_rows:
                yield pa.Table.from_batches([*held, head])
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
