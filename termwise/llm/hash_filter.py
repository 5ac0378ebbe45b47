"""A set of hashes as a bitmap that every task can hold.

The bitmap grows with the set up to 32 MB. It passes every hash of the set and
some others, more of them the fuller it is, so whoever uses it compares exactly
afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 16, 28


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the 64-bit hashes in column, which is read twice; about 1 in 16 others passes, or more where 32 MB are too few."""
    bits = min(max((16 * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS)
    slot = F.shiftrightunsigned(column, 64 - bits)
    cells = (hashes.select(F.shiftright(slot, 6).alias("cell"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())  # one row for 64 slots, at most
    packed = np.zeros(1 << (bits - 6), np.int64)
    packed[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return packed.view(np.uint64)


def passes(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bitmap passes."""
    slot = hashes >> np.uint64(64 - (64 * len(packed) - 1).bit_length())
    return (packed[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
