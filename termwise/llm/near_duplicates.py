"""Near-duplicate documents by odd sketches of MinHash samples.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least a threshold; a group is all that such links connect.

1. Each text gives a digest of its shingle set, MinHash samples in bands, and
   an odd sketch: a bitmap in which every sample flips one bit, so that the
   XOR of two bitmaps counts the samples that differ.
2. Equal sets are merged by digest. Sets that agree in a whole band share a
   bucket; there, pairs whose XOR has few bits set become candidates.
3. Candidates are grouped, and each group's links are confirmed on full sets.

Buckets and groups too large for one task are dealt out as pairs of blocks.
Within a task, sets that are already connected aren't compared again, and
only a spanning set of links leaves it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.components import connected_components
from termwise.llm.storage import durable, row_place
from termwise.llm.word_hashes import mix, pieces, sequence_hashes, split_words, whole_groups

BANDS = 20
BAND_ROWS = 3
# Samples in a sketch of SKETCH_WORDS 64-bit words; the first ones also form the bands.
SAMPLES = 120
SKETCH_WORDS = 4
# Members of a bucket, and words of a group, that one side of a comparison holds in memory.
BUCKET_BLOCK = 4096
GROUP_BLOCK_WORDS = 1_000_000

_SEED = np.random.default_rng(20240229)
_FACTORS = _SEED.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_TERMS = _SEED.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle, one without words has none."""
    words = split_words(texts, lower=True)
    shingles = sequence_hashes(words.hashes, length)
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - start >= length:
            yield np.unique(shingles[start:end - length + 1])
        else:
            yield sequence_hashes(words.hashes[start:end], end - start) if end > start else shingles[:0]


def _samples(shingles: np.ndarray) -> np.ndarray:
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), 512):  # keeps the table of products in cache
        np.minimum(least, (folded[start:start + 512, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return least


def _bands_and_sketch(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and odd sketches of many sets, a row of samples each."""
    values = samples.astype(np.uint64)
    bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(values), axis=0)
    for row in range(BAND_ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, row:BANDS * BAND_ROWS:BAND_ROWS])
    bits = mix(values + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) >> np.uint64(40)
    bits %= np.uint64(64 * SKETCH_WORDS)
    sketch = np.zeros((len(values), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(values))
    for sample in range(SAMPLES):
        place = bits[:, sample]
        sketch[rows, place >> np.uint64(6)] ^= np.uint64(1) << (place & np.uint64(63))
    return bands.view(np.int64), sketch.view(np.int64)


def _signatures(length: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sizes, digests, samples = [], [], []
            for shingles in shingle_sets(batch.column("text"), length):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                samples.append(_samples(shingles))
            bands, sketch = _bands_and_sketch(np.array(samples).reshape(-1, SAMPLES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(list(bands), pa.list_(pa.int64())), *[pa.array(sketch[:, i].copy()) for i in range(SKETCH_WORDS)]],
                ["row", "id", "n_shingles", "digest", "bands", *_SKETCH])

    return run


_SKETCH = [f"sketch{i}" for i in range(SKETCH_WORDS)]


def most_odd_bits(similarity: float) -> int:
    """Bits that the XOR of two sketches may have set if the sets are as similar.

    The number of differing samples is taken five standard deviations above
    its mean, and the set bits two above theirs, so a similar pair is lost
    with a chance of less than one in a million.
    """
    differing = SAMPLES * (1 - similarity) + 5 * math.sqrt(SAMPLES * similarity * (1 - similarity))
    half = 32 * SKETCH_WORDS
    return math.ceil(half * (1 - math.exp(-2 * differing / half)) + 2 * math.sqrt(half / 2))


def _in_blocks(rows: DataFrame, key: str, weight: str, most: int) -> DataFrame:
    """Rows whose key is shared, dealt out in groups (key, low, high) that fit one task.

    A key of up to ``most`` weight is one group. A heavier one is cut into
    blocks by node, and every pair of blocks is a group.
    """
    totals = rows.groupBy(key).agg(F.count("*").alias("members"), F.sum(weight).alias("weight")).where("members > 1")
    blocks = F.ceil(F.col("weight") / most)
    own, other = F.pmod(F.xxhash64("node"), blocks), F.col("other")
    return (rows.join(totals, key)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("own", other), "high": F.greatest("own", other)})
            .drop("members", "weight", "own", "other"))


def _merge(parent: np.ndarray, a: int, b: int) -> bool:
    """Join the trees of a and b; false if they were one."""
    while parent[a] != a:
        a = parent[a]
    while parent[b] != b:
        b = parent[b]
    parent[max(a, b)] = min(a, b)
    return a != b


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent[:] = up
    return parent


def _candidates(most: int) -> Callable:
    """Links between members of each bucket whose sketches differ in at most ``most`` bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "low", "high"]):
            nodes, band, low, high = (table.column(c).to_numpy() for c in ("node", "band", "low", "high"))
            sketch = np.stack([table.column(c).to_numpy() for c in _SKETCH], axis=1).view(np.uint64)
            ends = np.append(np.flatnonzero((np.diff(band) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)), len(band) - 1)
            last = ends[np.searchsorted(ends, np.arange(len(band)))]
            parent, left, right = np.arange(len(band)), [], []
            live, apart = np.arange(len(band)), 1
            # Every row meets the one ``apart`` places below it, in all buckets at once.
            while len(live := live[live + apart <= last[live]]):
                roots = _roots(parent)
                these = live[roots[live] != roots[live + apart]]
                odd = np.bitwise_count(sketch[these] ^ sketch[these + apart]).sum(axis=1)
                for row in these[odd <= most].tolist():
                    if _merge(parent, row, row + apart):
                        left.append(row)
                        right.append(row + apart)
                apart += 1
            yield pa.RecordBatch.from_arrays([pa.array(nodes[left]), pa.array(nodes[right])], ["a", "b"])

    return run


def _connected(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one group whose similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark, links = np.zeros(len(names), bool), []
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    unseen = np.arange(len(sets))
    elements, offsets = flat, begins
    reached: list[int] = []
    while len(unseen):
        if not reached:  # a new component begins
            reached.append(int(unseen[0]))
            unseen = unseen[1:]
            stale = True
        one = reached.pop()
        if not len(unseen):
            break
        if stale:
            elements = np.concatenate([flat[begins[s]:begins[s] + sizes[s]] for s in unseen])
            offsets = np.concatenate(([0], np.cumsum(sizes[unseen])[:-1]))
        own = flat[begins[one]:begins[one] + sizes[one]]
        mark[own] = True
        common = np.add.reduceat(mark[elements], offsets, dtype=np.int64)
        mark[own] = False
        near = 100 * common >= percent * (sizes[one] + sizes[unseen] - common)
        found = unseen[near].tolist()
        links += [(one, other) for other in found]
        reached += found
        unseen, stale = unseen[~near], bool(found)
    return links


def _confirmed(length: int, percent: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "low", "high"]):
            left, right = [], []
            cluster, low, high = (table.column(c).to_numpy() for c in ("cluster", "low", "high"))
            cuts = np.flatnonzero((np.diff(cluster) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cluster)]):
                group = table.slice(start, end - start).combine_chunks()
                nodes = group.column("node").to_pylist()
                sets = [s for piece in pieces(group.to_batches(), "text") for s in shingle_sets(piece.column("text"), length)]
                for one, other in _connected(sets, percent):
                    left.append(nodes[one])
                    right.append(nodes[other])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of docs.

    Returns one row per row of docs: row (its place in docs, as
    storage.row_place gives it), id, n_shingles, component (the
    group's smallest id) and first_row (the group's first row in order of id,
    then place). A text without words, an empty or a null one is a group of
    its own. Rows with equal ids count as separate documents; null ids come
    last, and a group of null ids only has a null component. Other columns
    aren't read. docs must give its rows in the same order when read again,
    as files do.
    """
    texts = docs.select(row_place(docs).alias("row"), F.col(id_column).alias("id"),
                        F.col(text_column).alias("text"))
    sketches = [T.StructField(name, T.LongType()) for name in _SKETCH]
    schema = T.StructType([texts.schema["row"], texts.schema["id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())), *sketches])
    signed = durable(texts.mapInArrow(_signatures(shingle_words), schema))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    sets = durable(signed.where("n_shingles > 0").groupBy("digest")
                   .agg(first, *[F.first(c).alias(c) for c in ("n_shingles", "bands", *_SKETCH)])
                   .withColumn("node", F.monotonically_increasing_id()))

    link = "a long, b long"
    bands = sets.select("node", *_SKETCH, F.explode("bands").alias("band"), F.lit(1).alias("one"))
    buckets = _in_blocks(bands, "band", "one", BUCKET_BLOCK).drop("one")
    candidates = (buckets.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
                  .mapInArrow(_candidates(most_odd_bits(percent / 100)), link))
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")

    members = clusters.join(sets.select("node", "n_shingles", F.col("first.row").alias("row")), "node")
    groups = _in_blocks(members, "cluster", "n_shingles", GROUP_BLOCK_WORDS).select("node", "row", "cluster", "low", "high")
    confirmed = (texts.select("row", "text").join(groups, "row")
                 .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
                 .mapInArrow(_confirmed(shingle_words, percent), link))
    components = connected_components(confirmed)

    named = sets.select("node", "digest", "first").join(components, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    named = named.select("digest", "component").join(firsts, "component").select("digest", "first")
    return (signed.select("row", "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("row", "id", "n_shingles",
                    F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component"),
                    F.coalesce("first.row", "row").alias("first_row")))
