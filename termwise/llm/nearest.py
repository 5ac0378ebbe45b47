"""Nearest vectors by cross-polytope hashing.

Cheap random rotations turn every vector, and the two signed axes that it lies
nearest to are its bucket, once per table. A query looks into the buckets of the
likeliest pairs of axes in every table, and the vectors found there are compared
with it exactly. Buckets that share an axis travel together, so a query is sent
once for each such axis, with the list of buckets to look into.

A query looks into a share of all buckets that falls with the square root of the
number of vectors: among more vectors, the nearest are nearer and easier to meet.

Nearness is the inner product, buckets only know directions. So vectors are put
in bands of similar length. A band of few vectors, such as the longest ones, is
compared with every query: the nearest of so few can lie at wide angles, which
buckets often miss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.storage import durable

TABLES = 16
# The share of a table's buckets that a query looks into, times the square root of the number of vectors.
REACH = 2.0
# In a band, the longest vector is at most so many times as long as the shortest.
BAND = 1.25
# Bands of up to so many distinct vectors are compared with every query.
FEW = 128
# Vectors, and queries, of one group of buckets that a task compares at once.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
# Numbers that a task holds at once for the pairs that it ranks or compares.
NUMBERS = 1 << 22


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    size = vectors.shape[1]
    for flips in signs:
        vectors, width = vectors * flips, 1
        while width < size:
            pairs = vectors.reshape(len(vectors), -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            width *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def near_axes(vectors: np.ndarray, tables: int) -> Iterator[np.ndarray]:
    """For each table, how near every vector lies to every signed axis; greater is nearer."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    vectors = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    random = np.random.default_rng(31)
    for _ in range(tables):
        turned = _rotate(vectors, random.choice([-1.0, 1.0], (3, size)))
        yield np.concatenate([turned, -turned], axis=1)


def likeliest_pairs(near: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The share of all pairs of axes that lie nearest to each vector, as smaller and greater axis by [vector, place]."""
    size = near.shape[1] // 2
    pairs = max(1, math.ceil(share * size * (size - 1) * 2))
    # Opposite axes are no pair, so only the nearer of the two is looked at.
    few = min(size, 2 + math.ceil(2 * math.sqrt(2 * pairs)))
    axes = np.argpartition(-near, few - 1, axis=1)[:, :few]
    one, other = np.triu_indices(few, 1)
    sums = np.take_along_axis(near, axes, 1)
    sums = sums[:, one] + sums[:, other]
    pairs = min(pairs, len(one))
    best = np.argpartition(-sums, pairs - 1, axis=1)[:, :pairs]
    one, other = (np.take_along_axis(axes, side[best], 1) for side in (one, other))
    return np.minimum(one, other), np.maximum(one, other)


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _vector_buckets(tables: int) -> Callable:
    """One row per vector and table: the bucket's smaller axis as group, its greater one as slot."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                for table, near in enumerate(near_axes(_matrix(part.column("vector")), tables)):
                    axes = np.sort(np.argpartition(-near, 1, axis=1)[:, :2], axis=1)
                    yield part.append_column("bucket", pa.array((table << 32) + axes[:, 0])).append_column("slot", pa.array(axes[:, 1]))

    return run


def _query_buckets(tables: int, share: float) -> Callable:
    """One row per query, table and smaller axis, with the greater axes of the buckets to look into as slots."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = len(batch.column("vector")[0]) if batch.num_rows else 1
            step = max(1, min(1024, NUMBERS // (1 + math.ceil(16 * share * width * width) + 8 * width)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                for table, near in enumerate(near_axes(_matrix(part.column("vector")), tables)):
                    group, slot = likeliest_pairs(near, share)
                    row = np.repeat(np.arange(len(group)), group.shape[1])
                    order = np.lexsort((group.ravel(), row))
                    row, group, slot = row[order], group.ravel()[order], slot.ravel()[order]
                    first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(group, prepend=-1))
                    slots = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(slot, pa.int64()))
                    yield part.take(pa.array(row[first])).append_column("bucket", pa.array((table << 32) + group[first])).append_column("slots", slots)

    return run


def _meetings(slots: pa.ChunkedArray, slot: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a vector in one of its slots, for some queries at a time. slot is in ascending order."""
    slots = slots.combine_chunks()
    query, wanted = slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()
    first = np.searchsorted(slot, wanted)
    count = np.searchsorted(slot, wanted, "right") - first
    for start in range(0, len(slots), 128):
        own = slice(*np.searchsorted(query, [start, start + 128]))
        many = count[own]
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        yield np.repeat(query[own], many), np.repeat(first[own], many) + place


def _closest(most: int) -> Callable:
    """The ``most`` nearest vectors of a group of buckets for every query that looks into some of them."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("slot")
            asked, given = _matrix(queries["vector"]), _matrix(vectors["vector"])
            query, row, name = queries["row"].to_numpy(), vectors["row"].to_numpy(), vectors["id"].to_numpy()
            step = max(1, NUMBERS // asked.shape[1])
            for one, other in _meetings(queries["slots"], vectors["slot"].to_numpy()):
                apart = query[one] != row[other]
                one, other = one[apart], other[apart]
                score = np.concatenate([np.zeros(0)] + [(asked[one[i:i + step]] * given[other[i:i + step]]).sum(axis=1) for i in range(0, len(one), step)])
                order = np.lexsort((name[other], -score, one))
                one, other, score = one[order], other[order], score[order]
                kept = np.arange(len(one)) - np.searchsorted(one, one) < most
                found.append((query[one[kept]], other[kept], score[kept]))
        query, other, score = map(np.concatenate, zip(*found))
        return pa.table({"query": query, "row": vectors["row"].take(pa.array(other, pa.int64())),
                         "id": vectors["id"].take(pa.array(other, pa.int64())), "score": score})

    return run


def _best_in_buckets(asked: DataFrame, index: DataFrame, most: int) -> DataFrame:
    """For every query (row, vector), the ``most`` nearest vectors (row, id, vector) in the buckets that it looks into."""

    # One row for each group of buckets, of which a table has twice as many as vectors have components, or up to four times.
    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias(name))

    counts = F.broadcast(blocks(index, VECTOR_BLOCK, "vector_blocks").join(blocks(asked, QUERY_BLOCK, "query_blocks"), "bucket"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(counts, "bucket")
                .withColumn(own, F.pmod(F.xxhash64("row"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .drop("vector_blocks", "query_blocks").groupBy("bucket", "vector_block", "query_block"))

    found = dealt(asked, "query_block", "vector_block").cogroup(dealt(index, "vector_block", "query_block")).applyInArrow(
        _closest(most), "query long, row long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= most)


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding", tables: int = TABLES, reach: float = REACH) -> DataFrame:
    """For every row of vectors that is_query selects, the ``most`` others of largest inner product.

    Returns query_id, rank (from 1), id and score (a double). Ties go to the
    smaller id. Rows with equal ids are different vectors. A null, empty or
    zero vector, one with a null or non-finite component, one without an id
    and one whose length isn't the most common take no part. Where there are
    fewer than ``most`` others, all of them are returned. More tables or a greater
    reach find more of the true neighbours.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                          vector.alias("vector"), is_query.alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = durable(rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    # The logarithm of a length that is rounded to 0 is null.
    band = F.coalesce(F.floor((F.log(F.lit(longest or 1.0)) - F.log(length)) / math.log(BAND)), F.lit(-1)).cast("long")
    rows = rows.withColumn("band", band)
    bands = durable(rows.groupBy("band").agg((F.countDistinct(F.xxhash64("vector")) <= FEW).alias("few")))

    # Of equal vectors, a query's nearest can only be those with the smallest ids.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id", "row"))
    index = rows.select("row", "id", "vector", "band").withColumn("place", place).where(F.col("place") <= most + 1).drop("place")
    index = index.join(F.broadcast(bands), "band").select("row", "id", "vector", "few")
    asked = rows.where("asks").select("row", "vector")
    whole, slot = F.lit(-1).cast("long").alias("bucket"), F.lit(0).cast("long")
    share = min(1.0, reach / math.sqrt(max(1, count)))
    asking = asked.mapInArrow(_query_buckets(tables, share), "row long, vector array<double>, bucket long, slots array<long>")
    given = index.where("not few").drop("few").mapInArrow(
        _vector_buckets(tables), "row long, id long, vector array<double>, bucket long, slot long")
    if not bands.where("few").isEmpty():
        asking = asking.unionByName(asked.select("*", whole, F.array(slot).alias("slots")))
        given = given.unionByName(index.where("few").select("row", "id", "vector", whole, slot.alias("slot")))
    near = durable(_best_in_buckets(asking, given, most))

    # Queries that met too few vectors, as in small tables, are compared with all of them.
    full = near.where(F.col("rank") == min(most, count - 1)).select("query")
    short = asked.withColumnsRenamed({"row": "query", "vector": "asked"}).join(full, "query", "left_anti")
    rest = _best_in_buckets(short.select(F.col("query").alias("row"), F.col("asked").alias("vector"), whole, F.array(slot).alias("slots")),
                            index.select("row", "id", "vector", whole, slot.alias("slot")), most)
    best = near.join(full, "query", "left_semi").unionByName(rest)
    names = rows.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return best.join(names, "query").select("query_id", "rank", "id", "score")
