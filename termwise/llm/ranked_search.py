"""The best documents for each of many short texts, ranked by the words they share.

A document's score for an item is a sum over the item's terms: the term's
weight, higher for rare terms, times what the document gains by it, which grows
with its occurrences and shrinks with the document's length.

Items and documents each form a tree. A node holds coordinate maxima: for every
term the most that anything below it has. The product of two nodes' maxima
bounds every score between an item of one and a document of the other. If that
is below the weakest score that any of those items still needs for its list,
all these pairs are passed over at once, and no result is lost.

Items are taken in blocks of a fixed number of terms; each block meets all
documents. Every task keeps a short list per item, and the lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.storage import durable, row_place
from termwise.llm.word_hashes import LETTERS_AND_DIGITS, mix, pieces, split_words

# Terms of all items in a block, counted per item; an item with more is a block of its own.
BLOCK_TERMS = 1 << 18
# Numbers in the matrix of documents by terms that a task has at once.
CELLS = 1 << 22
# Children of a node in either tree.
ITEM_FAN, DOC_FAN = 8, 16


@dataclass
class _Node:
    """Terms and weights of all items below; least: the weakest score that can still enter one of their lists."""

    terms: np.ndarray
    weights: np.ndarray
    children: list[_Node] = field(default_factory=list)
    item: int = -1
    least: int = 1
    best: list[tuple] = field(default_factory=list)


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = split_words(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
        terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def _blocks(items: DataFrame) -> Iterator[list]:
    """Items with their terms, a bounded number at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row.terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row.item, np.array(row.terms, np.int64).view(np.uint64)))
        size += len(row.terms)
    if block:
        yield block


def _matches(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the known ones, and their numbers there."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    same = np.flatnonzero(known[at] == hashes)
    return same, at[same]


def _frequencies(shared) -> Callable:
    """How many documents hold each term; after the terms, the number of documents with words, and of words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 2, np.int64)
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
            size = np.diff(words.bounds)
            place, term = _matches(known, words.hashes)
            held = np.unique(np.repeat(np.arange(len(size)), size)[place] * len(known) + term)
            total[:-2] += np.bincount(held % len(known), minlength=len(known))
            total[-2:] += (size > 0).sum(), size.sum()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    return run


def _tree(items: list[tuple[int, np.ndarray]], weights: np.ndarray) -> tuple[_Node, list[_Node]]:
    """A tree over the items, and its leaves. Items that share many terms are likely to lie together."""
    leaves = [_Node(own, weights[own], item=item) for item, own in items]
    names = mix(np.arange(1, len(weights) + 1, dtype=np.uint64))
    level = sorted(leaves, key=lambda leaf: names[leaf.terms].min(initial=np.iinfo(np.uint64).max))
    while len(level) > 1:
        groups = [level[at:at + ITEM_FAN] for at in range(0, len(level), ITEM_FAN)]
        unions = [np.unique(np.concatenate([node.terms for node in group])) for group in groups]
        level = [_Node(union, weights[union], children=group) for union, group in zip(unions, groups)]
    return level[0], leaves


def _maxima(gains: np.ndarray) -> list[np.ndarray]:
    """Levels of the documents' tree, each with a column of maxima per node; the first is the documents."""
    levels = [gains]
    while levels[-1].shape[1] > DOC_FAN:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], DOC_FAN), axis=1))
    return levels


def _visit(node: _Node, levels: list[np.ndarray], level: int, docs: np.ndarray, keep: Callable) -> None:
    """Compare the items below node with the documents below docs, nodes of that level."""
    bound = node.weights @ levels[level][np.ix_(node.terms, docs)]
    near = bound >= node.least
    docs = docs[near]
    if not len(docs):
        return
    if node.children:
        for child in node.children:
            _visit(child, levels, level, docs, keep)
        node.least = min(child.least for child in node.children)
    elif level:
        below = (docs[:, None] * DOC_FAN + np.arange(DOC_FAN)).ravel()
        _visit(node, levels, level - 1, below[below < levels[level - 1].shape[1]], keep)
    else:
        keep(node, docs, bound[near])


def _search(shared, most: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, items, weights, n_docs, n_words = shared.value
        root, leaves = _tree(items, weights)
        kind = None
        for batch in pieces(batches, "text"):
            kind = batch.schema.field("id").type
            words = split_words(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
            size = np.diff(words.bounds)
            place, term = _matches(known, words.hashes)
            cell, times = np.unique(np.repeat(np.arange(len(size)), size)[place] * len(known) + term, return_counts=True)
            doc, term = cell // len(known), cell % len(known)
            gain = 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * size[doc] * n_docs // n_words))
            # Like items, documents lie in the order of one of their terms, picked by hash.
            lead = np.full(len(size), np.iinfo(np.uint64).max)
            np.minimum.at(lead, doc, mix(term.astype(np.uint64) + np.uint64(1)))
            order = np.argsort(lead, kind="stable")
            column = np.empty_like(order)
            column[order] = np.arange(len(order))
            by_id = np.empty(len(order), np.int64)
            by_id[pc.sort_indices(batch.column("id"))] = np.arange(len(order))
            step = max(1, CELLS // len(known))
            for start in range(0, len(np.unique(doc)), step):
                inside = (column[doc] >= start) & (column[doc] < start + step)
                gains = np.zeros((len(known), min(step, len(order) - start)), np.int64)
                gains[term[inside], column[doc[inside]] - start] = gain[inside]
                here = order[start:start + step]

                def keep(leaf: _Node, docs: np.ndarray, scores: np.ndarray) -> None:
                    first = np.lexsort((by_id[here[docs]], -scores))[:most]
                    fresh = [(-int(score), (one := batch.column("id")[at].as_py()) is None, one)
                             for score, at in zip(scores[first], here[docs[first]].tolist())]
                    leaf.best = sorted(leaf.best + fresh, key=lambda x: x if x[2] is not None else x[:2])[:most]
                    if len(leaf.best) == most:
                        leaf.least = -leaf.best[-1][0]

                levels = _maxima(gains)
                _visit(root, levels, len(levels) - 1, np.arange(levels[-1].shape[1]), keep)
        found = [(leaf.item, one, -score) for leaf in leaves for score, _, one in leaf.best]
        if found:
            item, one, score = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(one, kind), pa.array(score, pa.int64())], ["item", "id", "score"])

    return run


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``most`` documents of highest score above 0 for each row of items.

    Terms are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z lower-cased. With N documents that have terms, L terms in all, n in the
    document, df documents that hold a term and tf occurrences in the document,
    a score is the sum of floor(1000 ln((2N + 2) / (2df + 1))) times
    (10^9 tf) div (1000 tf + 8 (10 + (90nN) div L)) over the item's terms.

    Returns item_id, rank (from 1), id and score, with equal scores in order
    of id, null ids last. Null and empty texts have no terms, so such items have
    no rows. Rows with equal ids count as separate documents or items. A task
    reads a text in one go, which takes some 30 times its bytes in memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = items.select(row_place(items).alias("item"), F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    found_by = T.StructType([T.StructField("item", T.LongType()), texts.schema["id"], T.StructField("score", T.LongType())])
    found = [spark.createDataFrame([], found_by)]
    stated = asked.select("item", "text").mapInArrow(_item_terms, "item long, terms array<long>").where(F.size("terms") > 0)
    for block in _blocks(stated):
        known = np.unique(np.concatenate([terms for _, terms in block]))
        counted = texts.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(known)), "term long, n long")
        total = np.zeros(len(known) + 2, np.int64)
        for term, n in counted.groupBy("term").agg(F.sum("n")).collect():  # no more than the block's terms
            total[term] = n
        n_docs, n_words = map(int, total[-2:])
        if not n_docs:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in total[:-2].tolist()], np.int64)
        shared = spark.sparkContext.broadcast((known, [(item, np.searchsorted(known, terms)) for item, terms in block], weights, n_docs, n_words))
        found.append(durable(texts.mapInArrow(_search(shared, most), found_by)))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "id", "score")
