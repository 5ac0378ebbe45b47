"""Mixing the documents of many sources to target weights.

Every source gets a budget of words. A source that has more words than its
budget is thinned out, one that has fewer is repeated. Which documents a
source gives is decided by a hash: a document is in if its hash lies below the
source's threshold. So a smaller budget always takes a subset of what a larger
one takes, and nothing is sorted.

Thresholds come from histograms: words by source and by the first bits of the
hash say in which bucket a budget ends; only that bucket is divided again by
the next bits, until it can't be divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.llm.storage import durable

# Bits of the hash that one histogram tells apart, and the number of histograms.
BUCKET_BITS = 10
LEVELS = 6
# Parts of a source's rows that join its budget separately.
SALTS = 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(sources: DataFrame, key: str) -> DataFrame:
    """sources with place: 0, 1, ... in order of key, nulls last.

    The rows are sorted in ranges side by side; only the ranges' sizes, one
    row each, are added up in one place.
    """
    order = [F.col(key).isNull(), F.col(key)]
    ranges = durable(sources.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("within", within).join(sizes, "range").withColumn("place", F.col("before") + F.col("within") - 1).drop("range", "within", "before")


def share_budget(sources: DataFrame, most_repeats: float) -> DataFrame:
    """sources (source_size, weight, ...) with target: their share of the sum of all sizes.

    Shares follow the weights, but no source gets more than most_repeats times
    its size; what that leaves over is shared again by weight, until no source
    is above. The shares of all sources together are one number per round.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    left, weight = sources.agg(F.sum("source_size").cast("double"), F.sum("weight").cast("double")).first()
    rate, total = 0.0, left or 0.0
    while weight:
        higher = left / weight
        if higher <= rate:
            break
        rate = higher
        free = F.col("weight") * rate < most
        full, weight = sources.agg(F.sum(F.when(~free, most).otherwise(0.0)), F.sum(F.when(free, F.col("weight")).otherwise(0)).cast("double")).first()
        left = total - full
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(rate), most))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which its documents make up the words in column rest."""
    within = budgets.select("key", "rest", F.lit(0).cast("long").alias("floor"))
    for level in range(1, LEVELS + 1):
        shift = LEVELS * BUCKET_BITS - level * BUCKET_BITS
        bucket = F.shiftright("hash", shift)
        histogram = sized.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        before = F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col("words")
        # The budget ends in the last bucket that begins before it does.
        last = F.max(F.struct("bucket", "before", "words", "docs")).alias("last")
        within = durable(histogram.withColumn("before", before).join(within.select("key", "rest"), "key").where("before <= rest")
                         .groupBy("key").agg(last, F.first("rest").alias("rest"))
                         .select("key", (F.col("rest") - F.col("last.before")).alias("rest"), "last.bucket",
                                 F.shiftleft("last.bucket", shift).alias("floor"), "last.words", "last.docs"))
        if level == LEVELS or within.where("docs > 1").isEmpty():
            break
        sized = durable(sized.join(within.select("key", "bucket"), "key").where(bucket == F.col("bucket")).drop("bucket"))
    # A bucket that isn't divided is in if that comes nearer to the budget.
    whole = F.shiftleft(F.lit(1).cast("long"), shift)
    return within.select("key", (F.col("floor") + F.when(2 * F.col("rest") > F.col("words"), whole).otherwise(0)).alias("threshold"))


def cyclic_weights(docs: DataFrame, source_column: str = "source", pattern: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Columns source and weight: the sources by code point, null last, weigh as the pattern says, over and over."""
    sources = numbered(docs.select(F.col(source_column).alias("source")).distinct(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in pattern]), (F.col("place") % len(pattern) + 1).cast("int"))
    return sources.select("source", weight.alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", most_repeats: int = 3, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """How often each document goes into a mix of all sources.

    weights: columns source and weight, one row per source; the null source
    may have one. All sources together give as many words as docs has, shared
    by weight, but none more than most_repeats times its own.

    Returns one row per row of docs whose source has a weight: doc (a struct
    of the columns in keep, or of all), size (words), source_size, target (the source's
    budget) and copies (0 to most_repeats). Texts without words have size 0.
    Rows that repeat an id and its text are in or out together. The choice
    depends on ids, texts and seed alone.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("null"))
    # 60 of the hash's bits, so that it is never negative.
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 64 - LEVELS * BUCKET_BITS)
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("doc"), key.alias("key"),
                        word_count(F.col(text_column)).alias("size"), hashed.alias("hash"))
    compact = durable(sized.select("key", "size", "hash"))
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    sources = (compact.groupBy("key").agg(F.sum("size").alias("source_size"))
               .join(weights.select(key.alias("key"), "weight"), "key"))
    budgets = share_budget(durable(sources), most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = budgets.withColumn("whole", F.least(whole, F.lit(most_repeats)))
    budgets = durable(budgets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    budgets = budgets.join(_thresholds(compact, budgets), "key").select("*", salts)
    copies = F.least(F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int"), F.lit(most_repeats))
    return (sized.withColumn("salt", (F.col("hash") % SALTS).cast("int")).join(budgets, ["key", "salt"])
            .select("doc", "size", "source_size", "target", copies.cast("int").alias("copies")))
