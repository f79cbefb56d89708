"""Mixing sources to target weights by thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.sources import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
LEVEL_BITS = 12
LEVELS = 4


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the sum of all sizes among sources by weight.

    ``sizes`` has a row per source: ``source`` and ``source_size``. Weights
    repeat over the sources in code point order, null last. A target stops at
    ``most`` times its source's size, and what is cut off is shared out among
    the others by weight until none is above. That ends at one rate: every
    source gets its weight times the rate or its limit. With sources ordered by
    limit per weight, running sums give the rate.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    table = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (turn + 1).cast("int")))
             .withColumn("limit", F.col("source_size") * float(most))
             .withColumn("fills_at", F.col("limit") / F.col("weight")))
    by_rate = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_rate.rowsBetween(0, Window.unboundedFollowing)
    everything = by_rate.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward))
    table = table.withColumn("rate", rate).withColumn("place", F.row_number().over(by_rate))
    # The first source that its rate doesn't fill sets the rate of all that follow.
    final = F.min(F.when(F.col("fills_at") >= F.col("rate"), F.struct("place", "rate"))).over(everything)
    return (table.withColumn("final", final["rate"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit"))
                    .alias("target")))


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - LEVEL_BITS * LEVELS)


def mix_thresholds(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES, key: str = "doc_id",
                   text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document, with a row per source.

    A document's size is its number of words. A source whose target is q times
    its size is taken floor(q) times whole; the rest of the budget goes to the
    documents whose hash lies below a threshold. To find it, sizes are summed by
    source and leading hash bits, and only the bucket where the budget ends is
    split further, down to single documents. Nothing is sorted, and the hash of
    the key decides, so reruns agree.

    Returns the documents' key, ``source`` and ``size``, and the thresholds for
    :func:`copies_taken`. Null texts have size 0 and null sources are one source.
    """
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    sized = materialize(docs.select(F.col(key), F.col(source).alias("source"), size.alias("size"),
                                    _hash(key).alias("_hash")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edges = materialize(
        targets.withColumn("whole", whole.cast("long"))
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long")), "mix-level")
    for level in range(1, LEVELS + 1):
        edges = materialize(_refine(sized, edges, level), "mix-level")
    return sized.drop("_hash"), edges


def copies_taken(docs: DataFrame, edges: DataFrame, key: str = "doc_id",
                 source: str = "source") -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows that have a key and a
    source. Rows with equal keys are taken alike."""
    plan = edges.select(F.col("source").alias("_source"), "source_size", "target", "whole", "below")
    return (docs.drop("copies", "source_size", "target")
            .join(plan, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("whole") + F.when(_hash(key) < F.col("below"), 1).otherwise(0))
            .drop("_source", "whole", "below"))


def _refine(sized: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Move each source's threshold ``below`` over the buckets of this level that
    the budget ``left`` still pays for in full. On the last level the bucket where
    it ends is taken as well if that comes closer to the target."""
    shift = LEVEL_BITS * (LEVELS - level)
    width = 1 << shift
    bounds = edges.select(F.col("source").alias("_source"), "below", "left")
    inside = sized.join(bounds, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("_hash") >= F.col("below")) & (F.col("_hash") < F.col("below") + (width << LEVEL_BITS)))
    buckets = inside.groupBy("source", F.shiftright("_hash", shift).alias("bucket")).agg(
        F.sum("size").alias("n"), F.first("left").alias("left"))
    running = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
    closer = F.col("n") / 2 if level == LEVELS else F.lit(0)
    paid = (running - closer <= F.col("left")) & (F.col("left") > 0)
    ends = (buckets.withColumn("_paid", paid).groupBy(F.col("source").alias("_source"))
            .agg(F.sum(F.when(F.col("_paid"), F.col("n"))).alias("_spent"),
                 F.min(F.when(~F.col("_paid"), F.col("bucket"))).alias("_ends_in"),
                 (F.max("bucket") + 1).alias("_after")))
    moved = edges.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
    return moved.select(
        "source", "source_size", "target", "whole",
        (F.col("left") - F.coalesce("_spent", F.lit(0))).alias("left"),
        F.coalesce(F.coalesce("_ends_in", "_after") * width, "below").alias("below"))
