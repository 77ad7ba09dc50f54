"""Mix sources to target weights with nested hash thresholds, without sorting documents.

A source's target is reached by whole passes over its documents plus one partial pass.  The partial
pass takes the documents whose hash lies below a threshold.  The threshold comes from histograms of
words by hash bucket: the bucket in which the budget runs out is refined on its next hash bits.
Thresholds are nested: a larger budget takes every document that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.tables import GAP, store

#: Hash bits that one histogram resolves, and how many histograms follow each other.
BITS, ROUNDS = 12, 3


def hash_key(doc_id: F.Column) -> F.Column:
    """The document's place in its source's order: the leading ``BITS * ROUNDS`` bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * ROUNDS)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words; null text: 0) and hash key of every document."""
    words = F.array_remove(F.split(F.coalesce(F.col("text"), F.lit("")), GAP), "")
    return docs.select("doc_id", "source", F.size(words).cast("long").alias("size"),
                       hash_key(F.col("doc_id")).alias("key"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_passes: float = 2.0) -> DataFrame:
    """source, source_size and target: ``share`` of all words, split by weight, none above its cap.

    Sources take the weights in turn, in code point order with null last.  A target stops at
    ``most_passes`` times its source's size and the rest is shared again by weight.  That fixed point
    is target = min(weight * level, cap) for one level, found by a running sum over the sources in
    the order in which they reach their caps (one row a source, so a single task does it).
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_passes))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("weight") * F.coalesce("level", F.lit(float("inf"))), "cap").alias("target")))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``passes`` over all documents, and the hash ``below`` which one more copy is taken."""
    passes = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
    state = (targets.withColumn("passes", passes)
             .withColumn("need", F.col("target") - F.col("passes") * F.col("source_size"))
             .withColumn("at", F.lit(0).cast("long")))
    for k in range(1, ROUNDS + 1):
        rest = BITS * (ROUNDS - k)
        state = store(state, "mixing-thresholds")
        now = state.select(F.col("source").alias("of"), "need", "at")
        same = F.col("source").eqNullSafe(F.col("of"))
        histogram = (sizes.join(now, same & (F.shiftright("key", rest + BITS) == F.col("at")))
                     .groupBy("source", F.shiftright("key", rest).alias("bucket"), "need")
                     .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (histogram.withColumn("upto", upto).filter(F.col("upto") > F.col("need"))
                .groupBy(F.col("source").alias("of"))
                .agg(F.min_by(F.struct("bucket", (F.col("need") - F.col("upto") + F.col("words")).alias("left"),
                                       "words"), "bucket").alias("edge")))
        # without an edge (nothing needed of an empty range), the range starts where it did
        bucket = F.coalesce("edge.bucket", F.shiftleft("at", BITS))
        if k == ROUNDS:  # the last bucket is taken whole where that comes nearer
            bucket += F.when(F.col("edge.left") * 2 > F.col("edge.words"), 1).otherwise(0)
        state = (state.join(edge, same, "left").select(
            "source", "source_size", "target", "passes",
            F.coalesce("edge.left", F.lit(0.0)).alias("need"), bucket.alias("at")))
    return store(state.withColumnRenamed("at", "below").drop("need"), "mixing-thresholds")


def with_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each row its source's size and target, and ``copies``: how often the mix takes it."""
    plan = plan.withColumnRenamed("source", "of")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("passes") + (F.col("key") < F.col("below")).cast("long"))
            .drop("of"))


def mixing_report(docs: DataFrame) -> DataFrame:
    """Every document with its size and the words that the mix takes of it.

    Rows equal in ``doc_id`` are taken alike; null ids share one hash and are taken or left together.
    Documents without words count nothing towards a target.  An empty table gives an empty result.
    """
    sizes = store(sized(docs), "mixing-sizes")
    plan = thresholds(sizes, source_targets(sizes))
    return with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it."""
    sizes = store(sized(docs), "mixing-sizes")
    plan = thresholds(sizes, source_targets(sizes)).select("source", "passes", "below")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col("source"), hash_key(F.col("doc_id")).alias("key"))
    return (with_copies(row, plan)
            .select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row"))
            .select("row.*"))
