"""Assign documents to shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash.  It starts as the empty prefix, and only a shard
above the byte limit is split on its next bit.  One pass sums the bytes by a long prefix; sums over
shorter prefixes follow from those, so all splits up to that length are found at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import store


def shard_key(doc_id: F.Column, text: F.Column) -> F.Column:
    """The hash whose leading bits decide; rows without an id go by their text."""
    return F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))


def prefix(key: F.Column, depth: F.Column) -> F.Column:
    """The first ``depth`` bits of a key, as a number (0 for no bits)."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (64 - depth).cast("int")))


def directory(keyed: DataFrame, limit: int, spare_bits: int = 4) -> DataFrame:
    """The shards of a table of (key, n_bytes): depth, prefix, shard_bytes, shard_docs.

    A shard above ``limit`` is split until it fits or holds a single key: one document above the
    limit, or rows equal in id, which no hash can part.
    """
    total = keyed.agg(F.sum("n_bytes")).first()[0] or 0
    start, end = 0, max(0, math.ceil(math.log2(max(total, 1) / limit))) + spare_bits
    done, open_rows = None, keyed
    while True:
        end = min(end, 64)
        cells = open_rows.groupBy(prefix(F.col("key"), F.lit(end)).alias("cell")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs"),
            F.min("key").alias("low"), F.max("key").alias("high"))
        cells = store(cells, "shard-cells")
        shorter = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")
        levels = (cells.select("*", shorter)
                  .withColumn("prefix", F.expr(f"if(depth = 0, 0L, shiftrightunsigned(cell, {end} - depth))"))
                  .groupBy("depth", "prefix")
                  .agg(F.sum("shard_bytes").alias("shard_bytes"), F.sum("shard_docs").alias("shard_docs"),
                       F.min("low").alias("low"), F.max("high").alias("high"))
                  .withColumn("settled", (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))))
        levels = store(levels, "shard-levels")
        over = levels.filter(~F.col("settled"))
        parents = over.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        settled = levels.filter("settled").withColumn("parent", F.shiftright("prefix", 1))
        # a shard is settled while the prefix one bit shorter is not
        found = (settled.filter(F.col("depth") > start).join(parents, ["depth", "parent"], "left_semi")
                 .unionByName(settled.filter(F.col("depth") == start))
                 .select("depth", "prefix", "shard_bytes", "shard_docs"))
        done = found if done is None else done.unionByName(found)
        open_cells = over.filter(F.col("depth") == end).select(F.col("prefix").alias("cell"))
        if open_cells.isEmpty():
            return store(done, "shard-directory")
        open_rows = store(
            open_rows.withColumn("cell", prefix(F.col("key"), F.lit(end)))
            .join(open_cells, "cell", "left_semi").drop("cell"), "shard-open")
        start, end = end + 1, end + spare_bits


def assign(docs: DataFrame, limit: int) -> DataFrame:
    """The rows and columns of ``docs`` with ``shard``, ``shard_bytes`` and ``shard_fits``.

    ``shard`` is the bit prefix as text ("all" if one shard holds everything).  Columns of those names
    in ``docs`` are replaced.  ``shard_fits`` is false only for a shard with a single key above the
    limit.  Null texts have no bytes.  An empty table gives an empty result.
    """
    docs = docs.drop("shard", "shard_bytes", "shard_fits")
    key = shard_key(F.col("doc_id"), F.col("text"))
    keyed = store(docs.select(key.alias("key"),
                              F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")),
                  "shard-keys")
    shards = directory(keyed, limit)
    # the directory has one slot for each prefix of the shortest shard's length, with the shards below it
    depth = shards.agg(F.min("depth")).first()[0] or 0
    name = F.when(F.col("depth") == 0, F.lit("all")).otherwise(
        F.expr("lpad(right(bin(prefix), depth), depth, '0')"))
    slots = store(shards.groupBy(F.expr(f"shiftrightunsigned(prefix, depth - {depth})").alias("_slot"))
                  .agg(F.collect_list(F.struct("depth", "prefix", name.alias("shard"), "shard_bytes"))
                       .alias("_shards")), "shard-slots")
    found = F.expr("""filter(_shards, s -> s.depth = 0
        or shiftrightunsigned(_key, 64 - s.depth) = s.prefix)[0]""")
    return (docs.withColumn("_key", key).withColumn("_slot", prefix(F.col("_key"), F.lit(depth)))
            .join(slots, "_slot").withColumn("_shard", found)
            .select(*[docs[f"`{c}`"] for c in docs.columns], F.col("_shard.shard").alias("shard"),
                    F.col("_shard.shard_bytes").alias("shard_bytes"),
                    (F.col("_shard.shard_bytes") <= limit).alias("shard_fits")))
