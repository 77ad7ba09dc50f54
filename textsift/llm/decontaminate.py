"""Find benchmark passages in documents.

A passage is looked for in windows as long as itself.  A window that resembles an item holds one of any
few shingles that make up a fifth of the item, so its least common ones say which documents to search
for it, and all shared shingles where windows start.  Windows are matched with these items by SimHash:
two fingerprints within the radius agree in one of ``radius + 1`` blocks of bits, so a join on blocks
misses none.  The exact similarity of weighted shingles decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.tables import store

SHINGLE = 5
#: Words of a document whose windows are gathered in one row.
STRETCH = 4096


def _words(text: str = "text") -> F.Column:
    """Lower-case runs of letters and digits, so punctuation and case don't hide a passage."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> F.Column:
    """Hashes of all word shingles in order; a shorter text is one shingle."""
    rest = ", ".join(f"get({words}, i + {k})" for k in range(1, SHINGLE))
    return F.expr(f"""transform(slice({words}, 1, if(size({words}) = 0, 0, greatest(size({words}) - {SHINGLE - 1}, 1))),
                      (w, i) -> xxhash64(w, {rest}))""")


def _simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One SimHash of the column ``words`` for each row; ``keys`` name the row.

    Each repeat of a word is a feature of its own, so no word outweighs the others.
    """
    bits = [F.sum(F.shiftright("h", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{b}") for b in range(64)]
    # the one-element array holds the sorted words, so that they are sorted once and not for each word
    features = F.expr("""transform(array(array_sort(words)), s ->
                         transform(s, (w, i) -> xxhash64(w, i - array_position(s, w))))[0]""")
    votes = rows.select(*keys, F.explode(features).alias("h")).groupBy(*keys).agg(*bits)
    value = F.lit(0).cast("long")
    for b in range(64):
        value = value.bitwiseOR(F.when(F.col(f"b{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, value.alias("simhash"))


def _blocks(radius: int) -> F.Column:
    """Array of (block number, its bits) of the column ``simhash``."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"),
                              F.shiftrightunsigned("simhash", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
                     for k, (lo, hi) in enumerate(zip(edges, edges[1:]))])


def _telling(places: DataFrame, hits: DataFrame, similarity: float) -> DataFrame:
    """item and shingle: for each item, the shingles that select the fewest documents and can't all be missing.

    A window at the least similarity holds that share of the item's shingles.  So it holds one of any set
    that makes up more than the rest.  Phrases that many items or documents share are left out where possible.
    """
    counts = places.groupBy("item", "shingle").agg(F.count("*").alias("n"))
    cost = counts.groupBy("shingle").agg(F.count("*").alias("items")).join(
        hits.groupBy("shingle").agg(F.count("*").alias("hits")), "shingle").select(
        "shingle", (F.col("items") * F.col("hits")).alias("cost"))
    of_item = Window.partitionBy("item")
    cheapest = of_item.orderBy("cost", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.join(cost, "shingle", "left").withColumn("cost", F.coalesce("cost", F.lit(0)))
            .withColumn("before", F.coalesce(F.sum("n").over(cheapest), F.lit(0)))
            .withColumn("all", F.sum("n").over(of_item))
            .filter(F.col("before") <= (1 - similarity) * F.col("all") + 1e-9).select("item", "shingle"))


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 22) -> DataFrame:
    """doc_id, item_id, similarity, start and n_words for every benchmark item found in a document.

    Similarity is the sum of the smaller over the sum of the larger counts of each five-word shingle of
    item and window; ``start`` is the window's first word, the best window counts.  Documents and items
    without words match nothing, and an item under five words only itself.  Rows equal in doc_id are
    one document, and null ids never match.  Other columns of both tables are ignored.

    The fingerprints are of single words: a changed word moves one feature, not five.  At the least
    similarity a passage may differ in one run of words, a tenth of it, or lack a fifth at one end; the
    radius leaves room for both.
    """
    items = store(benchmark.select("item_id", _words().alias("words")).filter("size(words) > 0")
                  .dropDuplicates(["item_id", "words"])
                  .withColumn("item", F.xxhash64("item_id", "words")).withColumn("n_words", F.size("words"))
                  .withColumn("shingles", _shingles("words")), "benchmark-items")
    places = store(items.select("item", "n_words", F.posexplode("shingles").alias("at", "shingle")), "item-shingles")
    # The outer explode keeps Spark from filtering by the array's size first, which would build it again
    # with the words split anew for each of its elements.
    hits = store(
        docs.filter("doc_id is not null").select("doc_id", _words().alias("words"))
        .withColumn("size", F.size("words")).withColumn("shingles", _shingles("words"))
        .select("doc_id", "size", F.posexplode_outer("shingles").alias("pos", "shingle"))
        .join(places.select("shingle").distinct(), "shingle", "left_semi"), "shared-shingles")
    likely = hits.join(_telling(places, hits, similarity), "shingle").select("doc_id", "item").distinct()
    # where in the document a window of the item's length holds the shared shingle in the item's place
    starts = store(
        likely.join(places, "item").join(hits, ["doc_id", "shingle"])
        .select("doc_id", "item", "n_words",
                F.greatest(F.least(F.col("pos") - F.col("at"), F.col("size") - F.col("n_words")), F.lit(0)).alias("start"))
        .distinct(), "window-starts")
    # A long document's windows are gathered stretch by stretch.
    per_doc = store(starts.select("doc_id", "start", "n_words").distinct()
                    .groupBy("doc_id", F.floor(F.col("start") / STRETCH).alias("stretch"))
                    .agg(F.collect_list(F.struct("start", "n_words")).alias("windows")).drop("stretch"), "document-windows")
    windows = store(
        docs.join(per_doc, "doc_id").select("doc_id", "windows", _words().alias("all_words"))
        .select("doc_id", "all_words", F.explode("windows").alias("w"))
        .select("doc_id", "w.*", F.expr("slice(all_words, w.start + 1, w.n_words)").alias("words"))
        .withColumn("window", F.xxhash64("doc_id", "start", "words"))
        .dropDuplicates(["window", "n_words"]), "windows")

    compared = (_simhash(windows, ["window", "n_words"]).join(windows.select("window", "n_words", "doc_id", "start"), ["window", "n_words"])
                .join(starts, ["doc_id", "start", "n_words"]))
    item_prints = _simhash(items, ["item"])
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= radius
    pairs = store(
        compared.select("window", "item", "simhash", F.explode(_blocks(radius)).alias("b"))
        .join(item_prints.select("item", F.explode(_blocks(radius)).alias("b"),
                                 F.col("simhash").alias("item_simhash")), ["item", "b"])
        .filter(near).select("window", "item").distinct(), "window-item-pairs")

    def counted(rows, key, count):
        return (rows.select(key, F.explode(_shingles("words")).alias("shingle"))
                .groupBy(key, "shingle").agg(F.count("*").alias(count)))

    common = (pairs.join(counted(windows, "window", "in_window"), "window")
              .join(counted(items, "item", "in_item"), ["item", "shingle"])
              .groupBy("window", "item").agg(F.sum(F.least("in_window", "in_item")).alias("common")))
    # a document shorter than the item is a window with fewer shingles
    n_shingles = lambda n: F.greatest(F.col(n) - (SHINGLE - 1), F.lit(1))
    alike = F.col("common") / (n_shingles("n_held") + n_shingles("n_words") - F.col("common"))
    return (common.join(items.select("item", "item_id"), "item")
            .join(windows.select("window", "doc_id", "start", "n_words", F.size("words").alias("n_held")), "window")
            .withColumn("similarity", alike).filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("similarity", "start", "n_words"), F.struct("similarity", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, rows without an id among them."""
    found = store(find_passages(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct(), "leaks")
    return docs.join(found, docs["doc_id"] == F.col("_found"), "left_anti")
