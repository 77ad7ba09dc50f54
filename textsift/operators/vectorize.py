"""Vocabulary, term counts and TF-IDF.

Design for scale:

* Term counts per document are computed **in-row** (sort the term array, count
  runs) so counting needs no shuffle; only the vocabulary fit shuffles, as one
  ``groupBy(term)`` with map-side partial aggregation (a hot term such as "the"
  collapses to one row per partition before the exchange).
* The vocabulary is capped at K terms (3,000 or 5,000), so it is a small,
  size-bounded table: it is broadcast for lookups and its term list may be
  handed to MLlib's ``CountVectorizerModel``.
* TF-IDF for models is a vector column built row-locally by
  ``CountVectorizerModel -> ElementwiseProduct(idf) -> Normalizer``; TF-IDF in
  long form (one row per document and term) is a broadcast join plus one
  per-document aggregation for the norm.

Semantics: terms ranked by total occurrences, ties by term in code-point order;
``idx`` is the position in code-point order; ``idf = ln((1 + N) / (1 + df)) + 1``
with N counting empty documents; rows are scaled to unit Euclidean length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.session import ship_package



def add_term_counts(df: DataFrame, terms_col: str = "terms", out_col: str = "term_counts") -> DataFrame:
    """Add the distinct terms of an array column with their occurrence counts, in-row.

    Sorting puts equal terms next to each other; the start of each run of equal
    terms gives the distinct term and the distance to the next start its count.
    The sorted array and the run starts are materialised as columns first:
    Spark evaluates an expression inside a lambda once per element, so lambdas
    must only reference plain columns.
    """
    staged = df.withColumn("_tc_sorted", F.sort_array(F.col(terms_col)))
    s = F.col("_tc_sorted")
    staged = staged.withColumn("_tc_starts", F.filter(
        F.transform(s, lambda _t, i: i),
        lambda i: F.when(i == 0, F.lit(True)).otherwise(s[i] != s[i - 1])))
    starts = F.col("_tc_starts")

    def nxt(j):
        return F.when(j + 1 < F.size(starts), starts[j + 1]).otherwise(F.size(s))

    counts = F.transform(starts, lambda st, j: F.struct(
        s[st].alias("term"), (nxt(j) - st).cast("long").alias("n")))
    return staged.withColumn(out_col, counts).drop("_tc_sorted", "_tc_starts")


def explode_counts(docs: DataFrame, counts_col: str, *keep: str) -> DataFrame:
    """Rows ``(keep..., term, n)`` of an in-row term-count array.

    ``inline_outer`` plus a null filter instead of ``inline``: for ``inline``
    the optimizer infers a ``size(array) > 0`` filter and pushes it below the
    staged projections, re-inlining the whole array computation into lambdas.
    """
    return docs.select(*keep, F.inline_outer(counts_col)).where(F.col("term").isNotNull())


def doc_term_counts(docs: DataFrame, id_col: str, counts_col: str = "term_counts") -> DataFrame:
    """Long form ``(id, term, n)`` of the in-row term counts."""
    return explode_counts(docs, counts_col, id_col)


def term_statistics(docs: DataFrame, counts_col: str = "term_counts") -> DataFrame:
    """``(term, n_occurrences, doc_freq)`` over all documents: one shuffle on term."""
    return (explode_counts(docs, counts_col)
            .groupBy("term")
            .agg(F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("doc_freq")))


def fit_vocabulary(docs: DataFrame, max_terms: int, counts_col: str = "term_counts") -> DataFrame:
    """The ``max_terms`` most frequent terms, indexed in code-point order.

    Returns ``(term, n_occurrences, doc_freq, idx)``.  ``orderBy().limit()``
    plans as a distributed top-k; the index window runs over at most K rows.
    """
    top = (term_statistics(docs, counts_col)
           .orderBy(F.desc("n_occurrences"), F.asc("term"))
           .limit(max_terms))
    return top.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def with_idf(vocabulary: DataFrame, n_docs: int | Column) -> DataFrame:
    """Add the smoothed ``idf = ln((1 + N) / (1 + doc_freq)) + 1``."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return vocabulary.withColumn(
        "idf", F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0))


def bag_of_words_long(docs: DataFrame, id_col: str, vocabulary: DataFrame,
                      counts_col: str = "term_counts") -> DataFrame:
    """``(id, term, idx, n)`` for vocabulary terms present in each document.

    The vocabulary is at most K rows, so it is broadcast and the join stays map-side.
    """
    vocab = F.broadcast(vocabulary.select("term", "idx"))
    return (doc_term_counts(docs, id_col, counts_col)
            .join(vocab, "term")
            .select(id_col, "term", "idx", F.col("n").cast("long").alias("n")))


def sparse_entries(vector_col: str) -> F.Column:
    """The non-zero entries of a sparse vector column as an array of (idx, weight)."""
    parts = F.unwrap_udt(vector_col)
    return F.arrays_zip(parts["indices"].alias("idx"), parts["values"].alias("weight"))


def tfidf_long(docs: DataFrame, id_col: str, vocabulary: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(id, keep..., term, idx, weight)``: count x idf, scaled to unit length per document.

    ``vocabulary`` must carry ``idf``.  Each document's vector is built in its own row from the column
    ``terms``; the vocabulary is at most K rows, so it is broadcast to name the terms.
    """
    vectorizer = TfidfVectorizer.from_table(vocabulary)
    names = docs.sparkSession.createDataFrame(list(enumerate(vectorizer.terms)), "idx int, term string")
    entries = vectorizer.transform(docs).select(id_col, *(keep or []), F.inline(sparse_entries("tfidf")))
    return entries.join(F.broadcast(names), "idx").select(id_col, *(keep or []), "term", "idx", "weight")


class TfidfVectorizer:
    """Frozen vocabulary and IDF as MLlib transformers (term array -> unit TF-IDF vector).

    All three stages are JVM transformers applied row by row: no shuffle, and
    usable on a stream.  Unknown terms are ignored; an empty row stays zero.
    """

    def __init__(self, terms: list[str], idf: list[float], input_col: str = "terms",
                 output_col: str = "tfidf", normalize: bool = True):
        self.terms, self.idf = terms, idf
        self.input_col, self.output_col, self.normalize = input_col, output_col, normalize
        self._counts = CountVectorizerModel.from_vocabulary(
            terms, inputCol=input_col, outputCol=output_col + "_tf") if terms else None
        self._weight = ElementwiseProduct(scalingVec=Vectors.dense(idf) if idf else Vectors.dense([]),
                                          inputCol=output_col + "_tf", outputCol=output_col + "_raw")
        self._norm = Normalizer(p=2.0, inputCol=output_col + "_raw", outputCol=output_col)

    @classmethod
    def from_table(cls, vocabulary: DataFrame, **kwargs) -> "TfidfVectorizer":
        rows = vocabulary.select("idx", "term", "idf").orderBy("idx").collect()
        return cls([r["term"] for r in rows], [float(r["idf"]) for r in rows], **kwargs)

    @property
    def width(self) -> int:
        return len(self.terms)

    def transform(self, df: DataFrame) -> DataFrame:
        if not self.terms:
            from pyspark.ml.functions import array_to_vector
            return df.withColumn(self.output_col, array_to_vector(F.array().cast("array<double>")))
        out = self._weight.transform(self._counts.transform(df))
        if self.normalize:
            out = self._norm.transform(out).drop(self.output_col + "_raw")
        else:
            out = out.withColumnRenamed(self.output_col + "_raw", self.output_col)
        return out.drop(self.output_col + "_tf")

    def counts(self, df: DataFrame, output_col: str = "counts") -> DataFrame:
        """Raw term-count vectors over the vocabulary (bag of words)."""
        model = CountVectorizerModel.from_vocabulary(
            self.terms, inputCol=self.input_col, outputCol=output_col)
        return model.transform(df)


# ---------------------------------------------------------------------------
# One-pass approximate vocabulary (mergeable frequent-items summaries).

def _frequent_items_summary(capacity: int):
    """Per-partition summary: exact counts, then subtract the (capacity+1)-th largest.

    This is the Misra-Gries guarantee: each kept count underestimates the
    partition's true count by at most (partition occurrences) / (capacity + 1),
    and the summary holds at most ``capacity`` terms.  Summing summaries over
    partitions keeps the bound relative to the whole corpus.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for tokens in batch["tokens"]:
                counts.update(tokens)
        if len(counts) > capacity:
            cut = heapq.nlargest(capacity + 1, counts.values())[-1]
            kept = {t: c - cut for t, c in counts.items() if c > cut}
        else:
            kept = dict(counts)
        yield pd.DataFrame({"term": list(kept.keys()),
                            "est": pd.Series(list(kept.values()), dtype="int64")})
    return summarize


def approximate_top_terms(docs: DataFrame, tokens_col: str, max_terms: int,
                          relative_error: float) -> DataFrame:
    """Top terms with counts under-estimated by at most ``relative_error`` x all occurrences.

    One pass over the tokens: each partition emits a bounded summary (Python
    counts one partition at a time), the summaries are summed by term in one
    small shuffle, and the top ``max_terms`` are kept.
    """
    ship_package(docs.sparkSession)
    capacity = max(max_terms, int(2.0 / relative_error)) + 1
    summaries = docs.select(F.col(tokens_col).alias("tokens")).mapInPandas(
        _frequent_items_summary(capacity), "term string, est long")
    merged = summaries.groupBy("term").agg(F.sum("est").alias("est_occurrences"))
    return merged.orderBy(F.desc("est_occurrences"), F.asc("term")).limit(max_terms)
