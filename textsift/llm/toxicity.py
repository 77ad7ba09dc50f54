"""Score texts for toxicity with boosted trees over a few dense features, calibrated to probabilities.

A lexicon of telling words is learned from one third of a bounded sample of labelled texts, the trees
from the second third and the calibration from the last, so none judges rows that another has seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import store
from textsift.session import ship_package

#: Most labelled texts that a fit reads, and most words in the lexicon.
SAMPLE_ROWS, LEXICON_WORDS = 15_000, 300

#: Forms of address, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                          "ti tú usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

_LETTERS = re.compile(r"[^\W\d_]+")
# runs are taken whole and from their start, so a long run is read once
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0-9@$!*_.-]++[^\W\d_]++)+|(?<![@$0-9])[@$0-9]++[^\W\d_]+")
_SIGN = re.compile(r"[0-9@$!*_.-][^\W\d_]")


def disguised_words(text: str) -> list[str]:
    """Words with digits or signs in place of letters or between them, brought back to letters."""
    if not _SIGN.search(text):
        return []
    return ["".join(_LETTERS.findall(m.translate(DISGUISE)))
            for part in text.split() if _SIGN.search(part) for m in _DISGUISED.findall(part)]


def dense_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Lexicon densities, second-person proximity, capitals, punctuation and disguise of one text."""
    text = text or ""
    lower = text.lower()
    words = _LETTERS.findall(lower)
    hidden = disguised_words(lower)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    found = [words[i] for i in hits] + [w for w in hidden if w in lexicon]
    weights = sorted((lexicon[w] for w in set(found)), reverse=True)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 4):i + 5]) for i in hits)
    n, chars = max(1, len(words)), max(1, len(text))
    ascii_text = text.encode("ascii", "replace")
    return [
        len(found) / n, math.log1p(len(found)), float(len(weights)), sum(weights), max(weights, default=0.0),
        near / n, near / max(1, len(hits)),
        (len(ascii_text) - len(ascii_text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / chars,
        (text.count("!") + text.count("?")) / chars, len(hidden) / n, math.log1p(len(words)),
    ]


class ToxicityModel(NamedTuple):
    """A fitted scorer; without trees every text gets ``prior``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _with_features(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.array(dense_features(t, lexicon)))

    return docs.select(*keep, array_to_vector(features("text")).alias("features"))


def learn_lexicon(rows: list[tuple[str | None, int]], least_share: float = 0.01) -> dict[str, float]:
    """Words that toxic texts hold far more often than others, with their smoothed log odds ratio.

    A word must occur in ``least_share`` of the toxic texts, and in three, which keeps out words that
    one text and its copies happen to hold.
    """
    counts, sizes = {0: Counter(), 1: Counter()}, Counter(label for _, label in rows)
    for text, label in rows:
        lower = (text or "").lower()
        counts[label].update({*_LETTERS.findall(lower), *disguised_words(lower)})
    odds = lambda k, n: math.log((k + 0.5) / (n - k + 0.5))
    scored = {w: odds(k, sizes[1]) - odds(counts[0][w], sizes[0]) for w, k in counts[1].items()
              if k >= max(3, least_share * sizes[1])}
    best = sorted((w for w, s in scored.items() if s > 1.5), key=lambda w: (-counts[1][w] * scored[w], w))
    return {w: round(scored[w], 4) for w in best[:LEXICON_WORDS]}


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks.

    At most ``sample_rows`` labelled rows are read, those with the smallest hash of doc_id.  Rows with
    a null label or doc_id are left out.  Where a third of the sample lacks one of the classes, no
    trees are fitted and the model scores every text with the share of toxic labels.
    """
    chosen = store(labels.filter("toxic in (0, 1) and doc_id is not null")
                   .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "toxicity-sample")
    sample = store(docs.select("doc_id", "text").join(chosen, "doc_id")
                   .withColumn("third", F.pmod(F.xxhash64(F.lit("third"), "doc_id"), F.lit(3))), "toxicity-texts")
    counts = {(r.third, r.label): r["count"] for r in sample.groupBy("third", "label").count().collect()}
    total = sum(counts.values())
    prior = sum(n for (_, label), n in counts.items() if label) / total if total else 0.0
    if any(counts.get((third, label), 0) < 5 for third in range(3) for label in (0, 1)):
        return ToxicityModel({}, None, None, prior)
    lexicon = learn_lexicon([(r.text, r.label) for r in
                             sample.filter("third = 0").select("text", "label").toLocalIterator()])
    rows = store(_with_features(sample, lexicon, ["label", "third", "doc_id"])
                 .coalesce(1).sortWithinPartitions("doc_id").drop("doc_id"), "toxicity-features").coalesce(1)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.2, seed=42).fit(rows.filter("third = 1"))
    scored = trees.transform(rows.filter("third = 2")).select(
        "label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored)
    return ToxicityModel(lexicon, trees, calibration, prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score``, the probability that a text is toxic.

    Null and empty texts are scored by their features, which are all zero.  Repeated rows repeat; other
    columns of ``docs`` are ignored.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.prior).alias("score"))
    scored = model.trees.transform(_with_features(docs, model.lexicon, ["doc_id"]))
    return (model.calibration.transform(scored.select("doc_id", vector_to_array("probability")[1].alias("raw")))
            .select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")))


def without_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``cutoff``, and those without an id."""
    toxic = store(score(docs, model).filter(F.col("score") >= cutoff)
                  .select(F.col("doc_id").alias("_toxic")).distinct(), "toxic-documents")
    return docs.join(toxic, docs["doc_id"] == F.col("_toxic"), "left_anti")
