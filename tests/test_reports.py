"""Importance, cut-off, cleaner and agreement reports against plain calculations on small rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import Vectors

from textsift.functions.signals import SIGNAL_NAMES
from textsift.operators import embed, evaluate, features
from textsift.plans import phishing


@pytest.fixture(scope="module")
def sample(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        y = i % 2
        rows.append((i, y, float(y), Vectors.dense([y * 2 + rng.gauss(0, 1), float(rng.randrange(3)), 7.0, rng.gauss(0, 1)])))
    return spark.createDataFrame(rows, ["id", "label", "label_d", "features"])


def fitted(sample, classifier):
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(sample)
    return PipelineModel(stages=[scaler, classifier.fit(scaler.transform(sample))])


def test_threshold_curve_counts_rows_at_or_above(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(2), rng.randrange(8) / 7) for i in range(60)]
    preds = spark.createDataFrame(rows, "id long, label int, prob_1 double")
    for r in evaluate.threshold_curve(preds).collect():
        flagged = [y for _, y, p in rows if round(p, 6) >= r.prob_1]
        hits, positives = sum(flagged), sum(y for _, y, _ in rows)
        assert r.n_flagged == len(flagged)
        assert (r.precision, r.recall, r.false_alarm_rate) == pytest.approx(
            (hits / len(flagged), hits / positives, (len(flagged) - hits) / (60 - positives)))


def test_leaderboard_keeps_run_order_on_ties(spark):
    runs = spark.createDataFrame([("a", 1, 0.5), ("b", 2, 0.9), ("c", 3, 0.5)], "model string, run_order int, f1 double")
    assert [r.model for r in evaluate.leaderboard(runs, "f1").orderBy("rank").collect()] == ["b", "a", "c"]


def test_a_large_token_table_gives_the_same_embeddings(spark):
    docs = spark.createDataFrame([(1, "aa bb  aa"), (1, "cc"), (2, None), (3, "zz"), (3, "aa bb  aa")], "id long, cleaned string")
    tokens = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0]), ("cc", [5.0, 5.0])], "token string, vector array<float>")
    rows = [sorted((r.id, r.cleaned or "", tuple(np.round(r.embedding, 9))) for r in
                   embed.mean_token_embedding(docs, "cleaned", tokens, 2, matrix_tokens=n).collect()) for n in (100, 1)]
    assert rows[0] == rows[1]
    assert (1, "aa bb  aa", (0.666666667, 1.0)) in rows[0] and (3, "zz", (0.0, 0.0)) in rows[0]


def test_rows_that_share_an_id_are_scored_alone(spark, sf_small):
    scorer = phishing.BundleScorer.load(spark, phishing.export_bundle(spark, sf_small))
    # Two made-up messages.
    texts = [("Account suspended", "URGENT verify your account now http://pay.example !!!"), ("Lunch", "see you at noon")]
    together = spark.createDataFrame([(7, *t) for t in texts], "id long, subject string, body string")
    apart = [scorer.predict(together.where(together["subject"] == s), "id").first() for s, _ in texts]
    scored = scorer.predict(together, "id")
    assert sorted(r.prob_1 for r in scored.collect()) == pytest.approx(sorted(r.prob_1 for r in apart))
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_catalog_refuses_another_width(spark):
    vocabulary = spark.createDataFrame([("aa", 0), ("bb", 1)], "term string, idx int")
    width = len(SIGNAL_NAMES) + 2 + 3
    assert features.feature_catalog(spark, vocabulary, 3, width).count() == width
    with pytest.raises(ValueError, match="width"):
        features.feature_catalog(spark, vocabulary, 3, width + 1)


def test_cleaners_agree_where_texts_do(spark, sf_small):
    rows = phishing.phishing_cleaner_ablation(spark, sf_small).collect()
    assert rows and any(r.text_differs for r in rows)
    for r in rows:
        assert r.text_differs or (r.train_prob == r.serve_prob and not r.verdict_differs)
