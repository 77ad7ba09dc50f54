"""Metrics, neighbours, logistic regression and naive Bayes against small NumPy checks."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from textsift.operators import evaluate
from textsift.operators.models import ModelSpec, in_fixed_layout, make_estimator, score, with_double_label
from textsift.operators.neighbours import dense_to_sparse_columns, knn_vote


def _preds(spark, truth, pred):
    return spark.createDataFrame(list(zip(truth, pred)), "label int, prediction int")


def test_binary_metrics_example(spark):
    row = evaluate.binary_metrics(_preds(spark, [1, 1, 0, 0, 0], [1, 0, 0, 0, 0])).first()
    assert (row["accuracy"], row["precision"], row["recall"]) == (0.8, 1.0, 0.5)
    assert row["f1"] == pytest.approx(0.666667, abs=1e-6)
    zero = evaluate.binary_metrics(_preds(spark, [1, 1, 0], [0, 0, 0])).first()
    assert (zero["precision"], zero["recall"], zero["f1"]) == (0.0, 0.0, 0.0)


def test_report_and_confusion(spark):
    p = _preds(spark, [1, 1, 0, 0, 0], [1, 0, 0, 0, 0])
    rep = {r["row_label"]: r for r in evaluate.classification_report(spark, p, {0: "a", 1: "b"}).collect()}
    assert rep["weighted avg"]["f1"] == pytest.approx(0.780952, abs=1e-6)
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 5
    cm = {(r[0], r[1]): r[2] for r in evaluate.confusion_matrix(spark, _preds(spark, [0, 0], [0, 0])).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_knn_example_and_split_vote(spark):
    train = dense_to_sparse_columns(
        spark.createDataFrame([(1, 1, [0.0]), (2, 0, [2.0]), (3, 1, [9.0])], "id long, label int, v array<double>"), "v")
    test = dense_to_sparse_columns(spark.createDataFrame([(10, [0.5])], "id long, v array<double>"), "v")
    row = knn_vote(train, test, 2, 1).first()
    assert (row["prediction"], row["prob_1"], row["votes_1"]) == (0, 0.5, 1)


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    xtr = np.round(rng.normal(size=(300, 4)), 1)
    xte = np.round(rng.normal(size=(40, 4)), 1)
    ytr = rng.integers(0, 2, 300)
    xtr[5] = xtr[6]  # repeated rows make distances tie
    train = dense_to_sparse_columns(spark.createDataFrame(
        [(i, int(ytr[i]), xtr[i].tolist()) for i in range(300)], "id long, label int, v array<double>"), "v")
    test = dense_to_sparse_columns(spark.createDataFrame(
        [(1000 + i, xte[i].tolist()) for i in range(40)], "id long, v array<double>"), "v")
    got = {r["id"]: r["votes_1"] for r in knn_vote(train, test, 5, 4).collect()}
    for i in range(40):
        d = np.round(np.sqrt(((xtr - xte[i]) ** 2).sum(1)), 6)
        order = np.lexsort((np.arange(300), d))[:5]
        assert got[1000 + i] == int(ytr[order].sum())


def _newton_logistic(x, y, c, iters=50):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    pen = np.ones(xb.shape[1]) / c
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + pen * w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(pen)
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + 0.5 * rng.normal(size=200) > 0).astype(float)
    df = with_double_label(spark.createDataFrame(
        [(i, int(y[i]), x[i].tolist()) for i in range(200)], "id long, label int, v array<double>")
        .withColumn("features", array_to_vector("v")))
    for c in (1.0, 20.0):
        model = make_estimator(ModelSpec("lr", "logistic", {"C": c, "max_iter": 1000}), 200, 3).fit(df)
        w = _newton_logistic(x, y, c)
        assert np.allclose(model.coefficients.toArray(), w[:3], atol=1e-5)
        assert model.intercept == pytest.approx(w[3], abs=1e-5)


def test_gaussian_nb_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(120, 3)) + np.repeat([[0, 0, 0], [1, 2, 0]], 60, axis=0)
    y = np.repeat([0, 1], 60)
    df = with_double_label(spark.createDataFrame(
        [(i, int(y[i]), x[i].tolist()) for i in range(120)], "id long, label int, v array<double>")
        .withColumn("features", array_to_vector("v")))
    model = make_estimator(ModelSpec("nb", "naive_bayes"), 120, 3).fit(df)
    got = {r["id"]: r["prob_1"] for r in score(model, df, ["id"], "naive_bayes").collect()}
    eps = 1e-9 * x.var(axis=0).max()
    s = []
    for c in (0, 1):
        xc = x[y == c]
        m, v = xc.mean(0), xc.var(0) + eps
        s.append(np.log(0.5) - 0.5 * (np.log(2 * np.pi * v) + (x - m) ** 2 / v).sum(1))
    p1 = 1 / (1 + np.exp(s[0] - s[1]))
    assert np.allclose([got[i] for i in range(120)], p1, atol=1e-6)


def test_flag_best_first_on_ties(spark):
    runs = spark.createDataFrame([("a", 1, 0.5), ("b", 2, 0.9), ("c", 3, 0.9)], "model string, run_order int, f1 double")
    flags = {r["model"]: r["selected"] for r in evaluate.flag_best(runs, "f1", ["run_order"]).collect()}
    assert flags == {"a": False, "b": True, "c": False}


def test_forest_depth_above_the_maximum_is_refused():
    with pytest.raises(ValueError, match="30"):
        make_estimator(ModelSpec("deep", "forest", {"max_depth": 31}), 10, 2)


def test_forest_rows_lie_in_few_partitions(spark):
    # Each partition sends its own statistics of every node: their number multiplies a forest's work.
    layouts = [in_fixed_layout(spark.range(1000).repartition(n), "id").rdd.glom().collect() for n in (3, 40)]
    assert layouts[0] == layouts[1] and len(layouts[0]) <= 8
