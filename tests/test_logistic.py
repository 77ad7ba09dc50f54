"""Logistic regressions fitted by Newton steps on sharded rows."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from textsift.operators import logistic as L
from textsift.operators.models import NEWTON_ROWS, ModelSpec, make_estimator


@pytest.fixture()
def rows(spark):
    x = np.random.default_rng(4).normal(size=(500, 3)) + [5, 0, -2]
    y = x[:, 0] - x[:, 2] + np.random.default_rng(5).normal(size=500) > 7
    return spark.createDataFrame([(i, Vectors.dense(v), float(c)) for i, (v, c) in enumerate(zip(x, y))],
                                 ["id", "features", "label_d"])


def test_many_rows_take_few_passes_to_the_same_minimum(rows, monkeypatch):
    monkeypatch.setattr(L, "SHARD_ROWS", 60)
    passes, sums = [], L.NewtonLogistic._sums
    monkeypatch.setattr(L.NewtonLogistic, "_sums", lambda *a: passes.append(1) or sums(*a))
    for c in (1.0, 20.0):
        passes.clear()
        model = make_estimator(ModelSpec("lr", "logistic", {"C": c}), NEWTON_ROWS, 3, shift=[5.0, 0.0, -2.0]).fit(rows)
        assert 0 < len(passes) < 20
        x = np.array([r["features"].toArray() for r in rows.collect()])
        y = np.array([r["label_d"] for r in rows.collect()])
        w = model.coefficients.toArray()
        off = 1 / (1 + np.exp(-(x @ w + model.intercept))) - y
        # At the minimum, the gradient of the penalised loss is zero.
        assert np.abs(off @ x + w / c).max() < 1e-4 and abs(off.sum()) < 1e-4


def test_steep_starts_are_shortened(spark):
    # One far row makes the first full step overshoot.
    rows = spark.createDataFrame([(i, Vectors.dense([v]), float(c)) for i, (v, c) in enumerate(
        [(1000.0, 0), *[(0.1 * k, k > 5) for k in range(12)]])], ["id", "features", "label_d"])
    model = L.NewtonLogistic(1, 1e-6, "id").fit(rows)
    x, y = np.array([1000.0, *(0.1 * k for k in range(12))]), np.array([0, *(k > 5 for k in range(12))])
    off = 1 / (1 + np.exp(-(x * model.coefficients[0] + model.intercept))) - y
    assert abs(off.sum()) < 1e-4
