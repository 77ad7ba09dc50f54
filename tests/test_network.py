"""Networks trained in shards whose weights are averaged."""

import numpy as np
from pyspark.ml.linalg import Vectors

from textsift.operators import network as N
from textsift.operators.models import ModelSpec, make_estimator, score


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    layers, x, y = [5, 4, 3, 2], rng.normal(size=(7, 5)), rng.integers(2, size=7)
    weights = rng.normal(size=24 + 15 + 8)
    gradient = N.loss_and_gradient(weights, layers, x, y)[1]
    for i, g in enumerate(gradient):
        step = np.eye(len(weights))[i] * 1e-5
        more, less = (N.loss_and_gradient(weights + s, layers, x, y)[0] for s in (step, -step))
        assert abs((more - less) / 2e-5 - g) < 1e-6


def test_shards_learn_one_network_in_any_layout(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 150), ("BATCH_ROWS", 20), ("LEARNING_RATE", 0.03)):
        monkeypatch.setattr(N, name, value)
    x = np.random.default_rng(2).normal(size=(600, 4)) + 3
    y = ((x[:, 0] - 3) * (x[:, 1] - 3) > 0).astype(float)  # no linear model can tell
    rows = spark.createDataFrame([(i, Vectors.dense(v), float(c)) for i, (v, c) in enumerate(zip(x, y))],
                                 ["id", "features", "label_d"])
    spec = ModelSpec("net", "mlp", {"hidden": (16,), "max_iter": 60, "tol": 1e-5})
    one, other = (make_estimator(spec, 600, 4, shift=[3.0] * 4).fit(rows.repartition(n)) for n in (1, 7))
    assert one.weights == other.weights
    centred = spark.createDataFrame([(i, Vectors.dense(v - 3), float(c)) for i, (v, c) in enumerate(zip(x, y))],
                                    ["id", "features", "label_d"])
    assert score(one, centred, ["label_d"], "mlp").where("label_d = prediction").count() > 540
