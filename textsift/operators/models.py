"""Classifier presets on MLlib and a common scoring output.

* Logistic regression: MLlib minimises ``mean log-loss + regParam/2 |w|^2``;
  ``regParam = 1 / (C n)`` turns that into ``sum log-loss + |w|^2 / (2C)``,
  the L2-penalised objective with an unpenalised intercept.  On many rows of up to a few thousand
  features, :mod:`textsift.operators.logistic` finds the same minimum in fewer passes.
* Gaussian naive Bayes: MLlib's ``modelType='gaussian'`` uses class-share
  priors and population variances plus 1e-9 x the largest variance.
* Random forest: bootstrap, Gini, sqrt feature subsets; "no depth limit" maps
  to MLlib's maximum depth of 30.
* Multilayer perceptron: MLlib's network (sigmoid hidden layers, softmax output),
  trained by :mod:`textsift.operators.network`.

``score`` gives every model the same output: ``prob_1`` and ``prediction``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.operators.logistic import MOST_FEATURES, NewtonLogistic
from textsift.operators.network import AveragedNetwork

MAX_TREE_DEPTH = 30
#: From so many training rows on, a few costly Newton steps take less time than hundreds of passes.
NEWTON_ROWS = 16_384
#: Every partition adds up its own statistics of every tree node, so more partitions mean more work.
FOREST_PARTITIONS = 8


@dataclass
class ModelSpec:
    """A named classifier preset; ``kind`` is logistic, naive_bayes, forest, mlp or knn."""
    name: str
    kind: str
    params: dict = field(default_factory=dict)


def make_estimator(spec: ModelSpec, n_train: int, n_features: int, features_col: str = "features",
                   label_col: str = "label_d", seed: int = 42, id_col: str = "id", shift: list[float] | None = None):
    """The preset's estimator; networks and logistic regressions deal rows by ``id_col`` and subtract ``shift``."""
    p = spec.params
    common = dict(featuresCol=features_col, labelCol=label_col)
    if spec.kind == "logistic":
        c = float(p.get("C", 1.0))
        if n_train >= NEWTON_ROWS and n_features <= MOST_FEATURES:
            return NewtonLogistic(n_features, 1.0 / c, id_col, features_col, label_col, int(p.get("max_iter", 1000)),
                                  float(p.get("tol", 1e-9)), shift)
        return LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, family="binomial",
                                  maxIter=int(p.get("max_iter", 1000)), tol=float(p.get("tol", 1e-9)),
                                  **common)
    if spec.kind == "naive_bayes":
        return NaiveBayes(modelType="gaussian", **common)
    if spec.kind == "forest":
        depth = int(p.get("max_depth") or MAX_TREE_DEPTH)
        if depth > MAX_TREE_DEPTH:
            raise ValueError(f"a forest's trees have at most {MAX_TREE_DEPTH} levels, not {depth}")
        return RandomForestClassifier(numTrees=int(p.get("trees", 100)),
                                      maxDepth=depth,
                                      featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                      seed=seed, maxBins=int(p.get("max_bins", 32)),
                                      minInstancesPerNode=1, **common)
    if spec.kind == "mlp":
        return AveragedNetwork([n_features, *p.get("hidden", (100,)), 2], id_col, features_col, label_col,
                               int(p.get("max_iter", 200)), seed, float(p.get("tol", 1e-4)), shift)
    raise ValueError(f"no MLlib estimator for model kind {spec.kind!r}")


def in_fixed_layout(rows: DataFrame, id_col: str) -> DataFrame:
    """The rows in an order and partitions that don't depend on the cluster.

    A forest's trees draw their rows by partition and place, so this makes its scores repeatable.
    """
    return rows.repartition(FOREST_PARTITIONS, id_col).sortWithinPartitions(id_col)


def with_double_label(df: DataFrame, label: str = "label", out: str = "label_d") -> DataFrame:
    return df.withColumn(out, F.col(label).cast("double"))


def score(model, df: DataFrame, id_cols: list[str], kind: str) -> DataFrame:
    """``id_cols + (prob_1, prediction)`` from any fitted MLlib classifier.

    ``prediction`` is 1 exactly when ``prob_1 > 0.5``; for naive Bayes it is
    1 exactly when the class-1 log score exceeds the class-0 one.
    """
    out = model.transform(df)
    prob = vector_to_array("probability")
    if kind == "naive_bayes":
        raw = vector_to_array("rawPrediction")
        pred = (raw[1] > raw[0]).cast("int")
    else:
        pred = (prob[1] > 0.5).cast("int")
    return out.select(*id_cols, prob[1].alias("prob_1"), pred.alias("prediction"))
