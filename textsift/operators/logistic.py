"""Logistic regression by Newton steps on rows that stay in their partitions.

On thousands of standardized features, first-order steps need hundreds of passes over the rows.  A Newton step uses
the curvature as well, a matrix of the feature width, and about a dozen reach the minimum.  Each costs one job: every
partition adds up loss, gradient and curvature of its rows, and only their sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame

from textsift.operators.network import packed_shards
from textsift.session import ship_package

#: Rows multiplied at once.
SHARD_ROWS = 2_048
#: The sums are added up in so many pieces, each by a task.
PIECES = 8
#: The widest vectors whose curvature is held as a matrix.
MOST_FEATURES = 8_192
#: A step is halved at most this often until it lowers the loss.
HALVINGS = 30


@dataclass
class NewtonLogistic:
    """An estimator of ``sum of log-losses + penalty / 2 |w|^2``, with an intercept that is not penalised.

    ``shift`` is subtracted from every vector while fitting, which changes the intercept only.
    """
    width: int
    penalty: float
    id_col: str
    features_col: str = "features"
    label_col: str = "label_d"
    max_iter: int = 1000
    tol: float = 1e-9
    shift: list[float] | None = None

    def fit(self, train: DataFrame) -> LogisticRegressionModel:
        spark = train.sparkSession
        ship_package(spark)
        shards = packed_shards(train, self.id_col, self.features_col, self.label_col, SHARD_ROWS, np.float64,
                               spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        at = np.zeros(self.width + 1)
        loss, gradient, curvature = self._sums(shards, at)
        for _ in range(self.max_iter):
            step = np.linalg.solve(curvature, gradient)
            gain = float(gradient @ step)
            for halved in range(HALVINGS):
                new = at - step * 0.5 ** halved
                found = self._sums(shards, new)
                if found[0] <= loss - 1e-4 * gain * 0.5 ** halved + 1e-12 * abs(loss):
                    break
            else:
                break
            at, (loss, gradient, curvature) = new, found
            if gain <= self.tol * max(loss, 1.0):
                break
        shards.unpersist()
        weights = at[:-1]
        intercept = at[-1] - (weights @ np.array(self.shift) if self.shift is not None else 0.0)
        return self._model(spark, weights, float(intercept))

    def _model(self, spark, weights: np.ndarray, intercept: float) -> LogisticRegressionModel:
        # Bounds that leave one choice, and no iterations: MLlib makes a model of these weights.
        rows = spark.createDataFrame([(Vectors.dense(np.full(self.width, float(c))), float(c)) for c in range(2)],
                                     [self.features_col, self.label_col])
        fixed, start = DenseMatrix(1, self.width, weights), Vectors.dense([intercept])
        return LogisticRegression(
            featuresCol=self.features_col, labelCol=self.label_col, family="binomial", maxIter=0, standardization=False,
            lowerBoundsOnCoefficients=fixed, upperBoundsOnCoefficients=fixed,
            lowerBoundsOnIntercepts=start, upperBoundsOnIntercepts=start).fit(rows)

    def _sums(self, shards: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at some weights, whose last one is the intercept."""
        size = self.width + 1
        shift = np.array(self.shift if self.shift is not None else 0.0)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loss, gradient, curvature = 0.0, np.zeros(size), np.zeros((size, size))
            for shard in (row for batch in batches for row in batch.itertuples()):
                labels, sizes = np.frombuffer(shard.labels, np.int64), np.frombuffer(shard.sizes, np.int64)
                columns, entries = np.frombuffer(shard.columns, np.int32), np.frombuffer(shard.entries, np.float64)
                x = np.zeros((len(labels), size))
                x[np.repeat(np.arange(len(labels)), sizes), columns] = entries
                x[:, :-1] -= shift
                x[:, -1] = 1
                margin = x @ at
                loss += float(np.logaddexp(0, np.where(labels == 1, -margin, margin)).sum())
                share = 0.5 * (1 + np.tanh(0.5 * margin))
                gradient += (share - labels) @ x
                # Rounding here can only slow the steps down, not move the minimum.
                x = (x * np.sqrt(share * (1 - share))[:, None]).astype(np.float32)
                curvature += x.T @ x
            upper = np.array_split(curvature[np.triu_indices(size)].astype(np.float32), PIECES)
            exact = np.r_[loss, gradient].tobytes()
            yield pd.DataFrame({"piece": range(PIECES), "exact": [exact, *[b""] * (PIECES - 1)],
                                "upper": [u.tobytes() for u in upper]})

        def total(rows: pd.DataFrame) -> pd.DataFrame:
            add = lambda name, kind: sum(np.frombuffer(v, kind).astype(float) for v in rows[name])
            return pd.DataFrame({"piece": rows["piece"].iloc[:1], "exact": [add("exact", np.float64).tobytes()],
                                 "upper": [add("upper", np.float32).astype(np.float32).tobytes()]})

        schema = "piece int, exact binary, upper binary"
        pieces = sorted(shards.mapInPandas(add_up, schema).groupBy("piece").applyInPandas(total, schema).collect(),
                        key=lambda p: p["piece"])
        exact = np.frombuffer(pieces[0]["exact"], np.float64)
        curvature = np.zeros((size, size))
        curvature[np.triu_indices(size)] = np.concatenate([np.frombuffer(p["upper"], np.float32) for p in pieces])
        curvature += np.triu(curvature, 1).T
        penalty = np.r_[np.full(self.width, self.penalty), 0.0]
        curvature[np.diag_indices(size)] += penalty + 1e-9
        return float(exact[0] + 0.5 * penalty @ (at * at)), exact[1:] + penalty * at, curvature
