"""Training of feed-forward networks on rows that stay in their partitions.

Training rows lie in shards of bounded size, dealt by their id.  In each round, every shard passes over its rows
a few times, starting from the common weights, by Adam on small batches; then the shards' weights are averaged.
So a round costs one job, and only the averaged weights reach the driver, however many rows there are.

Vectors stay sparse until their batch is due.  The result is an MLlib model: sigmoid hidden layers and a softmax
output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.operators.neighbours import vector_columns
from textsift.session import ship_package

SHARD_ROWS, BATCH_ROWS, ROUND_PASSES = 8_192, 200, 5
#: Training ends after this many rounds in which the loss fell by less than the tolerance.
IDLE_ROUNDS = 2
#: The weights are averaged in so many pieces, each by a task.
PIECES = 8
LEARNING_RATE, MEAN_DECAY, SQUARE_DECAY = 1e-3, 0.9, 0.999


def matrices(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's weights (inputs x outputs) and biases, in the order MLlib keeps them."""
    out, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        out.append((weights[at:at + n_in * n_out].reshape(n_in, n_out), weights[at + n_in * n_out:][:n_out]))
        at += (n_in + 1) * n_out
    return out


def loss_and_gradient(weights: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean log-loss of a batch and its gradient."""
    parts, gradient = matrices(weights, layers), np.empty_like(weights)
    inputs = [x]
    for w, b in parts[:-1]:
        inputs.append(0.5 * (1 + np.tanh(0.5 * (inputs[-1] @ w + b))))
    scores = inputs[-1] @ parts[-1][0] + parts[-1][1]
    scores -= scores.max(1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(1, keepdims=True))
    rows = np.arange(len(y))
    delta = np.exp(logs)
    delta[rows, y] -= 1
    delta /= len(y)
    for i, (gw, gb) in reversed(list(enumerate(matrices(gradient, layers)))):
        np.matmul(inputs[i].T, delta, out=gw)
        gb[:] = delta.sum(0)
        if i:
            delta = (delta @ parts[i][0].T) * inputs[i] * (1 - inputs[i])
    return -float(logs[rows, y].mean()), gradient


def packed_shards(train: DataFrame, id_col: str, features_col: str, label_col: str, shard_rows: int,
                  kind: type = np.float32, most_partitions: int | None = None) -> DataFrame:
    """One row per shard of about ``shard_rows`` rows, with its vectors' entries packed as ``kind``."""
    n = train.count() // shard_rows + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        joined = lambda name, kind: np.concatenate([np.zeros(0), *rows[name]]).astype(kind).tobytes()
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "labels": [rows["label"].to_numpy(np.int64).tobytes()],
                             "sizes": [rows["indices"].map(len).to_numpy(np.int64).tobytes()],
                             "columns": [joined("indices", np.int32)], "entries": [joined("values", kind)]})

    rows = vector_columns(train, features_col).select(
        F.pmod(F.xxhash64(id_col), F.lit(n)).cast("int").alias("shard"), F.col(id_col).alias("id"),
        F.col(label_col).cast("int").alias("label"), "indices", "values")
    return (rows.groupBy("shard").applyInPandas(
        pack, "shard int, labels binary, sizes binary, columns binary, entries binary")
        .repartitionByRange(min(n, most_partitions or n), "shard"))


@dataclass
class AveragedNetwork:
    """An estimator of a two-class network; ``shift`` is subtracted from every vector before it is used."""
    layers: list[int]
    id_col: str
    features_col: str = "features"
    label_col: str = "label_d"
    max_iter: int = 200
    seed: int = 42
    tol: float = 1e-4
    shift: list[float] | None = None

    def fit(self, train: DataFrame) -> MultilayerPerceptronClassificationModel:
        spark = train.sparkSession
        ship_package(spark)
        shards = packed_shards(train, self.id_col, self.features_col, self.label_col, SHARD_ROWS).persist(StorageLevel.MEMORY_AND_DISK)
        rng = np.random.default_rng(self.seed)
        weights = np.zeros(sum((i + 1) * o for i, o in zip(self.layers, self.layers[1:])), np.float32)
        for w, _ in matrices(weights, self.layers):
            w[:] = rng.uniform(-1, 1, w.shape) * np.sqrt(2 / sum(w.shape))
        # Weights, Adam's two running means, its number of steps, and the loss.
        state = np.r_[weights, np.zeros(2 * len(weights) + 2, np.float32)].astype(np.float32)
        best, idle, done = np.inf, 0, 0
        while done < self.max_iter and idle < IDLE_ROUNDS:
            passes = min(ROUND_PASSES, self.max_iter - done)
            state = self._round(shards, state, done, passes)
            done += passes
            idle = idle + 1 if state[-1] > best - self.tol else 0
            best = min(best, float(state[-1]))
        shards.unpersist()
        # Without iterations, MLlib makes a model of the weights it is given.
        rows = spark.createDataFrame([(Vectors.sparse(self.layers[0], {}), float(c)) for c in range(2)],
                                     [self.features_col, self.label_col])
        return MultilayerPerceptronClassifier(
            layers=self.layers, maxIter=0, initialWeights=Vectors.dense(state[:len(weights)].astype(float)),
            featuresCol=self.features_col, labelCol=self.label_col).fit(rows)

    def _round(self, shards: DataFrame, state: np.ndarray, done: int, passes: int) -> np.ndarray:
        """The state after some passes over every shard, averaged by their numbers of rows."""
        layers, seed = self.layers, self.seed
        shift = np.array(self.shift if self.shift is not None else 0, np.float32)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for shard in (row for batch in batches for row in batch.itertuples()):
                labels, sizes = np.frombuffer(shard.labels, np.int64), np.frombuffer(shard.sizes, np.int64)
                columns, entries = np.frombuffer(shard.columns, np.int32), np.frombuffer(shard.entries, np.float32)
                starts, own = np.cumsum(sizes) - sizes, state.copy()
                size = (len(own) - 2) // 3
                weights, mean, square = own[:size], own[size:2 * size], own[2 * size:3 * size]
                rng = np.random.default_rng([seed, done, shard.shard])
                for _ in range(passes):
                    loss, order = 0.0, rng.permutation(len(labels))
                    for rows in np.array_split(order, -(-len(order) // BATCH_ROWS)):
                        n = sizes[rows]
                        at = np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
                        x = np.zeros((len(rows), layers[0]), np.float32)
                        x[np.repeat(np.arange(len(rows)), n), columns[at]] = entries[at]
                        x -= shift
                        batch_loss, gradient = loss_and_gradient(weights, layers, x, labels[rows])
                        loss += batch_loss * len(rows) / len(labels)
                        own[-2] += 1
                        mean += (1 - MEAN_DECAY) * (gradient - mean)
                        square += (1 - SQUARE_DECAY) * (gradient * gradient - square)
                        rate = LEARNING_RATE * np.sqrt(1 - SQUARE_DECAY ** float(own[-2])) / (1 - MEAN_DECAY ** float(own[-2]))
                        weights -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-8))
                    own[-1] = loss
                yield pd.DataFrame({"piece": range(PIECES), "shard": shard.shard, "n": len(labels),
                                    "state": [p.tobytes() for p in np.array_split(own, PIECES)]})

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("shard")
            total = sum(n * np.frombuffer(s, np.float32).astype(float) for n, s in zip(rows["n"], rows["state"]))
            return pd.DataFrame({"piece": rows["piece"].iloc[:1],
                                 "state": [(total / rows["n"].sum()).astype(np.float32).tobytes()]})

        learned = shards.mapInPandas(learn, "piece int, shard int, n long, state binary")
        pieces = learned.groupBy("piece").applyInPandas(average, "piece int, state binary").collect()
        return np.concatenate([np.frombuffer(p["state"], np.float32) for p in sorted(pieces, key=lambda p: p["piece"])])
