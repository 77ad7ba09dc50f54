"""Exact nearest neighbours without comparing all pairs.

MLlib has no such search.  Test rows are cut into blocks and training rows into parts; a group holds one of
each and streams the part past the block, so no side is gathered.  Large blocks are compared by matrix products,
whose error is bounded: they leave out rows that are certainly too far, and the others' distances are computed
from the differences.  For small blocks, every few thousand training rows become an index, which each test row
asks with the distance it has to beat:

* Sparse vectors are indexed by term.  Terms that add little to the inner product can't bring a row close
  enough by themselves, so only rows with one of the other terms are compared.  Rows that share no term are as
  far as their lengths say; the shortest come first.
* Dense vectors lie in cells around pivot vectors.  By the triangle inequality, a row is compared only if its
  distance to its pivot is near that of the test row.

Distances are Euclidean, rounded to 6 decimals; equal ones are ordered by the lower training id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.session import ship_package

#: Most test rows of a block, training rows of an index, fewest rows of a part or block that is split further, and
#: groups, as long as blocks stay below their most rows.
BLOCK_ROWS, INDEX_ROWS, PART_ROWS, MOST_GROUPS = 65_536, 4_096, 1_024, 128
#: Blocks of fewer test rows ask an index.
FEW_ROWS = 256
#: Test rows of one matrix product, values of a matrix, and values of the differences held at once.
PRODUCT_ROWS, MATRIX_VALUES, DIFFERENCE_VALUES = 1_024, 1 << 24, 1 << 20
PIVOTS = 64
#: Half a unit of the last decimal on either side: distances this close may be equal once rounded.
ROUNDING = 1e-6


class TermIndex:
    """Sparse vectors by their terms; ``compared`` counts the rows whose distance was computed."""

    def __init__(self, ids: np.ndarray, indices: list, values: list, width: int) -> None:
        self.ids, self.compared = ids, 0
        self.sizes = np.array([len(i) for i in indices])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.columns = np.concatenate([np.zeros(0, np.int64), *indices]).astype(np.int64)
        self.values = np.concatenate([np.zeros(0), *values]).astype(float)
        rows = np.repeat(np.arange(len(ids)), self.sizes)
        self.squares = np.bincount(rows, self.values ** 2, len(ids))
        self.query = np.zeros(width)

        by_term = np.argsort(self.columns, kind="stable")
        self.held_by = rows[by_term]
        self.terms, first = np.unique(self.columns[by_term], return_index=True)
        self.first = np.r_[first, len(rows)]
        self.most = np.maximum.reduceat(self.values[by_term], first) if len(first) else np.zeros(0)
        self.least = np.minimum.reduceat(self.values[by_term], first) if len(first) else np.zeros(0)
        # Rows by length, then id.  Where products can't be negative, rows of one length tie at best.
        self.by_length = np.lexsort((ids, np.round(self.squares, 12)))
        lengths = np.round(self.squares, 12)[self.by_length]
        starts = np.flatnonzero(np.r_[True, np.diff(lengths) > 0]) if len(ids) else np.zeros(0, int)
        self.place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))

    def search(self, indices: np.ndarray, values: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the ``k`` nearest within ``limit``, and their distances."""
        total = float(values @ values)
        at = np.minimum(np.searchsorted(self.terms, indices), max(len(self.terms) - 1, 0))
        known = self.terms[at] == indices if len(self.terms) else np.zeros(len(indices), bool)
        at, weights = at[known], values[known]
        adds = np.maximum(np.maximum(weights * self.most[at], weights * self.least[at]), 0)
        order = np.argsort(adds)
        # A row with none but the first ``few`` of these terms is further away than the limit.
        spare = (total + self.squares.min() - limit ** 2) / 2 * (1 - 1e-9)
        few = int(np.searchsorted(np.cumsum(adds[order]), spare)) if spare > 0 else 0
        rows = np.zeros(len(self.ids), bool)
        for t in at[order[few:]]:
            rows[self.held_by[self.first[t]:self.first[t + 1]]] = True
        if spare <= 0:
            signed = (values < 0).any() or (self.least < 0).any()
            rows[self.by_length if signed else self._shortest(total, k)] = True
        rows = np.flatnonzero(rows)
        rows = rows[np.abs(np.sqrt(self.squares[rows]) - np.sqrt(total)) <= limit]
        self.compared += len(rows)

        self.query[indices] = values
        sizes = self.sizes[rows]
        entries = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        products = np.bincount(np.repeat(np.arange(len(rows)), sizes),
                               self.query[self.columns[entries]] * self.values[entries], len(rows))
        self.query[indices] = 0
        return rows, np.sqrt(np.maximum(total + self.squares[rows] - 2 * products, 0))

    def _shortest(self, total: float, k: int) -> np.ndarray:
        """The rows that come first if no term is shared."""
        first = self.by_length[self.place < k]
        distances = np.sqrt(total + self.squares[first])
        return first[distances <= distances[min(k, len(first)) - 1] + ROUNDING]


class CellIndex:
    """Dense vectors in cells around pivots that are far from each other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors, self.compared = ids, vectors, 0
        self.to_pivot, self.cell = np.full(len(ids), np.inf), np.zeros(len(ids), int)
        pivots = []
        while len(pivots) < PIVOTS and self.to_pivot.max() > 0:
            pivots.append(int(np.argmax(self.to_pivot)))
            distances = self._distances(slice(None), vectors[pivots[-1]])
            nearer = distances < self.to_pivot
            self.to_pivot[nearer], self.cell[nearer] = distances[nearer], len(pivots) - 1
        self.pivots = vectors[pivots]

    def _distances(self, rows, vector: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - vector) ** 2).sum(1))

    def search(self, vector: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the ``k`` nearest within ``limit``, and their distances."""
        to_pivots = np.sqrt(((self.pivots - vector) ** 2).sum(1))
        near = np.flatnonzero(self.cell == np.argmin(to_pivots))
        found = self._distances(near, vector)
        if len(found) >= k:
            limit = min(limit, np.partition(found, k - 1)[k - 1] + ROUNDING)
        more = np.abs(to_pivots[self.cell] - self.to_pivot) <= limit * (1 + 1e-9) + 1e-9
        more[near] = False
        more = np.flatnonzero(more)
        self.compared += len(near) + len(more)
        return np.r_[near, more], np.r_[found, self._distances(more, vector)]


def make_index(ids: np.ndarray, indices: list, values: list, width: int) -> TermIndex | CellIndex:
    """An index of terms, or of cells where most values are given."""
    if 2 * sum(map(len, indices)) <= len(ids) * width:
        return TermIndex(ids, indices, values, width)
    return CellIndex(ids, np.stack([dense(i, v, width) for i, v in zip(indices, values)]))


def dense(indices: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(width)
    out[np.asarray(indices, np.int64)] = values
    return out


def matrix(indices: list, values: list, width: int, kind: type = np.float64) -> np.ndarray:
    """Rows of a dense matrix."""
    out = np.zeros((len(indices), width), kind)
    out[np.repeat(np.arange(len(indices)), [len(i) for i in indices]), np.concatenate(indices).astype(np.int64)] = np.concatenate(values)
    return out


def squared_lengths(values: list) -> np.ndarray:
    return np.array([float(np.dot(v, v)) for v in values])


def layout(n_test: int, n_train: int) -> tuple[int, int]:
    """Numbers of blocks of test rows and parts of training rows.

    Every test row is sent to all parts and every training row to all blocks, so the larger side gets more pieces.
    """
    parts = round((MOST_GROUPS * n_train / max(n_test, 1)) ** 0.5)
    parts = min(max(1, parts), MOST_GROUPS, n_train // PART_ROWS + 1)
    return max(n_test // BLOCK_ROWS, min(MOST_GROUPS // parts - 1, n_test // PART_ROWS)) + 1, parts


class Nearest:
    """The ``k`` nearest rows so far of a block of test rows, compared with more training rows at a time."""

    def __init__(self, indices: list, values: list, k: int, width: int) -> None:
        self.indices, self.values, self.k, self.width = indices, values, k, width
        shape = (len(indices), k)
        self.distances, self.ids, self.labels = np.full(shape, np.inf), np.zeros(shape, np.int64), np.zeros(shape, np.int64)

    def compare(self, ids: np.ndarray, labels: np.ndarray, indices: list, values: list) -> None:
        step = max(1, MATRIX_VALUES // self.width)
        for at in range(0, len(ids), step):
            some = slice(at, at + step)
            rows = indices[some], values[some]
            single, squares = matrix(*rows, self.width, np.float32).T, squared_lengths(values[some])
            # Single precision can err by this share of the product of two rows' lengths.
            terms = max(map(len, indices[some]), default=0) + 8
            for first in range(0, len(self.indices), min(PRODUCT_ROWS, step)):
                block = slice(first, first + min(PRODUCT_ROWS, step))
                self._compare_block(block, ids[some], labels[some], rows, single, squares, terms * 2.0 ** -22)

    def _compare_block(self, block: slice, ids, labels, rows, single, squares, share: float) -> None:
        asked = self.indices[block], self.values[block]
        totals = squared_lengths(asked[1])
        near = matrix(*asked, self.width, np.float32) @ single
        near *= -2
        near += squares.astype(np.float32)
        slack = share * (totals + squares.max() + 1e-30)
        limits = self.distances[block, -1].copy()
        fresh = np.isinf(limits)
        if fresh.any() and len(ids) >= self.k:
            best = np.partition(near[fresh], self.k - 1, axis=1)[:, self.k - 1]
            limits[fresh] = np.sqrt(np.maximum(best + totals[fresh] + slack[fresh], 0))
        top = (limits + ROUNDING) ** 2 - totals + slack
        test, found = np.nonzero(near <= top[:, None])
        distances = np.empty(len(test))
        step = max(1, DIFFERENCE_VALUES // self.width)
        for at in range(0, len(test), step):
            pair = slice(at, at + step)
            taken = lambda side, which: matrix(*[[part[i] for i in which] for part in side], self.width)
            distances[pair] = np.sqrt(((taken(rows, found[pair]) - taken(asked, test[pair])) ** 2).sum(1))

        every = np.repeat(np.arange(len(totals)), self.k)
        test = np.r_[every, test]
        distances = np.r_[self.distances[block].ravel(), np.round(distances, 6)]
        new_ids, new_labels = np.r_[self.ids[block].ravel(), ids[found]], np.r_[self.labels[block].ravel(), labels[found]]
        order = np.lexsort((new_ids, distances, test))
        starts = np.searchsorted(test[order], np.arange(len(totals)))
        first = order[(starts[:, None] + np.arange(self.k)).ravel()]
        for kept, new in ((self.distances, distances), (self.ids, new_ids), (self.labels, new_labels)):
            kept[block] = new[first].reshape(-1, self.k)

    def found(self, row: int) -> list[tuple[float, int, int]]:
        known = np.isfinite(self.distances[row])
        return list(zip(self.distances[row][known].tolist(), self.ids[row][known].tolist(), self.labels[row][known].tolist()))


def nearest(train: DataFrame, test: DataFrame, k: int, width: int) -> DataFrame:
    """id and ``neighbours`` of every test row: an array of up to ``k`` (distance, id, label), nearest first.

    ``train`` has ``id, label, indices, values``; ``test`` has ``id, indices, values``.  ``indices`` ascend
    below ``width``; absent ones are 0.  Without training rows, no test row is returned.
    """
    ship_package(train.sparkSession)
    blocks, parts = layout(test.count(), train.count())
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vector = [F.col("indices").cast("array<int>").alias("indices"), F.col("values").cast("array<double>").alias("values")]
    asked = test.select(place(blocks).alias("block"), every(parts).alias("part"), F.lit(False).alias("is_train"),
                        F.col("id").alias("id"), F.lit(0).alias("label"), *vector)
    held = train.select(every(blocks).alias("block"), place(parts).alias("part"), F.lit(True).alias("is_train"),
                        F.col("id").alias("id"), F.col("label").cast("int").alias("label"), *vector)
    # A fixed number of partitions: the work is heavy on few bytes, which adaptive execution would merge.
    stream = (asked.unionByName(held).repartition(blocks * parts, "block", "part")
              .sortWithinPartitions("block", "part", "is_train"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, asked, waiting, n_waiting, many = None, [], [], 0, None

        def ask() -> None:
            nonlocal waiting, n_waiting, many
            if waiting and len(asked) >= FEW_ROWS:
                rows = pd.concat(waiting)
                many = many or Nearest([i for _, i, _, _ in asked], [v for _, _, v, _ in asked], k, width)
                many.compare(rows["id"].to_numpy(), rows["label"].to_numpy(), list(rows["indices"]), list(rows["values"]))
            elif waiting and asked:
                rows = pd.concat(waiting)
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                index = make_index(ids, list(rows["indices"]), list(rows["values"]), width)
                for _, indices, values, best in asked:
                    limit = best[-1][0] + ROUNDING if len(best) == k else np.inf
                    found, distances = (index.search(indices, values, k, limit) if isinstance(index, TermIndex)
                                        else index.search(dense(indices, values, width), k, limit))
                    distances = np.round(distances, 6)
                    if len(found) > k:
                        some = distances <= np.partition(distances, k - 1)[k - 1]
                        found, distances = found[some], distances[some]
                    first = np.lexsort((ids[found], distances))[:k]
                    best += zip(distances[first].tolist(), ids[found[first]].tolist(), labels[found[first]].tolist())
                    best.sort()
                    del best[k:]
            waiting, n_waiting = [], 0

        def answers() -> pd.DataFrame:
            return pd.DataFrame([(id_, *n) for i, (id_, _, _, best) in enumerate(asked)
                                 for n in (many.found(i) if many else best)],
                                columns=["test_id", "distance", "id", "label"])

        for batch in batches:
            for now, rows in batch.groupby(["block", "part"], sort=False):
                if now != group:
                    ask()
                    yield answers()
                    group, asked, many = now, [], None
                new = rows[~rows["is_train"]]
                asked += [(i, a, v, []) for i, a, v in zip(new["id"], new["indices"], new["values"])]
                rows = rows.loc[rows["is_train"], ["id", "label", "indices", "values"]]
                while len(rows):
                    taken, rows = rows[:INDEX_ROWS - n_waiting], rows[INDEX_ROWS - n_waiting:]
                    waiting.append(taken)
                    n_waiting += len(taken)
                    if n_waiting == INDEX_ROWS:
                        ask()
        ask()
        yield answers()

    found = stream.mapInPandas(search, "test_id long, distance double, id long, label int")
    return found.groupBy(F.col("test_id").alias("id")).agg(
        F.slice(F.sort_array(F.collect_list(F.struct("distance", "id", "label"))), 1, k).alias("neighbours"))


def votes(neighbours: DataFrame, k: int) -> DataFrame:
    """``(id, votes_1, prob_1, prediction)``: neighbours of class 1, their share, and 1 if they are more than half."""
    counted = neighbours.select("id", F.size(F.filter("neighbours", lambda n: n.label == 1)).alias("votes_1"))
    return counted.select("id", "votes_1", (F.col("votes_1") / F.lit(float(k))).alias("prob_1"),
                          (F.col("votes_1") > F.lit(k / 2.0)).cast("int").alias("prediction"))


def knn_vote(train: DataFrame, test: DataFrame, k: int, width: int) -> DataFrame:
    """The vote of the ``k`` nearest training rows for every test row; a split vote goes to class 0."""
    return votes(nearest(train, test, k, width), k)


def dense_to_sparse_columns(df: DataFrame, array_col: str) -> DataFrame:
    """``indices``/``values`` columns from a dense array column (positions kept)."""
    return (df.withColumn("values", F.col(array_col).cast("array<double>"))
              .withColumn("indices", F.transform(F.col(array_col), lambda _v, i: i)))


def vector_columns(df: DataFrame, vector_col: str) -> DataFrame:
    """``indices``/``values`` columns from a vector column, sparse or dense."""
    parts = F.unwrap_udt(vector_col)
    return df.withColumn("values", parts["values"]).withColumn(
        "indices", F.coalesce(parts["indices"], F.transform("values", lambda _v, i: i)))
