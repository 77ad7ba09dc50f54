"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

The score is the inner product.  Candidates get one more coordinate that lifts all of them to the same norm,
after which a high inner product is a small distance, and a cover tree bounds it: a node's rows lie within
its covering radius, which about halves from level to level.  A search descends to the best bound first and
skips nodes that no window of scores can reach.  What is left is scored exactly, in integers.

Anchors are cut into blocks and candidates into parts.  One group holds a block and a part; it grows trees of
bounded size from the candidates as they stream in, so neither side is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.tables import store
from textsift.session import ship_package

#: Anchors of a block, rows of a tree, rows of a leaf.
BLOCK_ANCHORS, TREE_ROWS, LEAF_ROWS = 16_384, 4_096, 64
#: Candidates of a part, and the most parts: more would only multiply the results to merge.
PART_ROWS, MOST_PARTS = 8_192, 64


class CoverTree:
    """Rows of integer vectors below nested centres; ``nodes`` holds (centre, radius, first row, end, children)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        squares = (vectors ** 2).sum(1)
        self.norm = squares.max(initial=0)
        self.lifted = np.c_[vectors, np.sqrt(self.norm - squares)]
        self.order, self.nodes = [], []
        self._grow(np.arange(len(vectors)), 0)
        order = np.concatenate(self.order)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.centres = vectors[[n[0] for n in self.nodes]]
        del self.lifted, self.order

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.lifted[rows] - self.lifted[centre]) ** 2).sum(1))

    def _grow(self, rows: np.ndarray, start: int) -> int:
        """Add the node of ``rows``, whose first row is its centre, and all nodes below it."""
        distances = self._distances(rows, rows[0])
        at, radius = len(self.nodes), distances.max()
        self.nodes.append(None)
        children = []
        for part in self._cover(rows, distances, radius / 2) if len(rows) > LEAF_ROWS else []:
            children.append(self._grow(part, start + sum(self.nodes[c][3] - self.nodes[c][2] for c in children)))
        if not children:
            self.order.append(rows)
        self.nodes[at] = (rows[0], radius, start, start + len(rows), children)
        return at

    def _cover(self, rows: np.ndarray, distances: np.ndarray, radius: float) -> list[np.ndarray]:
        """The rows by centres that are further than ``radius`` from each other and cover all within it.

        Empty where the centres would be too many to save work: then all rows are one leaf.
        """
        parts = []
        while len(rows):
            if 8 * len(parts) > len(distances) or not radius:
                return []
            near = (distances if not parts else self._distances(rows, rows[0])) <= radius
            parts.append(rows[near])
            rows = rows[~near]
        return parts

    def search(self, query: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], most: int,
               best: list[list[tuple[int, int]]]) -> None:
        """Add to ``best``, for each window of scores, its ``most`` highest as (-score, id), ties by id.

        ``wanted`` marks the tree's rows that count.  What ``best`` holds already narrows the search.
        """
        total = float(query @ query + self.norm)
        slack = 1e-6 * total + 1e-6

        def reach(nodes: list[int]) -> None:
            distances = np.sqrt(np.maximum(total - 2 * (self.centres[nodes] @ query), 0))
            for n, d in zip(nodes, distances):
                radius = self.nodes[n][1]
                heappush(queue, ((max(0.0, d - radius) ** 2 - total) / 2 - slack, (total - (d + radius) ** 2) / 2 - slack, n))

        queue: list = []
        reach([0])
        while queue:
            upper, lower, node = heappop(queue)
            open_windows = [i for i, (low, high) in enumerate(windows)
                            if -upper >= low and lower <= high and (len(best[i]) < most or upper <= best[i][-1][0])]
            if not open_windows:
                continue
            _, _, start, end, children = self.nodes[node]
            if children:
                reach(children)
                continue
            scores = self.vectors[start:end] @ query
            least = min(max(windows[i][0], -best[i][-1][0] if len(best[i]) == most else windows[i][0]) for i in open_windows)
            some = np.flatnonzero(wanted[start:end] & (scores >= least))
            order = some[np.lexsort((self.ids[start:end][some], -scores[some]))]
            falling, ids = -scores[order], self.ids[start:end][order]
            for i in open_windows:
                low, high = windows[i]
                first = np.searchsorted(falling, -high)
                last = min(np.searchsorted(falling, -low, "right"), first + most)
                if last > first:
                    found = zip(falling[first:last].astype(int).tolist(), ids[first:last].tolist())
                    best[i] = sorted([*best[i], *found])[:most]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of exact floats; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best_in_windows(queries: DataFrame, rows: DataFrame, most: int, same_label: bool, width: int) -> DataFrame:
    """key, window, rank, id and score of the ``most`` best rows in each window of every query.

    ``queries`` has key, id, label, vector and ``windows``, an array of (low, high); ``rows`` has id, label and
    vector.  Only rows of the query's label count, or only those of others.  A query's own id never does.
    """
    ship_package(rows.sparkSession)
    parts = min(MOST_PARTS, rows.count() // PART_ROWS + 1)
    blocks = queries.count() // BLOCK_ANCHORS + 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(place(blocks).alias("block"), every(parts).alias("part"), F.lit(False).alias("is_row"),
                           "key", "id", "label", "vector", "windows")
    held = rows.select(every(blocks).alias("block"), place(parts).alias("part"), F.lit(True).alias("is_row"),
                       F.lit(0).cast("long").alias("key"), "id", "label", "vector",
                       F.lit(None).cast(queries.schema["windows"].dataType).alias("windows"))
    # Each group's queries come first, then its rows by label, so that most trees hold few labels.
    # The number of partitions is fixed, since adaptive execution would merge such heavy work on few bytes.
    stream = (asked.unionByName(held).repartition(blocks * parts, "block", "part")
              .sortWithinPartitions("block", "part", "is_row", "label"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, asked, waiting, n_waiting = None, [], [], 0

        def plant() -> None:
            nonlocal waiting, n_waiting
            if waiting and asked:
                held = pd.concat(waiting)
                labels = held["label"].to_numpy()
                tree = CoverTree(held["id"].to_numpy(), labels, _matrix(held["vector"], width))
                of_label = {x: tree.labels == x for x in np.unique(labels)}
                none = np.zeros(len(labels), bool)
                for key, own, label, vector, windows, best in asked:
                    wanted = of_label.get(label, none)
                    wanted = wanted & (tree.ids != own) if same_label else ~wanted
                    if wanted.any():
                        tree.search(vector, wanted, windows, most, best)
            waiting, n_waiting = [], 0

        def answers() -> pd.DataFrame:
            return pd.DataFrame([(key, i, id_, -score) for key, _, _, _, _, best in asked
                                 for i, found in enumerate(best) for score, id_ in found],
                                columns=["key", "window", "id", "score"])

        for batch in batches:
            for now, part in batch.groupby(["block", "part"], sort=False):
                if now != group:
                    plant()
                    yield answers()
                    group, asked = now, []
                queries = part[~part["is_row"]]
                for q, vector in zip(queries.itertuples(), _matrix(queries["vector"], width)):
                    windows = [(w["low"], w["high"]) for w in q.windows]
                    asked.append((q.key, q.id, q.label, vector, windows, [[] for _ in windows]))
                part = part.loc[part["is_row"], ["id", "label", "vector"]]
                while len(part):
                    room = TREE_ROWS - n_waiting
                    waiting.append(part[:room])
                    n_waiting += len(part[:room])
                    part = part[room:]
                    if n_waiting == TREE_ROWS:
                        plant()
        plant()
        yield answers()

    found = stream.mapInPandas(search, "key long, window int, id long, score long")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))), 1, most)
    return (found.groupBy("key", "window").agg(best.alias("best"))
            .select("key", "window", F.posexplode("best").alias("rank", "b"))
            .select("key", "window", (F.col("rank") + 1).alias("rank"), "b.id", "b.score"))


def mine(vectors: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         most_percent: int = 100, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for every anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; ``anchors`` says which of its rows are anchors.  Components
    become ``floor(scale * x)``.  An anchor's positives are the best rows of its label, their negatives the
    best rows of other labels whose score is between two shares of the positive's.  Higher scores come first,
    then smaller ids.

    Rows without a label or an id take no part, nor do null vectors and those with a null or infinite
    component or one that is no number.  Shorter vectors end in zeros.  Repeated rows are candidates of their
    own, but equal anchors are one.  An empty table gives an empty result.  Scores must fit 53 bits.
    """
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = store(vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
                 .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
                 .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), "_anchor",
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")),
                 "vectors")
    width, largest = rows.agg(F.max(F.size("vector")), F.max(F.greatest(
        F.abs(F.array_max("vector").cast("long")), F.abs(F.array_min("vector").cast("long"))))).first()
    if (width or 0) * (largest or 0) ** 2 >= 2 ** 52:
        raise ValueError("vector components are too large for exact scores; use a smaller scale")
    queries = store(rows.filter("_anchor").select(F.xxhash64("id", "label", "vector").alias("key"), "id", "label", "vector")
                    .dropDuplicates(["key"]), "anchors")
    rows = rows.drop("_anchor")
    anything = F.array(F.struct(F.lit(-2 ** 62).alias("low"), F.lit(2 ** 62).alias("high")))
    near = store(best_in_windows(queries.withColumn("windows", anything), rows, positives, True, width or 1)
                 .select("key", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives with equal scores share a window; below zero no score lies between the two shares.
    windows = (near.filter("positive_score >= 0").groupBy("key")
               .agg(F.sort_array(F.collect_set("positive_score")).alias("scores")))
    windows = store(windows.select("key", "scores", F.transform("scores", lambda s: F.struct(
        F.ceil(s * least_percent / 100).alias("low"), F.floor(s * most_percent / 100).alias("high"))).alias("windows")),
        "score-windows")
    far = best_in_windows(queries.join(windows.drop("scores"), "key"), rows, negatives, False, width or 1)
    of_score = windows.select("key", F.posexplode("scores").alias("window", "positive_score"))
    return (near.join(of_score, ["key", "positive_score"]).join(far, ["key", "window"])
            .join(queries.select("key", F.col("id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
