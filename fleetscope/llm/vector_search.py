"""Nearest neighbours by largest inner product, from vantage-point trees.

All vectors are dealt into shards of bounded size, and each shard becomes one
tree. Every vector gets one more component, which brings all of a shard to one
length; then the largest inner product is the smallest distance, and the triangle
inequality holds. A query skips a branch if the branch lies further away than the
query's worst neighbour so far. ``relax`` multiplies the branch's distance in this
test: above one, more is skipped; at one, the search is exact.

All queries of a block walk a shard's tree together, so each step is one
matrix product.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.blocks import compare_blocks
from fleetscope.llm.vectors import matrix, usable
from fleetscope.session import WorkTables

SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
LEAF_ROWS = 128
#: Measured recall of the 20 nearest: see tests.
RELAX = 1.2


class VantageTree:
    """A tree over distinct vectors; each keeps the ids of its rows, smallest first, up to ``ids`` of them."""

    def __init__(self, vec_ids: np.ndarray, rows: np.ndarray, ids: int):
        order = np.argsort(vec_ids, kind="stable")
        points, owner = np.unique(rows[order], axis=0, return_inverse=True)
        owner = owner.reshape(-1)
        by_point = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[by_point], np.arange(len(points) + 1))
        self.ids = [vec_ids[order[by_point[a:min(b, a + ids)]]] for a, b in zip(starts[:-1], starts[1:])]
        self.points, self.least = points, np.array([ids[0] for ids in self.ids])
        squares = (points * points).sum(axis=1)
        self.square = squares.max()
        full = np.column_stack([points, np.sqrt(self.square - squares)])
        self.nodes: list[tuple] = []
        self.root = self._build(full, np.arange(len(points)))

    def _build(self, full: np.ndarray, members: np.ndarray) -> int:
        if len(members) <= LEAF_ROWS:
            self.nodes.append((members,))
            return len(self.nodes) - 1
        # The point furthest from the middle sees the others at the most different distances.
        centre = full[members].mean(axis=0)
        vantage = full[members[((full[members] - centre) ** 2).sum(axis=1).argmax()]]
        distance = np.sqrt(((full[members] - vantage) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        middle = len(order) // 2
        inner, outer = order[:middle], order[middle:]
        node = (vantage, distance[inner[-1]], distance[outer[0]], self._build(full, members[inner]), self._build(full, members[outer]))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def nearest(self, queries: np.ndarray, count: int, relax: float) -> np.ndarray:
        """Indexes of the ``count`` nearest points of each query (-1 where there are fewer), ties to the smaller first id.

        Matrix products round differently from place to place, so they only tell which
        points may be near enough. Those are ranked by ``inner_products``.
        """
        best = np.full((len(queries), count), -np.inf)
        found = np.full((len(queries), count), -1)
        lengths = (queries * queries).sum(axis=1) + self.square

        slack = 1e-10 * np.sqrt((queries * queries).sum(axis=1) * self.square)

        def visit(members: np.ndarray, who: np.ndarray) -> None:
            row, column = np.nonzero(queries[who] @ self.points[members].T >= (best[who].min(axis=1) - slack[who])[:, None])
            owner, point = who[row], members[column]
            who = np.unique(owner)
            score = np.concatenate([best[who].reshape(-1), inner_products(queries[owner], self.points[point])])
            owner, point = np.concatenate([np.repeat(who, count), owner]), np.concatenate([found[who].reshape(-1), point])
            order = np.lexsort((self.least[point], -score, owner))
            starts = np.searchsorted(owner[order], who)
            kept = order[(starts[:, None] + np.arange(count)).reshape(-1)]
            best[who], found[who] = score[kept].reshape(-1, count), point[kept].reshape(-1, count)

        def away(node: tuple, who: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(lengths[who] - 2 * queries[who] @ node[0][:-1], 0))

        def descend(at: int, who: np.ndarray) -> None:
            node = self.nodes[at]
            if len(node) == 1:
                home[who] = at
                visit(node[0], who)
                return
            near = away(node, who) <= (node[1] + node[2]) / 2
            for side, part in ((node[3], who[near]), (node[4], who[~near])):
                if len(part):
                    descend(side, part)

        def search(at: int, who: np.ndarray) -> None:
            node = self.nodes[at]
            if len(node) == 1:
                who = who[home[who] != at]
                if len(who):
                    visit(node[0], who)
                return
            distance = away(node, who)
            for side, gap in ((node[3], distance - node[1]), (node[4], node[2] - distance)):
                reach = np.sqrt(np.maximum(lengths[who] - 2 * best[who].min(axis=1), 0))
                part = who[relax * gap <= reach + 1e-7 * np.sqrt(lengths[who])]
                if len(part):
                    search(side, part)

        home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        descend(self.root, everyone)  # a first set of neighbours, so that the walk can skip early
        search(self.root, everyone)
        return found


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products, summed in component order, so equal rows give equal results anywhere."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def _plant(count: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(rows["vec_id"].to_numpy(), matrix(rows["embedding"]), count + 1)
        return pd.DataFrame({"size": [len(rows["embedding"].iloc[0])], "shard": [rows["shard"].iloc[0]], "tree": [pickle.dumps(tree)]})

    return run


def _search(count: int, relax: float):
    def run(trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for blob in trees["tree"] if len(queries) else ():
            tree, rows, ids = pickle.loads(blob), matrix(queries["embedding"]), queries["vec_id"].to_numpy()
            found = tree.nearest(rows, count + 1, relax)
            who, place = np.nonzero(found >= 0)
            points = found[who, place]
            scores = inner_products(rows[who], tree.points[points])
            times = np.array([len(tree.ids[p]) for p in points], dtype=int)
            part = pd.DataFrame({"query_id": np.repeat(ids[who], times), "vec_id": np.concatenate([tree.ids[p] for p in points]), "score": np.repeat(scores, times)})
            part = part[part["query_id"] != part["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            parts.append(part.groupby("query_id").head(count))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, relax: float = RELAX) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each row of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score (the inner product in double
    precision), nearest first, ties to the smaller vec_id. A query is never its
    own neighbour. Vectors that are null, zero, or hold null or non-finite
    components take no part, on either side; vectors of different length never
    meet. With fewer candidates than ``count``, all are returned. An empty side
    gives an empty result.
    """
    tables = WorkTables(vectors.sparkSession, "nearest-vectors")

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).withColumn("size", F.size("embedding"))

    rows, asked = clean(vectors), clean(queries)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    trees = tables.save(dealt.groupBy("size", "shard").applyInPandas(_plant(count), "size int, shard int, tree binary"), "trees")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = compare_blocks(trees, asked, ["size", "shard"], ("shard", "vec_id"), QUERY_ROWS, _search(count, relax), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
