"""Connected components of a link table, without gathering it anywhere.

Each partition first reduces its links to a forest by union-find. The rest is
done by alternating two rules on the whole table until nothing changes: attach
every larger neighbour of a node to the node's smallest neighbour, then attach
every smaller neighbour to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import WorkTables


def forest(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Smallest id of each node's group, for all nodes that ``pairs`` link."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def _local_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for links in batches:
        roots = forest(zip(links["a"].tolist(), links["b"].tolist()))
        pairs = [(x, r) for x, r in roots.items() if x != r]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _attach(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a > b) after one rule; a node's smallest neighbour comes from a grouped minimum."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = near.join(least, near["a"] == least["node"])
    if larger:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(edges.groupBy("a").agg(F.min("b").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b: long) that isn't the smallest of its component.

    component is the smallest id that links reach. Nodes left out are their own
    component's smallest. Links of a node with itself are ignored.
    """
    edges = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")
    edges = edges.mapInPandas(_local_forest, "a long, b long").distinct()
    before, step = None, 0
    while True:
        edges = tables.save(edges, f"edges-{step}")
        if step:
            tables.drop(f"edges-{step - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, step = now, step + 1
        edges = _attach(_attach(edges, larger=True), larger=False)
