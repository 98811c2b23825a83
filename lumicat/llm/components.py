"""Connected components of large link tables, and of small ones in a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from lumicat.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, two long columns:
    ``root`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are re-linked to its smallest neighbour. Each step
    is a grouping and a join, and every link is kept as at most one row, so a
    node with very many links is never gathered in one task.
    """
    edges = written(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _relink(both, F.col("b") > F.col("a"))
        edges = _relink(edges, F.lit(True))
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _relink(edges: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of every ``a``, and ``a`` itself, to the
    smallest node among them."""
    lowest = written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
    moved = edges.filter(which).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.select("a", F.col("low").alias("b"))
    return written(moved.unionByName(own).filter("a <> b").distinct(), "links")


class Forest:
    """Union-find over positions 0..n-1 that returns only the links that join
    two trees, so that any number of links leaves fewer than n."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        """Take links between positions; return those needed to connect them."""
        a, b = self.label[left], self.label[right]
        apart = a != b
        if not apart.any():
            return []
        pairs = np.unique(np.stack([np.minimum(a, b)[apart], np.maximum(a, b)[apart]]), axis=1)
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        used = []
        for x, y in pairs.T.tolist():
            p, q = top(x), top(y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                used.append((x, y))
        moved = np.arange(len(self.label))
        for x in parent:
            moved[x] = top(x)
        self.label = moved[self.label]
        return used
