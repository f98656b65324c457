"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE = "u long, v long"

# Ship this module's helpers with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnionFind:
    """Disjoint sets of integers; the smallest member stands for its set."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def stars(self) -> pd.DataFrame:
        """One edge from each member to its set's smallest member."""
        pairs = [(x, self.find(x)) for x in list(self.parent)]
        pairs = np.array([p for p in pairs if p[0] != p[1]], np.int64).reshape(-1, 2)
        return pd.DataFrame({"u": pairs[:, 0], "v": pairs[:, 1]})


def _shrink(batches: Iterator[pd.DataFrame], most: int = 500_000) -> Iterator[pd.DataFrame]:
    """Replace the edges of a partition by one star per set they join.

    The sets seen so far are written out and forgotten at ``most`` nodes, so a
    partition of any size fits in memory; the rounds that follow join them up.
    """
    sets, piece = UnionFind(), 0
    for batch in batches:
        for a, b in zip(batch["u"].tolist(), batch["v"].tolist()):
            sets.union(a, b)
        if len(sets.parent) > most:
            yield sets.stars().assign(piece=piece)
            sets, piece = UnionFind(), piece + 1
    yield sets.stars().assign(piece=piece)


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node next to it.

    With ``larger_only`` the neighbours above the node move, else the node and
    those below it. A node with very many neighbours costs one partial minimum
    per task and a join whose large partitions Spark can split.
    """
    if larger_only:
        near = edges.union(edges.select("v", "u")).toDF("node", "next")
    else:
        near = edges.toDF("node", "next")
    least = near.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = near.join(least, "node")
    if larger_only:
        moved = joined.filter("next > node").select("next", "least")
    else:
        moved = joined.select("next", "least").union(least.select("node", "least"))
    return moved.toDF("u", "v").filter("u <> v").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; the component is its smallest node.

    Each task first joins its own edges by union-find. Then nodes are moved to
    ever smaller neighbours until every component is a star; the number of
    passes grows with the logarithm of the longest chain. Every pass is written
    below ``folder`` on shared storage, so a lost executor costs only one pass.
    Rows with a NULL end and self-loops join nothing.
    """
    spark = edges.sparkSession
    edges = edges.toDF("u", "v").filter("u <> v").mapInPandas(_shrink, f"{EDGE}, piece long")
    piece = F.struct(F.spark_partition_id().alias("task"), "piece")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), piece.alias("piece"))
    edges.write.parquet(f"{folder}/joined")
    edges = spark.read.parquet(f"{folder}/joined")
    # Edges that were all joined together need no further pass.
    whole = edges.agg(F.min("piece").eqNullSafe(F.max("piece"))).first()[0]
    edges, seen, step = edges.drop("piece"), None, 0
    while not whole:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
        _towards_smallest(_towards_smallest(edges, True), False).write.parquet(f"{folder}/pass={step}")
        edges = spark.read.parquet(f"{folder}/pass={step}")
    return edges.toDF("node", "component").union(edges.select("v", "v").distinct())
