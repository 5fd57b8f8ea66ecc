"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualivault.llm.frames import keep


def shuffled(node: Column) -> Column:
    """A permutation of the 64-bit numbers, so that a node's rank says nothing about its place."""
    for left, right in ((13, 7), (29, 9)):
        node = node.bitwiseXOR(F.shiftleft(node, left))
        node = node.bitwiseXOR(F.shiftrightunsigned(node, right))
        node = node.bitwiseXOR(F.shiftleft(node, 17))
    return node


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` (long) and ``root`` (long) of every node that a link with another node has.

    Nodes share a root if a path of links joins them; a root is a label without
    meaning.  Each round merges every node into its smallest neighbour, in a
    shuffled order, so the graph shrinks by a constant share and the rounds grow
    with the logarithm of its size.  A node with very many links is no group of
    its own anywhere: minima are combined before the shuffle, and the joins may
    split it.
    """
    links = keep(links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("other")).where("node <> other").distinct())
    nodes = links.select("node").union(links.select("other")).distinct().select("node", shuffled(F.col("node")).alias("at"))
    graph = links.select(shuffled(F.col("node")).alias("a"), shuffled(F.col("other")).alias("b"))
    merged = []
    while not graph.isEmpty():
        both = graph.union(graph.select(F.col("b"), F.col("a"))).toDF("a", "b")
        into = keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")))
        merged.append(into)
        graph = (graph.join(into, "a").select(F.col("into").alias("a"), "b")
                 .join(into.toDF("b", "other"), "b").select("a", F.col("other").alias("b")))
        graph = keep(graph.where("a <> b").distinct())
    for into in merged:
        nodes = (nodes.join(into.withColumnRenamed("a", "at"), "at", "left")
                 .select("node", F.coalesce("into", "at").alias("at")))
    return nodes.withColumnRenamed("at", "root")


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links between a and b, the smallest node that each is joined to."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root
