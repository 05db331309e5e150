"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.workspace import Workspace


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node's lower neighbours, and the node, on the lowest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    joined = edges.join(least, "a")
    return joined.select(
        F.explode(
            F.array(
                F.struct("a", F.col("root").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
            )
        ).alias("e")
    ).select("e.a", "e.b").where("a > b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's higher neighbours on the lowest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    joined = both.join(least, "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _hangs_on_roots(edges: DataFrame) -> bool:
    """Whether every node is either a root or has one edge, which leads to a root."""
    nodes = edges.select("a").union(edges.select("b").distinct())
    return nodes.groupBy("a").count().where("count > 1").isEmpty()


def components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Rows (node, component) for each node with an edge; a component is its least node.

    ``edges`` has columns a and b. Each pass replaces the edges by ones that
    lead closer to the least node of the component, until all nodes hang on it
    directly; that takes about the logarithm of the longest path. Joins and
    partial aggregation only, so a hub with very many edges is no single task.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = work.keep(edges.distinct(), f"{name}-0")
    step = 0
    while not _hangs_on_roots(edges):
        step += 1
        edges = work.keep(_small_star(_large_star(edges)), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
    children = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return children.union(roots)
