"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.steps import saved

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``)
    that has an edge to another, where the component is its smallest node.

    Each round ties every node to its smallest neighbour, follows these ties to
    their end and goes on with the edges that are left between the ends. A node
    with very many edges is no bottleneck: its smallest neighbour is found before
    the shuffle, and edges are joined only with saved tables of one row per node,
    which Spark broadcasts while small and otherwise joins with split hot keys.
    """
    edges = _ordered(edges)
    groups = None
    for _ in range(MAX_ROUNDS):
        ends = _followed(saved(edges.groupBy("a").agg(F.min("b").alias("b")).toDF("node", "component")))
        groups = saved(_moved(groups, ends).union(ends)) if groups else ends
        left = edges.join(ends.toDF("a", "end_a"), "a").join(ends.toDF("b", "end_b"), "b", "left")
        edges = _ordered(left.select(F.col("end_a").alias("a"), F.coalesce("end_b", "b").alias("b")))
        if edges.isEmpty():
            return groups.union(groups.select(F.col("component").alias("node"), "component").distinct())
    raise RuntimeError(f"components didn't settle in {MAX_ROUNDS} rounds")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the larger one first."""
    return saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())


def _moved(groups: DataFrame, ties: DataFrame) -> DataFrame:
    """``groups`` with each component replaced by what ``ties`` tie it to."""
    return groups.join(ties.toDF("component", "next"), "component", "left").select(
        "node", F.coalesce("next", "component").alias("component"))


def _followed(ties: DataFrame) -> DataFrame:
    """``ties`` from each node to the last one that it leads to."""
    while not ties.join(ties.select(F.col("node").alias("component")), "component", "left_semi").isEmpty():
        ties = saved(_moved(ties, ties))
    return ties
