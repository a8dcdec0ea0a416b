"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.materialize import materialize


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-link neighbours of every node to the smallest node around it.

    With ``larger_only`` the neighbours above the node move (the large star),
    otherwise the node and those below it do (the small star).
    """
    both = edges.select("a", "b")
    if larger_only:
        both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # In an edge (a, b) of the small star, b is below a.
    smallest = both.groupBy("a").agg(F.min("b").alias("least"))
    if larger_only:
        smallest = smallest.select("a", F.least("a", "least").alias("least"))
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (a, b) with the smallest node it reaches.

    Returns (node, component) for the nodes that some edge joins to another one.
    Large and small stars alternate until every node hangs on its component's
    smallest one; the number of passes grows with the logarithm of the longest
    chain. Each pass is written to the shared checkpoint folder, so neither
    lineage nor a lost executor makes earlier passes run again.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "components")
    digest = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = edges.agg(*digest).first()
    while before[0]:
        edges = materialize(
            _towards_smallest(_towards_smallest(edges, larger_only=True), larger_only=False), "components")
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
