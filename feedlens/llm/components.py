"""Connected components of an edge table by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Nodes of undirected ``edges`` (a, b) and the smallest node of their component: node, component.

    In each round every node joins the neighbour (or itself) that comes first in a new random order, and
    edges are carried over to those. The number of nodes left falls by a constant factor on average, whatever
    the shape of the graph, so the rounds grow with the logarithm of its size.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        def order(node: Column, turn: int = len(steps)) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("at"), node.alias("node"))

        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        steps.append(stored(joined.select(F.col("a").alias("node"),
                                          F.least("best", order(F.col("a")))["node"].alias("joins")), "joins"))
        a, b = (steps[-1].select(F.col("node").alias(c), F.col("joins").alias(f"{c}_joins")) for c in "ab")
        moved = edges.join(a, "a").join(b, "b").where("a_joins != b_joins")
        edges = stored(moved.select(F.least("a_joins", "b_joins").alias("a"), F.greatest("a_joins", "b_joins").alias("b"))
                       .distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("joins"), F.col("joins").alias("_root"))
        found = stored(steps.pop().join(later, "joins", "left")
                       .select("node", F.coalesce("_root", "joins").alias("joins")), "roots")
    names = found.groupBy("joins").agg(F.min("node").alias("component"))
    return found.join(names, "joins").select("node", "component")
