"""Connected components of graphs of any size and shape.

Edges are contracted until every node points straight at the smallest id it
can reach.  One step links each node's larger neighbours to its smallest one;
the next links its smaller neighbours to the smallest.  Both keep the
components as they are, and even a long chain needs few steps, because paths
shorten by a factor each time.  Every step is a join and an aggregation, so a
node with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.session import stored


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node of edges(a, b).

    Edges may repeat, run either way or join a node to itself; null ends are
    ignored.  Steps go on until nothing changes.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    nodes = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-nodes")
    links, before = nodes.where("a > b"), None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_smallest_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = _smallest_neighbours(large)
        small = large.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(small.union(roots).distinct(), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(links.select(F.col("a").alias("node")), "node", "left_anti")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(alone.select("node", F.col("node").alias("component")))
