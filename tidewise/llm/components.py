"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and itself.

    ``larger``: only the neighbours above the node move; else the node and its
    smaller neighbours do. Both keep the components as they are. A node with very
    many neighbours is one row of the aggregate, and its join partition can be split.
    """
    if larger:
        links = links.union(links.select("b", "a"))
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = links.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Repeats two linking steps until every node points straight at its component's
    smallest node; the number of steps grows with the logarithm of the longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links)
    while True:
        links = stored(_star(_star(links, larger=True), larger=False))
        # Done when no node has two parents and no parent has a parent.
        state = links.groupBy("a").agg(F.count("b").alias("parents"))
        chained = links.select("b").distinct().join(links.select(F.col("a").alias("b")), "b", "left_semi")
        if state.where("parents > 1").isEmpty() and chained.isEmpty():
            break
    tops = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
