"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """(node, root) after linking every node's neighbours, and itself, to the smallest among them."""
    both = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("smallest"))
    linked = both.join(smallest, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
    return linked.union(smallest.select("node", F.col("smallest").alias("root"))).filter("node > root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for every node of `links` (columns x, y)
    that isn't itself the smallest.

    Each round links all neighbours of a node to the smallest one, until nothing changes; the
    number of rounds grows with the logarithm of a component's width.
    """
    edges = links.filter("x != y").select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("root")).distinct()
    before = None
    while True:
        edges = materialize(_towards_smallest(edges), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
