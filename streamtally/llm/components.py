"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for the nodes of ``links`` (``a``, ``b``).

    Every node in turn passes its smallest neighbour to its larger neighbours
    and then to its smaller ones, until all point at the smallest of their
    component.  The number of rounds grows with the logarithm of the longest
    chain; no round has more links than ``links``, and none are collected.
    """
    edges = materialize(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while True:
        # Larger neighbours of each node are linked to the smallest of its neighbourhood.
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        # Smaller neighbours, and the node itself, are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b AS a", "m AS b").where("a != b").unionByName(least.selectExpr("a", "m AS b")).distinct()
        edges = materialize(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("a AS node", "b AS component").unionByName(edges.selectExpr("b AS node", "b AS component").distinct())
        state = now
