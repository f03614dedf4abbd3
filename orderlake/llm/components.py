"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each round hangs all neighbours of a node below the smallest of them, then
    below that node's own parent, so paths shrink by half or more.  Links never
    outnumber those given.  Every round is written to shared storage.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
                   .distinct(), "links")
    while True:
        least = stored(edges.groupBy("node").agg(F.min("parent").alias("root"), F.count(F.lit(1)).alias("parents")), "roots")
        above = least.select(F.col("node").alias("parent"), "root")
        if least.where("parents > 1").isEmpty() and edges.join(above, "parent", "left_semi").isEmpty():
            return edges.select("node", F.col("parent").alias("component"))
        hung = edges.join(least, "node").select(F.explode(F.array(
            F.struct("node", "root"), F.struct(F.col("parent").alias("node"), "root"))).alias("e")).select(
            "e.node", F.col("e.root").alias("parent")).where("node <> parent").distinct()
        edges = stored(hung.join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
                       .distinct(), "links")
