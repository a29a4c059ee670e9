"""Connected components of a graph of 64-bit nodes.

Each round points every node at the smallest node known around it and then
follows those pointers, so distances at least halve.  Groups are only reduced
with minima and joins; no task or driver ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for each node in ``links``; a component is named
    after its smallest node.

    A large star is kept small between rounds: every link is replaced by one from
    its larger end to the smallest neighbour, and repeated links are dropped.
    """
    links = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct()
             .checkpoint())
    while True:
        # Large star: neighbours above a node are linked to the smallest one around it.
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("hi"), F.col("least").alias("lo")).distinct())
        # Small star: neighbours below a node, and the node, are linked to the smallest of them.
        below = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(below, "hi")
                 .select(F.explode(F.array(F.struct(F.col("hi").alias("hi"), F.col("least").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("l"))
                 .select("l.*").where("hi <> lo").distinct()).checkpoint()
        # Stars only: no node is linked to two others, and none that is pointed at points on.
        unsettled = small.groupBy("hi").agg(F.count("*").alias("n")).where("n > 1").select("hi").unionByName(
            small.select("hi").join(small.select(F.col("lo").alias("hi")), "hi", "left_semi"))
        links = small
        if unsettled.isEmpty():
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
