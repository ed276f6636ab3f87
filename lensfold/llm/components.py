"""Connected components of a link table, by alternating star operations.

Each round first hangs every node's larger neighbours on its smallest
neighbour, then gathers its smaller neighbours there too.  Links stay a plain
table throughout: hot nodes are pre-aggregated by the ``min`` and their joins
can be split by adaptive execution.  Every round is written to the shared
checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.runtime import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for each node that a link joins to another node.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node to itself; those with a null end are ignored.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, seen = cut_lineage(edges, "links"), None
    while True:
        mark = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = mark
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(lowest).distinct(), "links")
