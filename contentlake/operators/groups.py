"""Groups of nodes that links connect, directly or over others.

Links are rewired round by round: first every node hands its larger
neighbours over to its smallest one, then its smaller neighbours. Nothing that
was connected comes apart, and every group turns into a star around its
smallest node. The number of rounds grows with the logarithm of the longest
chain, however its nodes are numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``) the smallest node of its group: ``node, group``.

    Nodes may have any type that can be ordered. A node linked to itself only
    is a group of its own; links with NULL are left out.
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    # Kept as (larger, smaller); equal ends tell that the node is there.
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = _content(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where(F.col("v") >= F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = _content(edges)
        if now == seen:
            break
        seen = now
    return (edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("group"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("group")).distinct()).distinct())


def _content(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes, to see whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
