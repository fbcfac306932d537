"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two long columns, ``a`` and ``b``; repeated links, links in
    either direction and links of a node to itself are allowed.  Nodes without
    a link to another node are not returned.

    Every round points each node's larger neighbours, then its smaller ones, to
    the smallest of them, until all nodes point at their component's smallest.
    The rounds grow with the logarithm of the longest chain.  Only the two
    node ids of a link are ever shuffled, and smallest neighbours are found by
    partial aggregation, so a node with very many links is no obstacle.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of each node join its smallest neighbour, or the node itself if that is smaller.
        smallest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = saved(larger, "links")
        # Each node and its smaller neighbours join the smallest of them.
        smallest = saved(larger.groupBy("a").agg(F.min("b").alias("least")), "smallest")
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = saved(smaller.union(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
