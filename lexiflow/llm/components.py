"""Distributed union-find over links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Returns ``node`` and
    ``root`` for every node that is not itself the smallest of its component.

    Alternates two steps until nothing changes: every larger neighbour of a node is linked
    to the node's smallest neighbour, then every smaller one.  Each step only needs minima
    per node, so a node with very many links is never gathered in one place, and the number
    of repetitions grows with the logarithm of the number of nodes.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        least = (edges.select(F.col("v").alias("n"), F.col("v").alias("m"))
                 .union(edges.select(F.col("u").alias("n"), F.col("v").alias("m")))
                 .groupBy("n").agg(F.min("m").alias("m")))
        larger = (edges.join(least, edges.v == least.n)
                  .select("u", F.col("m").alias("v")))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .union(lowest.select("u", F.col("m").alias("v"))))
        edges = cut_lineage(smaller.distinct())
