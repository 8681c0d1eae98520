"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoon.llm.tables import join_totals
from lagoon.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do
    not matter. Returns ``a`` (every node but the smallest of its component)
    and ``b`` (that smallest node). Each round hangs the larger neighbours of
    a node, then the smaller ones, on the node's smallest neighbour, so the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.where("a > b").distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = join_totals(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = join_totals(larger, least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(smaller.union(least).distinct())
    return edges
