"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calorix.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Alternates two contractions: every node ties its larger neighbours, then its smaller ones, to the
    smallest node it knows. Components become stars in a number of rounds that grows with the
    logarithm of their size. Minima are aggregated before the shuffle, and no node's neighbours are
    gathered, so a component may span most of the graph.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        known = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        upper = both.where("b > a").join(known, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = upper.groupBy("a").agg(F.min("b").alias("least"))
        lower = upper.join(known, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = lower.union(known).distinct().checkpoint()
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
