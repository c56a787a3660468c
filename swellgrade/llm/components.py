"""Connected components of a link table, as Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellgrade.sources.sinks import keep


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that `links` (a, b) joins to another; root is the component's smallest node.

    Alternates the large-star and small-star steps, which keep components and
    turn each into a star around its smallest node in a number of rounds that
    grows with the logarithm of the longest chain. Each round is stored, so
    lineage stays short. Links with a null end, self-links and repeats change
    nothing.
    """
    edges = keep(_ordered(links.select("a", "b")), "links")
    while True:
        # Large star: every larger neighbour of a node is tied to the smallest one.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Small star: a node and its smaller neighbours are tied to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = keep(_ordered(small), "links")
        # A star forest: no node is both a centre and a leaf, and each leaf has one centre.
        leaves, nodes = edges.agg(F.count("a"), F.count_distinct("a")).first()
        if leaves == nodes and edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
