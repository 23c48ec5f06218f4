"""Connected components of a link table, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has two columns, a and b, of comparable ids; direction, repeats and self-links don't
    matter. Every round points each node's neighbours at the smallest one among them, first
    the larger neighbours and then the smaller ones, until all point at their root. Rounds grow
    with the logarithm of the longest chain, and the table never grows.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = checkpointed(links.where("node > root").distinct())
    before = None
    while (state := fingerprint(links)) != before:
        before = state
        links = checkpointed(small_star(large_star(links)))
    return links


def fingerprint(links: DataFrame) -> tuple:
    """Tells whether two rounds ended with the same links."""
    bits = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.sum(bits % 1_000_000_007), F.bit_xor(bits)).first())


def large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
    moved = both.join(least, "node").where("other > node")
    return moved.select(F.col("other").alias("node"), "root").distinct()


def small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()
