"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.session import stage


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; a component is named by its smallest node.

    Each step hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it sees, which leaves stars after a number of steps that grows
    with the logarithm of the longest path. Minima are aggregated before each
    shuffle and no group is gathered, so a node may have any number of links. All
    joins are merge joins: files of links are so compact that Spark would broadcast
    millions of them.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    pairs = stage(pairs, "links")
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _smallest(large)
        small = (large.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        small = stage(small, "links")
        # Unchanged links are stars already.
        if small.count() == pairs.count() and small.join(pairs.hint("merge"), ["u", "v"], "left_anti").isEmpty():
            break
        pairs = small
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
