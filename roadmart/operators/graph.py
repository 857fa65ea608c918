"""Connected components of an undirected graph held as a table of links.

Every round moves each node's links to the smallest node around it, first
those to larger neighbours, then those to smaller ones ("large star, small
star").  Chains halve with each round, so the number of rounds grows with the
logarithm of the longest chain.  The result is a star around the smallest node
of every component.  Each round is written to the shared folder, so a lost
executor only repeats the current one, and no link is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_least"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "_least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("_least")).select(F.col("b").alias("a"), "_least")
    return moved.union(least.select("a", "_least")).distinct().withColumnRenamed("_least", "b")


def component_labels(links: DataFrame) -> DataFrame:
    """Name the component of every node in ``links`` (columns ``a`` and ``b``).

    Nodes are of any type that Spark can order.  Links to nulls and from a
    node to itself are ignored.  Returns one row per linked node: ``node`` and
    ``component``, the smallest node of its component.
    """
    links = stored(links.select("a", "b").where(F.col("a") != F.col("b")))
    state = None
    while True:
        links = stored(_small_star(_large_star(links)))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
