"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medroute.llm.storage import saved


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node around it.

    The large star moves a node's larger neighbours, the small star the
    smaller ones and the node itself.  Minima are aggregates with partial
    sums, and the join back is one that Spark can split where a node has a
    large share of all links.
    """
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.filter("b > a") if large else links
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates large and small stars until nothing changes, which takes a
    number of rounds that grows with the logarithm of the longest chain.
    Links with a null end and links of a node to itself are ignored.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct())
    state = None
    while True:
        links = saved(_stars(_stars(links, large=True), large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
