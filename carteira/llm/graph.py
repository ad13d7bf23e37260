"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.stored import shuffled, stored


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest node among them and itself.

    ``upward`` moves the neighbours above a node, else the node itself and those below it.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    if upward:
        moved = both.where("b > a").join(shuffled(smallest), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        down = both.where("b < a")
        moved = down.join(shuffled(smallest), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(smallest.where("least < a").select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph.

    ``links`` has two long columns a and b. Returns ``node``, ``component``: the smallest node
    reachable, for every node with a link to another. Links to itself, repeated links and
    either direction are fine; rows with a null count as no link. Every step joins links with
    per-node minima, so no node's neighbours have to fit into one task. The number of steps
    grows with the logarithm of the longest chain.
    """
    links = links.select("a", "b").where("a != b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        links = stored(_stars(stored(_stars(links, upward=True)), upward=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
