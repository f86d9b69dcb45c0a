"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpointed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, named by its smallest member.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Each keeps the
    graph connected as before, and both shrink it to one star per component in a
    number of passes that grows with the logarithm of its size. Both are an aggregate
    that combines before the shuffle and a join that Spark can split on a hot node, so
    no task has to hold a node's neighbours. Self-links and null ends are ignored; no
    links give no rows.
    """
    edges = checkpointed(_oriented(links.select("a", "b")))
    known = _summary(edges)
    while known[0]:
        edges = checkpointed(_towards_smallest(_towards_smallest(edges, larger=True), larger=False))
        now = _summary(edges)
        if now == known:
            break
        known = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)


def _oriented(links: DataFrame) -> DataFrame:
    """Every link once, from its larger end ``a`` to its smaller end ``b``."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    if larger:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    smallest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = seen.join(smallest, "a")
    if larger:
        return _oriented(joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    own = smallest.select("a", F.col("m").alias("b"))
    return _oriented(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own))


def _summary(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())
