"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqwatch.storage import materialize


def _closest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, or the node itself if that is smaller."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Node and smallest node of its component, for links ``a``, ``b`` between comparable ids.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then the node itself and its smaller ones.
    Every step keeps the components and needs only a minimum per node, which
    is combined before the shuffle. The number of rounds grows with the
    logarithm of the graph's size. Nodes without a link don't appear.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = (
            both.join(_closest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        low = _closest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = materialize(smaller.union(low.where("a <> low")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
