"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.stored import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (a, b) the smallest node it can reach, as (node, component).

    Every round links each node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until every component is
    a star around its smallest node.  That takes about as many rounds as the
    logarithm of the longest chain.  A node with many neighbours costs a
    partial aggregate and a join, never a task of its own.  Each round is
    stored in the shared folder, so a lost executor costs no earlier round.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.union(low.select("a", "low")).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    # In a star, every node but the smallest has one edge.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
