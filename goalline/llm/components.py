"""Connected components of a link table, by alternating star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.storage import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around them: the large step moves neighbours
    above a node, the small step those below it and the node itself."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u").where("v > u" if large else "v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.union(least.select("u", "m"))
    return moved.where("a != b").distinct()


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node points at one other node that points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.expr("up > 1 or up > 0 and down > 0"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Node and smallest node reachable from it, for every node of `links` (a, b: long)
    that is not the smallest of its component.

    Each step costs two joins on the links; their number grows with the logarithm of
    the longest chain. Minima combine before the shuffle, so a node with very many links
    is no hot spot.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_flat(edges):
        edges = materialize(_stars(_stars(edges, large=True), large=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
