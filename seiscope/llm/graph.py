"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscope.llm.common import staged


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (a, b) to the smallest of them."""
    if smaller_only:
        near = edges
    else:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if smaller_only:  # the node itself goes with its smaller neighbours
        near = near.union(least.select("a", F.col("a").alias("b")))
    else:
        near = near.where("b > a")
    return near.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Node and smallest node of its component, for every node with a link that isn't that root.

    ``edges`` holds pairs (a, b) of comparable values with a > b. Alternating large and small stars
    reach one star per component in a logarithmic number of passes; each pass is written out.
    """
    check = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges, before = staged(edges.distinct(), "links"), None
    while (now := edges.agg(*check).first()) != before and now[0]:
        before = now
        edges = staged(_stars(staged(_stars(edges, False), "links"), True), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
