"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import keep


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``least``, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (a, b).

    Alternates two steps that hang a node's larger, then its smaller neighbours on the
    smallest one.  Both keep the components, and they end in one star each.  Every
    round's edges are at most as many as before and are written to the shared folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = keep(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        hung = _nearest(larger)
        smaller = hung.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            hung.select("u", F.col("least").alias("v")))
        links = keep(smaller.where("u <> v").distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
