"""Connected components of an edge table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.stored import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node, its lowest neighbour. The minimum folds before the shuffle, so a hub is no hot key."""
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (u, v: two columns of one sortable type).

    Returns node and root, the lowest node of its component, once per node.
    Edges may repeat, run either way or join a node to itself; a null end
    joins nothing. Every round hangs each node's higher neighbours, then its
    lower ones, under its lowest neighbour, until only stars are left. A round
    keeps the number of edges or lowers it; rounds grow with the logarithm of
    the nodes.
    """
    a, b = F.greatest("u", "v"), F.least("u", "v")
    whole = edges.where("u is not null and v is not null").select(a.alias("u"), b.alias("v")).distinct()
    at, before = stored(whole, "edges"), None
    while True:
        both = at.unionByName(at.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _lowest(both).select("u", F.least("u", "m").alias("m"))
        hung = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .unionByName(at.where("u = v")).distinct())
        low = _lowest(hung)
        at = stored(hung.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .unionByName(low.select("u", F.col("m").alias("v")))
                    .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
        now = at.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (at.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(at.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())
