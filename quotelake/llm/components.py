"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.joins import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reached.

    In each round every node joins the neighbour with the smallest hash, and
    links are rewritten between the survivors, until none is left. Hash order
    keeps long chains from costing one round per step. Every round aggregates
    before it shuffles, so a node with very many links stays cheap. Links with
    a null end and loops add nothing.
    """
    live = saved(links.select("a", "b").where("a <> b").distinct())
    joined = None
    while not live.isEmpty():
        ends = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
        to = saved(ends.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("node"), F.least("best", F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("node"))).node.alias("root")
        ))
        if joined is None:
            joined = to
        else:
            step = to.select(F.col("node").alias("root"), F.col("root").alias("next"))
            joined = joined.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        left = to.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = to.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        live = saved(
            live.join(left, "a").join(right, "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        )
    if joined is None:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    joined = saved(joined)
    smallest = joined.groupBy("root").agg(F.min("node").alias("component"))
    return joined.join(smallest, "root").select("node", "component")
