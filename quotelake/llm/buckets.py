"""Finding all linked pairs that share a bucket, without listing the pairs of one group of copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.joins import broadcast_if_small

PIVOTS = 3


def link_in_buckets(postings: DataFrame, marks: DataFrame, near: Column, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` of every node that some bucket links to another.

    ``postings(bucket, node)`` puts nodes into buckets. ``marks`` has one row
    per ``node`` with a few short columns. ``near`` is a cheap condition that
    every true link meets; it reads the marks of both ends, whose names end in
    ``a`` and ``b``. ``links`` gets the pairs ``(a, b)`` of nodes that meet it,
    ``a < b``, and returns the true ones.

    First every node is compared with a few pivots: the nodes of its buckets
    that come first in 3 orders. That joins up most groups of copies, at a cost
    that grows with the nodes only. Then only pairs whose nodes are still
    in different components are compared. A pair left out lies in one component
    already, so the components are those of all true pairs. ``near`` is tested
    while a bucket's nodes meet, so that unlike pairs are never stored.
    """
    # Dealt out once: the aggregation and the join below both use this exchange.
    postings = postings.repartition("bucket")
    pivots = [f"pivot{k}" for k in range(PIVOTS)]
    foremost = lambda c, k: F.min_by(c, F.xxhash64(c, F.lit(k))).alias(pivots[k])
    lists = postings.groupBy("bucket").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), *(foremost("node", k) for k in range(PIVOTS))
    ).where("low < high")
    shared = postings.join(lists.select("bucket", *pivots), "bucket").checkpoint()
    foremost_of_all = shared.groupBy("node").agg(*(foremost(name, k) for k, name in enumerate(pivots)))
    first = foremost_of_all.select("node", F.explode(F.array(*pivots)).alias("pivot")).where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")
    ).distinct()
    names = [c for c in marks.columns if c != "node"]
    of = lambda end: marks.select(F.col("node").alias(end), *(F.col(c).alias(c + end) for c in names))
    first = first.join(of("a"), "a").join(of("b"), "b").where(near).select("a", "b").checkpoint()
    found = links(first).checkpoint()
    parts = connected_components(found)
    members = shared.select("bucket", "node").join(broadcast_if_small(parts), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    ).distinct()
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = members.join(mixed.select("bucket"), "bucket").join(marks, "node").repartition("bucket").checkpoint()
    # Nodes outside the largest component of a bucket meet all others; those inside need not meet each other.
    largest = members.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    side = lambda end: members.select("bucket", *(F.col(c).alias(c + end) for c in ["component", *names]), F.col("node").alias(end))
    outside = side("a").join(largest, "bucket").where("componenta <> largest")
    rest = (
        outside.join(side("b"), "bucket").where("componenta <> componentb and (componentb = largest or a < b)").where(near)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    return connected_components(found.unionByName(links(rest)))
