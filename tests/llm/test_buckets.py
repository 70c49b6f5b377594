"""Nodes that share a bucket are linked without storing their unlike pairs."""

from pyspark.sql import functions as F

from quotelake.llm.buckets import link_in_buckets


def test_only_near_pairs_of_a_bucket_are_compared(spark):
    # 300 nodes share one bucket; each is near the other node with the same mark only.
    nodes = spark.range(300).select(F.col("id").alias("node"), (F.col("id") % 150).alias("m"))
    postings = nodes.select(F.lit(7).cast("long").alias("bucket"), "node")
    compared = []

    def links(pairs):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return pairs

    parts = {r.node: r.component for r in link_in_buckets(postings, nodes, F.col("ma") == F.col("mb"), links).collect()}
    assert sorted(compared) == [(k, k + 150) for k in range(150)]
    assert parts == {k: k % 150 for k in range(300)}
