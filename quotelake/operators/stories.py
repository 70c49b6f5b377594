"""Syndicated stories: connected components of articles that share a key.

Two articles are linked when their normalised titles are equal (and not
empty) or their URLs are equal once the query string and fragment are
removed. Both are equivalence keys, so a component is found by min-label
propagation over the keys: each round, every key takes the least label of its
members and every member the least label of its keys, until nothing changes.
A label is always a URL of the same component, so each round also jumps a
label to that URL's own label (pointer jumping), which shortens long chains
geometrically instead of by one link per round. Each round is two grouped
aggregations and joins on key columns; it runs until no label changes, with
no round limit. Each round's labels are checkpointed into the cluster's
checkpoint folder, which cuts lineage and keeps finished rounds safe from
lost executors.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.urls import without_query
from quotelake.session import checkpoint_root


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark SQL has no built-in for it)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def normal_title(title: Column) -> Column:
    """Lower case, NFKC, site tail after the last ' | ' removed, non-alphanumerics to spaces."""
    t = F.lower(nfkc(F.coalesce(title, F.lit(""))))
    t = F.regexp_replace(t, r"^(.*) \| .*$", "$1")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def story_groups(nodes: DataFrame) -> DataFrame:
    """Components over ``nodes(url, title)``: url, story_id (least url), story_size."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    keyed = nodes.select(
        "url",
        F.nullif(normal_title(F.col("title")), F.lit("")).alias("tkey"),
        without_query(F.col("url")).alias("ukey"),
    )
    edges = keyed.select("url", F.concat(F.lit("t:"), "tkey").alias("key")).where(F.col("key").isNotNull()).unionByName(
        keyed.select("url", F.concat(F.lit("u:"), "ukey").alias("key"))
    ).distinct().checkpoint()
    labels = edges.select("url").distinct().withColumn("label", F.col("url")).checkpoint()
    changed = 1
    while changed:
        key_label = edges.join(labels, "url").groupBy("key").agg(F.min("label").alias("klabel"))
        hop = edges.join(key_label, "key").groupBy("url").agg(F.min("klabel").alias("nlabel"))
        step = labels.join(hop, "url").select(
            "url", F.least("label", "nlabel").alias("label"), F.col("label").alias("old")
        ).checkpoint()
        target = step.select(F.col("url").alias("_target"), F.col("label").alias("_jump"))
        new = (
            step.join(target, F.col("label") == F.col("_target"), "left")
            .select("url", F.least("label", F.coalesce("_jump", "label")).alias("label"), "old")
            .select("url", "label", (F.col("label") < F.col("old")).alias("changed"))
            .checkpoint()
        )
        changed = new.where("changed").limit(1).count()
        labels = new.select("url", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("story_size"))
    return labels.join(sizes, "label").select(
        "url", F.col("label").alias("story_id"), F.col("story_size").cast("long").alias("story_size")
    )
