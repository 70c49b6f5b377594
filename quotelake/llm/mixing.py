"""Mixing sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.joins import broadcast_if_small
from quotelake.session import checkpoint_root

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
CHUNK_ROWS = 4000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources take the weights in turn, by code point with null last. They share
    ``total_share`` of all words by weight; a target stops at ``most`` times
    the source's own size and the excess goes to the others by weight. Filling
    sources in order of ``cap / weight`` finds the final level in one pass. The
    windows run over one row per source.
    """
    n = len(weights)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % n + 1).cast("int"))
    caps = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything) * total_share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing)
    )
    # A source is full when the level reached by the sources still open passes its cap.
    return (
        caps.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("place", F.row_number().over(filling))
        .withColumn("final", F.min(F.when(F.col("open"), F.struct("place", "level"))).over(everything))
        .select("source", "source_size", F.when(F.col("open"), F.col("final.level") * F.col("weight")).otherwise(F.col("cap")).alias("target"))
    )


def flight(share: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Moves inclusion shares to 0 or 1 while the totals of words and documents stay put.

    Three open documents and two totals leave one direction in which the shares
    can move without changing either total. Each move settles at least one
    document; at most two stay open. ``draw`` (0 to 1) picks the way to move so
    that every document keeps its inclusion chance.
    """
    share = share.copy()
    is_open = (share > 1e-9) & (share < 1 - 1e-9)
    share[~is_open] = np.round(share[~is_open])
    held: list[int] = []
    for i in np.flatnonzero(is_open):
        held.append(int(i))
        if len(held) < 3:
            continue
        a, b, c = (float(size[k]) for k in held)
        step = (b - c, c - a, a - b)
        if step == (0.0, 0.0, 0.0):
            step = (1.0, -1.0, 0.0)
        now = [float(share[k]) for k in held]
        up = min((1 - p) / s if s > 0 else -p / s for p, s in zip(now, step) if s)
        down = min(p / s if s > 0 else (p - 1) / s for p, s in zip(now, step) if s)
        by = up if draw[i] * (up + down) < down else -down
        for k, p, s in zip(held, now, step):
            p += by * s
            share[k] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        held = [k for k in held if 0.0 < share[k] < 1.0]
    return share


def land(wanted: np.ndarray, share: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settles the documents still open, then swaps single decisions while that brings the word total nearer."""
    share = np.where(share >= 0.5, 1.0, 0.0)
    off = float(((share - wanted) * size).sum())
    while len(share):
        change = size * (1 - 2 * share)
        best = int(np.argmin(np.abs(off + change)))
        if abs(off + change[best]) >= abs(off):
            return share
        share[best] = 1 - share[best]
        off += float(change[best])
    return share


def _settle(groups: DataFrame, last: bool) -> DataFrame:
    """One flight per chunk; with ``last`` the documents still open land too."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw", "id"], ascending=[False, True, True], kind="stable")
        share = flight(rows["share"].to_numpy(), rows["size"].to_numpy(), rows["draw"].to_numpy())
        if last:
            share = land(rows["share"].to_numpy(), share, rows["size"].to_numpy())
        return rows.assign(share=share)

    return groups.groupBy("source", "chunk").applyInPandas(run, groups.schema)


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """``(id, source, size, source_size, target, copies, taken)``: how often the mix takes each document.

    ``size`` counts words between ASCII white space (null text: 0). A source
    whose target is ``t`` times its size takes every document ``floor(t)``
    times, and once more for a balanced sample with inclusion chance ``t -
    floor(t)``. Flights run on chunks of about ``chunk_rows`` documents; only
    the documents still open, two per chunk at most, meet in the next flight,
    largest first, until one small chunk per source lands them. Draws are
    hashes of the id, so reruns agree. Documents without words are taken 0
    times. Repeated rows are decided one by one, null ids and null sources
    like any other value, and an empty table gives an empty result. Other
    columns play no part.
    """
    checkpoint_root(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")).checkpoint()
    targets = source_targets(sizes).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "id", "size"), F.lit(1 << 40)) / float(1 << 40)
    same_source = sizes["source"].eqNullSafe(targets["source"])
    plan = sizes.join(broadcast_if_small(targets), same_source).select(
        "id", sizes["source"], "size", "source_size", "target", F.floor(ratio).alias("whole"),
        F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(F.lit(0.0)).alias("share"), draw.alias("draw"),
    )
    unsettled = (F.col("share") > 0) & (F.col("share") < 1)
    settled, left = plan.where(~unsettled), plan.where(unsettled)
    while True:
        chunks = left.groupBy("source").agg(F.ceil(F.count("*") / chunk_rows).alias("chunks")).checkpoint()
        one_left = chunks.where("chunks > 1").isEmpty()
        small = chunks.withColumnRenamed("source", "of")
        dealt = left.join(broadcast_if_small(small), left["source"].eqNullSafe(small["of"])).withColumn(
            "chunk", F.pmod(F.xxhash64("id", "draw"), F.col("chunks"))
        )
        moved = _settle(dealt.drop("of", "chunks"), one_left).drop("chunk").checkpoint()
        settled, left = settled.unionByName(moved.where(~unsettled)), moved.where(unsettled)
        if one_left:
            break
    copies = (F.col("whole") + F.col("share")).cast("int")
    copies = F.when(F.col("size") > 0, copies).otherwise(F.lit(0))
    return settled.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production mix of the ``documents`` table: words taken from each document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each with its number of ``copies``.

    Rows that repeat an id share what the mix takes of that id: the largest
    number of copies among them. Rows with a null id are left out.
    """
    taken = mix_sources(docs).where("copies > 0 and doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    kept = [docs[c] for c in docs.columns if c != "copies"]
    return docs.join(taken, "doc_id").select(*kept, F.col("_copies").alias("copies"))
