"""Quality selection by importance resampling: texts that look more like the target than like the raw corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import hash_words, map_texts, ngrams
from quotelake.session import checkpoint_root

BUCKET_BITS = 16
TARGET_ROWS = 12_000
STEPS = 4096
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
MARKS = bytes(32 if b >= 128 or chr(b).isalnum() else b for b in range(256))


def buckets(text: bytes) -> np.ndarray:
    """Hash buckets of a text's words, word pairs and runs of punctuation."""
    words = hash_words(text.lower().translate(LETTERS))[0][:, 0]
    marks = hash_words(text.translate(MARKS))[0][:, 0]
    return (np.concatenate([words, ngrams(words, 2), marks]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends one row per bucket."""

    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for (text,) in rows:
            np.add.at(total, buckets(text), 1)
        seen = np.flatnonzero(total)
        yield from zip(seen.tolist(), total[seen].tolist())

    found = map_texts(docs, F.col("text"), [], count, "bucket int, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[found["bucket"].to_numpy(np.int64)] = found["times"].to_numpy(float)
    return counts


def top_threshold(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting over ever finer steps; equal values stay together."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    while high > low:
        width = (high - low) / STEPS
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(STEPS - 1))
        inside = df.where(F.col(column).between(low, high)).groupBy(step.alias("step")).agg(
            F.count("*").alias("n"), F.min(column).alias("least"), F.max(column).alias("most")
        )
        for row in sorted(inside.collect(), key=lambda r: -r["step"]):
            if k <= row["n"]:
                low, high = (row["least"], row["most"]) if k < row["n"] else (row["least"], row["least"])
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
    """``(doc_id, log_weight)`` of the sample: ``share`` of the rows of ``docs(doc_id, text)``.

    Two generative models of hashed n-grams, one of ``target(text)`` and one of
    all of ``docs``, give each text the logarithm of its probability ratio.
    Adding Gumbel noise and taking the largest sums samples without replacement
    in proportion to the ratio. The noise is a hash of the id, so reruns agree.
    Null and empty texts have ratio 1 (logarithm 0), and null ids take part.
    Repeated rows get equal sums and stay or go together.
    """
    checkpoint_root(docs.sparkSession)
    wanted, raw = bucket_counts(target) + 1, bucket_counts(docs) + 1
    sent = docs.sparkSession.sparkContext.broadcast(np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()))

    def weigh(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, doc_id in rows:
            yield doc_id, float(sent.value[buckets(text)].sum())

    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weights = map_texts(docs, F.col("text"), [F.col("doc_id")], weigh, "doc_id long, log_weight double").withColumn(
        "drawn", F.col("log_weight") - F.log(-F.log(uniform))
    ).checkpoint()
    limit = top_threshold(weights, "drawn", round(weights.count() * share))
    return weights.where(F.col("drawn") >= limit).select("doc_id", "log_weight")


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The part of ``documents`` that resembles those labelled good.

    The target is up to 12,000 documents of quality 1, taken in hash order; the
    sample is as large a share of the documents as the labels call good.
    """
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    share = labels.where("quality is not null").agg(F.avg("quality")).first()[0] or 0.0
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
    return resample(docs, docs.join(F.broadcast(good), "doc_id").select("text"), share)
