"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import distinct, hash_words, map_texts, mix

LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
STEMS = (4, 5, 6)
BITS = 22
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
HELD_OUT_FOLD = 2


def features(text: bytes) -> np.ndarray:
    """Hashed features of a text: words, leading bytes, word pairs, and pairs with one word skipped.

    The first 4, 5 and 6 bytes stand for a word in all its endings.
    """
    ids = hash_words(text.lower().translate(LETTERS), STEMS)[0]
    first = ids[:, 0]
    pairs = mix(first[:-1] * np.uint64(3) + first[1:])
    skips = mix(first[:-2] * np.uint64(5) + first[2:])
    return (np.concatenate([ids.ravel(), pairs, skips]) >> np.uint64(64 - BITS)).astype(np.int32)


def learn(
    examples: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0
) -> tuple[float, np.ndarray, np.ndarray]:
    """FTRL-proximal with one learning rate per coordinate; returns the bias and the weights that L1 left.

    Features count once per text. The bias has no L1 penalty.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = bias = 0.0
    for _ in range(epochs):
        for ids, label in examples:
            zi, root = z[ids], np.sqrt(n[ids])
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2))
            bias = -bias_z / ((beta + bias_n**0.5) / alpha)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            z[ids] = zi + g - (np.sqrt(root * root + g * g) - root) / alpha * w
            n[ids] = root * root + g * g
            bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n**0.5) / alpha * bias
            bias_n += g * g
    kept = np.flatnonzero(np.abs(z) > l1)
    return bias, kept, (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)


def fold(doc_id: Column) -> Column:
    """Which of four folds a document falls in, from its id; fold 2 is held out of training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)).cast("int")


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> tuple[float, np.ndarray, np.ndarray]:
    """Weights learnt from at most ``most_rows`` labelled documents outside the held-out fold.

    Labelled ids are taken in hash order; a label given more than once counts
    as toxic if one of them says so. Features are hashed where the texts lie;
    only the sample's feature ids reach the one task that runs the learner.
    """
    sample = (
        labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").where(fold(F.col("doc_id")) != HELD_OUT_FOLD)
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def hashed(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, doc_id, toxic in rows:
            yield doc_id, toxic, distinct(features(text)).tobytes()

    examples = map_texts(chosen, F.col("text"), [F.col("doc_id"), F.col("toxic")], hashed, "doc_id long, toxic int, ids binary")

    def fit(batches):
        import pyarrow as pa

        seen = sorted(
            ((d, t, np.frombuffer(i, np.int32)) for b in batches for d, t, i in zip(*(c.to_pylist() for c in b.columns))),
            key=lambda x: (xxhash.xxh3_64_intdigest(str(x[0])), x[1], x[2].tobytes()),
        )
        bias, kept, weights = learn([(ids, toxic) for _, toxic, ids in seen])
        yield pa.RecordBatch.from_pydict({"id": [-1, *kept.tolist()], "weight": [bias, *weights.tolist()]})

    model = examples.repartition(1).mapInArrow(fit, "id long, weight double").toPandas().sort_values("id")
    if model.empty:
        return 0.0, np.zeros(0, np.int64), np.zeros(0)
    ids, weights = model["id"].to_numpy(), model["weight"].to_numpy()
    return float(weights[0]), ids[1:], weights[1:]


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` teaches the model; see ``train``. Scores lie in 0
    to 1 and depend on the text alone. Null and empty texts get the score of a
    text without features; without any label every score is 0.5. Null ids are
    scored and never held out. Repeated rows are scored alike.
    """
    bias, ids, weights = train(docs, labels)
    sent = docs.sparkSession.sparkContext.broadcast((bias, ids, weights.astype(np.float32)))

    def scored(rows: Iterator[tuple]) -> Iterable[tuple]:
        start, kept, values = sent.value
        dense = np.zeros(1 << BITS, np.float32)
        dense[kept] = values
        for text, doc_id in rows:
            found = features(text)
            hits = distinct(found[dense[found] != 0])
            yield doc_id, float(1 / (1 + np.exp(-np.clip(start + dense[hits].sum(dtype=float), -35, 35))))

    scores = map_texts(docs, F.col("text"), [F.col("doc_id")], scored, "doc_id long, score double")
    return scores.select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels``."""
    return score_toxicity(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with their columns unchanged."""
    rejected = score_toxicity(docs, labels, threshold).where("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
