"""Turns the ``documents`` table into a training mix, one stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.jaccard import keep_one_per_group
from quotelake.llm.lines import deduplicate_lines
from quotelake.llm.mixing import mix_documents
from quotelake.llm.toxicity import drop_toxic
from quotelake.session import fresh_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def line_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one occurrence of every repeated or nearly repeated line."""
    return deduplicate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many ``copies`` of each."""
    return mix_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("line_deduplication", line_deduplication),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each writes Parquet below the checkpoint folder for the next to read."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
