"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quotelake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where work is CPU-heavy per byte.

    Adaptive execution packs shuffle output by bytes, which suits cheap rows
    but puts a few thousand HTML pages into one task. Extraction instead
    spreads pages over the count the cluster sized for its data.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if value.isdigit() else 200


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that must cut lineage or stage intermediate tables write below it,
    never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/quotelake/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint root and read back, for results that several steps use."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
