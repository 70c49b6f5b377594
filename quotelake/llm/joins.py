"""Helpers for joins and for tables that are used more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import fresh_work_dir


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``most_rows`` short rows, else unmarked.

    Call it on tables that are already computed, such as checkpoints: it counts them.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def saved(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    For small tables in loops: unlike a checkpoint, the table read back brings
    no inherited constraints, which grow with every round, and its size is known.
    """
    path = fresh_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
