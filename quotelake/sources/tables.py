"""Readers for the stored tables of a data set folder.

Each table is Parquet named ``<name>.parquet`` below a base folder. Readers
only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "job_specs",
    "public_suffixes",
    "search_pages",
    "article_pages",
    "fx_ticks",
    "lake_objects",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, or an empty one with all columns when nothing is stored at ``path``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def job_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_specs")


def public_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "public_suffixes")


def search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_pages")


def article_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "article_pages")


def fx_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_ticks")


def lake_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lake_objects")
