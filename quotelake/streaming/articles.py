"""Incremental article extraction as article fetches arrive.

Fetches stream in from a landing folder; result links come from the static
search-fetch table. Each micro-batch extracts its good fetches of
linked URLs and writes them to its own batch folder of the article table,
overwriting that folder if the batch is replayed after a failure, so a
restart neither loses nor repeats a record. The table is merge-on-read:
the current record of a URL is its latest fetch (fetched_at, then fetch_id)
across all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators import extract
from quotelake.operators.articles import is_good_fetch

FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])


def fetch_feed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The landing folder as a stream; without ``files_per_batch`` a batch takes all new files."""
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def batch_records(fetches: DataFrame, linked_urls: DataFrame) -> DataFrame:
    """Records (url, fetch_id, fetched_at, publish_date, title) of good fetches of linked URLs.

    Undated ones are stored too: a newer undated fetch must replace an older dated one.
    """
    good = fetches.where(is_good_fetch()).join(linked_urls, "url", "left_semi")
    pub = good.select(
        "url", "fetch_id", "fetched_at",
        extract.publish_info(F.col("html"), F.col("url")).alias("p"),
        extract.title(F.col("html")).alias("title"),
    )
    return pub.select(
        "url", "fetch_id", "fetched_at", F.col("p.ts").alias("publish_date"), "title"
    )


def ingest_articles(feed: DataFrame, linked_urls: DataFrame, table_path: str, checkpoint: str,
                    once: bool = True) -> StreamingQuery:
    """Extract each micro-batch into ``<table_path>/batch_id=<n>`` (idempotent per batch)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        recs = batch_records(batch, linked_urls)
        recs.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    w = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def current_articles(spark: SparkSession, table_path: str) -> DataFrame:
    """The article table as it stands: one row per URL from its latest fetch, if that one is dated."""
    t = spark.read.parquet(table_path)
    w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return t.withColumn("_rn", F.row_number().over(w)).where("_rn = 1 and publish_date is not null").select(
        "url", "fetch_id", "publish_date", "title"
    )
