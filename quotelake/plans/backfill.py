"""End-to-end batch jobs: tick and news backfills, and the article-table merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import ms_utc_day
from quotelake.operators import articles as A
from quotelake.operators import specs as S
from quotelake.operators import ticks as T
from quotelake.sources import sinks

LINK_KEY = ["pair", "query", "search_date", "page", "pos"]
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def tick_backfill_rows(specs: DataFrame, ticks: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Quote ticks of every valid job's pair on every job day, one row per spec covering it.

    The job-day table (specs x days, bounded by the configuration) meets the
    ticks on (pair, day); repeats stay repeated and nothing is sorted away.
    """
    days = S.job_days(specs, as_of).select("pair", F.col("day").alias("tick_date"))
    q = T.kind_filter(ticks, "quote").select(
        "pair", ms_utc_day(F.col("time_msc")).alias("tick_date"), "time_msc", "time", "bid", "ask"
    )
    return q.join(days, ["pair", "tick_date"])


def store_tick_backfill(specs: DataFrame, ticks: DataFrame, path: str, as_of=S.DEFAULT_AS_OF) -> None:
    """Write the backfill into day folders, replacing every job day (empty ones too)."""
    days = S.pair_days(specs, as_of).withColumnRenamed("day", "tick_date")
    sizes = ticks.groupBy("pair", ms_utc_day(F.col("time_msc")).alias("tick_date")).agg(F.count("*").alias("n_rows"))
    sinks.write_days(tick_backfill_rows(specs, ticks, as_of), days, path, "tick_date", sizes)


def store_news_backfill(articles: DataFrame, specs: DataFrame, path: str, as_of=S.DEFAULT_AS_OF) -> None:
    """Write link-level article records into day folders by search day, clearing empty job days."""
    days = S.pair_days(specs, as_of).withColumnRenamed("day", "search_date")
    sinks.write_days(articles, days, path, "search_date")


def upsert(existing: DataFrame, update: DataFrame, key=tuple(LINK_KEY)) -> DataFrame:
    """Existing records with every key present in ``update`` replaced, new keys added.

    A full outer join on the key prefers the update's row; merging the same
    update again gives the same table.
    """
    cols = existing.columns
    e = existing.select(*[F.col(c).alias(f"e_{c}") for c in cols])
    u = update.select(*[F.col(c).alias(f"u_{c}") for c in cols])
    cond = [F.col(f"e_{k}").eqNullSafe(F.col(f"u_{k}")) for k in key]
    j = e.join(u, cond, "full_outer")
    has_u = F.coalesce(*[F.col(f"u_{k}").isNotNull() for k in key])
    return j.select(*[F.when(has_u, F.col(f"u_{c}")).otherwise(F.col(f"e_{c}")).alias(c) for c in cols])


def before(article_pages: DataFrame, cutoff) -> DataFrame:
    """The article fetch log as it stood at ``cutoff``."""
    return article_pages.where(F.col("fetched_at") < F.lit(cutoff))


def concat_runs(links: DataFrame, article_pages: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """A first run over fetches before ``cutoff`` plus a retry of the links it did not keep.

    The two results are combined by column name with repeats kept; together
    they equal one run over all fetches.
    """
    first = A.article_table(links, before(article_pages, cutoff), keep=("pair", "search_date"))
    kept = first.select(*LINK_KEY)
    retry_links = links.join(kept, LINK_KEY, "left_anti")
    retry = A.article_table(retry_links, article_pages, keep=("pair", "search_date"))
    cols = ["pair", "search_date", "query", "url", "publish_date"]
    return first.select(*cols, F.lit("first").alias("run")).unionByName(
        retry.select(*cols, F.lit("retry").alias("run")), allowMissingColumns=True
    )
