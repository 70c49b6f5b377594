"""The live news run over a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import specs as S
from quotelake.plans import live
from quotelake.session import fresh_work_dir
from quotelake.sources import tables


def live_news_run(spark: SparkSession, base_dir: str, out_path: str | None = None, tries: int = 3,
                  as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Run all valid jobs live, with the stored fetch logs standing in for the web.

    Responses are stored below ``out_path``; a rerun over the same folder goes on
    with what still lacks a good answer.
    """
    requests = S.search_requests(S.parse_specs(tables.job_specs(spark, base_dir)), as_of)
    return live.run_news(
        requests, live.stored_web(tables.search_pages(spark, base_dir), live.SEARCH_KEY),
        live.stored_web(tables.article_pages(spark, base_dir), ["url"]), out_path or fresh_work_dir(spark, "live_news"), tries,
    )
