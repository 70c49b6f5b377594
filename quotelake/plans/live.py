"""A live news run: request search pages and articles in waves, store every response, restart where it stopped.

The web is an exchangeable part: a function that gets requests (``url`` and
``attempt`` among their columns) and returns them with ``status``, ``html``,
``error``, ``fetched_at`` and ``fetch_id``. ``live_web`` asks the real web
politely, ``stored_web`` answers from earlier fetch logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.urls import url_host
from quotelake.operators import extract, fetch
from quotelake.operators.articles import is_good_fetch
from quotelake.operators.links import discovered_links, pagination
from quotelake.session import fresh_work_dir
from quotelake.sources.tables import read_or_empty

Web = Callable[[DataFrame], DataFrame]

SEARCH_KEY = ["pair", "term", "search_date", "page"]
ANSWER = "attempt int, status int, html string, error string, fetched_at timestamp, fetch_id bigint"
SEARCH_RESPONSES = f"pair string, term string, search_date date, page int, url string, {ANSWER}"
ARTICLE_RESPONSES = f"url string, {ANSWER}"


def live_web(transport: fetch.Transport, delay_s: float, lanes: int = 1) -> Web:
    """The real web behind ``transport``, with ``delay_s`` between requests to one host.

    Requests with equal URLs share one fetch.
    """

    def answer(requests: DataFrame) -> DataFrame:
        urls = requests.select("url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("domain"), F.lit("page").alias("kind"))
        responses = fetch.fetch_live(fetch.fetch_plan(urls, delay_s), transport, delay_s, lanes=lanes)
        found = responses.select("url", "status", F.col("body").alias("html"), "error", "fetched_at", F.lit(None).cast("long").alias("fetch_id"))
        return requests.join(found, "url")

    return answer


def stored_web(fetches: DataFrame, key: list[str]) -> Web:
    """A web that gives the n-th attempt at a request the n-th of the stored ``fetches`` with its ``key``.

    Attempts beyond the stored ones fail. Use it to rehearse a run.
    """
    order = Window.partitionBy(*key).orderBy("fetched_at", "fetch_id")
    answers = fetches.withColumn("attempt", F.row_number().over(order)).select(
        *key, "attempt", "status", "html", "error", "fetched_at", "fetch_id"
    )

    def answer(requests: DataFrame) -> DataFrame:
        found = requests.join(answers, [*key, "attempt"], "left")
        return found.withColumn("error", F.when(F.col("fetch_id").isNull(), "no answer").otherwise(F.col("error")))

    return answer


def fetch_lacking(requests: DataFrame, key: list[str], web: Web, path: str, schema: str, tries: int) -> DataFrame:
    """Request what has no good answer at ``path`` yet, up to ``tries`` times each; returns all stored responses.

    Every attempt's responses, failures too, are appended to ``path`` before the
    next attempt, so a run that stopped goes on where it was. Attempts are
    numbered on over all runs.
    """
    spark = requests.sparkSession
    for _ in range(tries):
        stored = read_or_empty(spark, path, schema)
        tried = stored.groupBy(*key).agg(F.max("attempt").alias("tried"), F.max(is_good_fetch()).alias("done"))
        lacking = requests.join(tried, key, "left").where("done is null or not done").select(
            *requests.columns, (F.coalesce("tried", F.lit(0)) + 1).cast("int").alias("attempt")
        )
        if lacking.isEmpty():
            break
        web(lacking).select(*stored.columns).write.mode("append").parquet(path)
    return read_or_empty(spark, path, schema)


def run_news(requests: DataFrame, search_web: Web, article_web: Web, path: str, tries: int = 3) -> DataFrame:
    """Fetch search pages, then the articles they link to, below ``path``; returns one row per article URL.

    ``requests`` are planned search requests (spec_id, pair, term_idx, query,
    search_date, page, search_url). First pages go out first. Later pages follow
    only where the first page of their own or an earlier term found a link, so
    nothing is requested that the page rule would skip. Equal requests, and each
    article URL, are requested once. A rerun over the same ``path`` requests only
    what lacks a good answer (status 200 with a body).

    The result has the attempts made, whether a good answer came, its fetch_id
    and the publication instant found in it.
    """
    spark = requests.sparkSession
    searches, articles = f"{path}/search_responses", f"{path}/article_responses"
    distinct = lambda df: df.groupBy("pair", F.col("query").alias("term"), "search_date", "page").agg(F.min("search_url").alias("url"))
    good = lambda: read_or_empty(spark, searches, SEARCH_RESPONSES).where(is_good_fetch())
    fetch_lacking(distinct(requests.where("page = 1")), SEARCH_KEY, search_web, searches, SEARCH_RESPONSES, tries)
    later = pagination(requests, good()).where("kept and page > 1").select(*requests.columns)
    wanted = fresh_work_dir(spark, "later_pages")
    distinct(later).write.parquet(wanted)
    fetch_lacking(spark.read.parquet(wanted), SEARCH_KEY, search_web, searches, SEARCH_RESPONSES, tries)
    wanted = fresh_work_dir(spark, "article_urls")
    discovered_links(requests, good()).select("url").distinct().write.parquet(wanted)
    urls = spark.read.parquet(wanted)
    responses = fetch_lacking(urls, ["url"], article_web, articles, ARTICLE_RESPONSES, tries).join(urls, "url", "left_semi")
    found = F.when(is_good_fetch(), extract.publish_info(F.col("html"), F.col("url"))["ts"])
    return responses.select("url", "attempt", "fetch_id", is_good_fetch().alias("ok"), found.alias("publish_date")).groupBy("url").agg(
        F.max("attempt").alias("attempts"), F.max("ok").alias("ok"),
        F.max(F.when(F.col("ok"), F.col("fetch_id"))).alias("fetch_id"), F.max("publish_date").alias("publish_date"),
    )
