"""From discovered links and the article fetch log to article records.

A URL is fetched and extracted once, however many links point to it: fields
are computed on one row per URL (its latest good fetch) and then joined to
the links, so a URL found by two terms gives two records from one extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import ts_utc_day
from quotelake.operators import extract
from quotelake.operators.summary import with_summary
from quotelake.session import shuffle_partitions

RECORD_COLUMNS = ["url", "query", "title", "text", "authors", "publish_date", "summary"]


def is_good_fetch() -> F.Column:
    """Status 200 with a non-empty body; false (never null) for a fetch without a status."""
    return F.coalesce((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""), F.lit(False))


def _latest(df: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_good_fetch(article_pages: DataFrame, cols=("url", "fetch_id", "fetched_at", "html")) -> DataFrame:
    """Per URL, its latest status-200 fetch with a non-empty body.

    Pages are hash-partitioned by URL into the session's shuffle partition
    count (not packed by bytes), so the extraction that follows runs on many
    tasks; the window reuses that partitioning without another shuffle.
    """
    good = article_pages.where(is_good_fetch()).select(*cols)
    n = shuffle_partitions(article_pages.sparkSession)
    return _latest(good.repartition(n, "url"), ["url"])


def latest_response(article_pages: DataFrame) -> DataFrame:
    """One current response per URL, with attempt and failure counts.

    The chosen fetch is the latest good one when any exists, else the latest
    of any kind. One window over a URL's fetches ranks good fetches first.
    """
    good = is_good_fetch()
    w_all = Window.partitionBy("url")
    w = w_all.orderBy(F.desc(good.cast("int")), F.desc("fetched_at"), F.desc("fetch_id"))
    ranked = article_pages.select(
        "url", "fetch_id", "status", "fetched_at", good.alias("ok"),
        F.count(F.lit(1)).over(w_all).alias("attempts"),
        F.sum((~good).cast("long")).over(w_all).alias("failures"),
        F.row_number().over(w).alias("_rn"),
    )
    return ranked.where("_rn = 1").select(
        "url", "fetch_id", "status", "ok", "fetched_at",
        F.col("attempts").cast("long").alias("attempts"),
        F.col("failures").cast("long").alias("failures"),
    )


def attach_pages(links: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Every link with the latest good page of its exact URL (nulls when none)."""
    pages = latest_good_fetch(article_pages, ("url", "fetch_id", "fetched_at", "html")).drop("fetched_at")
    return links.join(pages, "url", "left")


def extracted_pages(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add title, text, authors, publish_date, date_source, parsed and summary to page rows."""
    html, url = F.col(html_col), F.col(url_col)
    out = pages.select(
        "*",
        extract.title(html).alias("title"),
        extract.body_text(html).alias("text"),
        extract.authors(html).alias("authors"),
        extract.publish_info(html, url).alias("_pub"),
        extract.has_document(html).alias("parsed"),
    ).withColumns({"publish_date": F.col("_pub.ts"), "date_source": F.col("_pub.source")}).drop("_pub")
    out = with_summary(out, "text", "title", "_summary")
    return out.withColumn(
        "summary", F.when(F.col("parsed"), F.col("_summary")).otherwise(F.lit(""))
    ).drop("_summary")


def article_fields(article_pages: DataFrame) -> DataFrame:
    """One extracted row per URL, from its latest good fetch."""
    return extracted_pages(latest_good_fetch(article_pages))


def linked_fields(links: DataFrame, article_pages: DataFrame) -> DataFrame:
    """``article_fields`` of the pages that some link points to. ``links`` should be a stored table."""
    return article_fields(article_pages.join(links.select("url").distinct(), "url", "left_semi"))


def article_table(links: DataFrame, article_pages: DataFrame, keep=("pair", "search_date"), fields: DataFrame | None = None) -> DataFrame:
    """Seven-field article records, one per link that is downloaded, parsed and dated.

    ``links`` carries url and query (plus the ``keep`` columns). The records
    hold url, query, title, text, authors, publish_date and summary. Extraction
    gives empty strings and lists rather than nulls, so only undated articles
    are dropped. ``fields`` may hold the result of ``linked_fields``.
    """
    fields = (fields or linked_fields(links, article_pages)).where(
        F.col("parsed") & F.col("publish_date").isNotNull()
    ).select("url", "fetch_id", "title", "text", "authors", "publish_date", "summary")
    recs = links.join(fields, "url")
    return recs.select(*keep, *RECORD_COLUMNS, *[c for c in links.columns if c not in (*keep, "url", "query")])


def article_status(links: DataFrame, article_pages: DataFrame, domains: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """Per link: downloaded, parsed and summarised flags, a label and an error.

    ``domains`` maps url to domain. A failed stage keeps its defaults and no
    link is dropped; ``error`` explains a link that was not downloaded.
    """
    fields = (fields or linked_fields(links, article_pages)).select("url", "title", "text", "parsed")
    last_any = _latest(article_pages.select("url", "fetch_id", "fetched_at", "status", "error"), ["url"])
    last_err = last_any.select(
        "url",
        F.coalesce(F.col("error"), F.concat(F.lit("status "), F.col("status").cast("string")),
                   F.lit("no response")).alias("last_error"),
    )
    s = (
        links.join(fields, "url", "left")
        .join(last_err, "url", "left")
        .join(domains.select("url", "domain").distinct(), "url", "left")
    )
    downloaded = F.col("parsed").isNotNull()
    parsed = F.coalesce(F.col("parsed"), F.lit(False))
    return s.select(
        *[c for c in links.columns],
        downloaded.alias("downloaded"),
        parsed.alias("parsed"),
        (parsed & (F.coalesce(F.col("text"), F.lit("")) != "")).alias("nlp_applied"),
        F.when(downloaded, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("last_error"), F.lit("not fetched"))).alias("error"),
        F.coalesce(F.nullif(F.col("title"), F.lit("")), F.col("domain")).alias("label"),
    )


def daily_digests(links: DataFrame, article_pages: DataFrame, undated: str = "search_day") -> DataFrame:
    """One readable text per pair and day: title and summary of each of the day's articles.

    An article counts once per pair. It belongs to the UTC day of its
    publication; without one, to the first day it was searched for, or to none if
    ``undated`` is ``drop``.
    """
    if undated not in ("search_day", "drop"):
        raise ValueError(f"undated must be 'search_day' or 'drop', not {undated!r}")
    urls = links.groupBy("pair", "url").agg(F.min("search_date").alias("searched"))
    found = urls.join(article_fields(article_pages).select("url", "title", "summary", "publish_date"), "url")
    if undated == "drop":
        found = found.where("publish_date is not null")
    entry = F.struct(
        F.col("publish_date").isNull().alias("undated"), "publish_date", "url", F.concat_ws("\n", "title", "summary").alias("text")
    )
    return found.groupBy("pair", F.coalesce(ts_utc_day(F.col("publish_date")), "searched").alias("day")).agg(
        F.count("*").alias("n_articles"), F.count(F.when(F.col("publish_date").isNull(), 1)).alias("n_undated"),
        F.array_join(F.array_sort(F.collect_list(entry))["text"], "\n\n").alias("digest"),
    )
