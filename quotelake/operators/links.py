"""Result pages to article links.

A search fetch's links are the ``<a>`` start tags outside scripts and styles
whose class list holds the result token and that carry an ``href``. They are
extracted row by row (no shuffle) before any per-request selection, so the
shuffles that pick a request's latest fetch move link arrays, not page bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.html import attr, decode_entities, has_token, start_tags, strip_hidden

# Class token that marks a search-result anchor.
RESULT_CLASS = "WlydOe"

REQUEST_KEY = ["pair", "term", "search_date", "page"]


def link_array(html: Column, result_class: str = RESULT_CLASS) -> Column:
    """Decoded hrefs of the result anchors of one page, in document order."""
    tags = start_tags(strip_hidden(html), "a")
    hits = F.filter(tags, lambda t: has_token(attr(t, "class"), result_class) & attr(t, "href").isNotNull())
    return F.transform(hits, lambda t: decode_entities(attr(t, "href")))


def ok_search_fetches(search_pages: DataFrame) -> DataFrame:
    return search_pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def result_links(search_pages: DataFrame, keep=("fetch_id",)) -> DataFrame:
    """One row per link of every status-200 fetch: ``pos`` from 0 in page order."""
    pages = ok_search_fetches(search_pages).select(*keep, link_array(F.col("html")).alias("links"))
    return pages.select(*keep, F.posexplode("links").alias("pos", "url")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def latest_ok_fetch_links(search_pages: DataFrame) -> DataFrame:
    """Per request (pair, term, day, page), the link array of its latest status-200 fetch.

    Latest means greatest ``fetched_at``, then greatest ``fetch_id``. A fetch
    with no body gives an empty array.
    """
    ok = search_pages.where(F.col("status") == 200).select(
        *REQUEST_KEY, "fetch_id", "fetched_at",
        F.coalesce(link_array(F.col("html")), F.array().cast("array<string>")).alias("links"),
    )
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return ok.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "fetched_at")


def fetched_links(search_pages: DataFrame) -> DataFrame:
    """Every link of each request's latest status-200 fetch, repeats kept.

    Columns: pair, query, search_date, page, pos, url, fetch_id.
    """
    latest = latest_ok_fetch_links(search_pages)
    return latest.select(
        "pair", F.col("term").alias("query"), "search_date",
        F.col("page").cast("int").alias("page"), "fetch_id",
        F.posexplode("links").alias("pos", "url"),
    ).select(
        "pair", "query", "search_date", "page", F.col("pos").cast("int").alias("pos"),
        "url", "fetch_id",
    )


def pagination(requests: DataFrame, search_pages: DataFrame, per_query: bool = False) -> DataFrame:
    """Which planned requests the stop-when-nothing-found rule would make.

    ``requests`` holds spec_id, pair, term_idx, query, search_date, page.
    ``n_links`` counts the links of a request's latest status-200 fetch (0 when
    it has none). Page 1 is always kept. A later page is kept when page 1 of its
    own or an earlier term found a link on that spec's day: links of skipped
    pages never count. With ``per_query`` a term stops after its first page with
    no links. The windows span one spec and day: terms x pages rows.
    """
    counts = latest_ok_fetch_links(search_pages).select(
        "pair", F.col("term").alias("query"), "search_date",
        F.col("page").cast("int").alias("page"), F.size("links").alias("n_links"),
    )
    r = requests.join(counts, ["pair", "query", "search_date", "page"], "left").withColumn(
        "n_links", F.coalesce("n_links", F.lit(0)).cast("int")
    )
    if per_query:
        w = (Window.partitionBy("spec_id", "search_date", "term_idx").orderBy("page")
             .rowsBetween(Window.unboundedPreceding, -1))
        opened = F.coalesce(F.min("n_links").over(w), F.lit(1)) > 0
    else:
        w = (Window.partitionBy("spec_id", "search_date").orderBy("term_idx")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        opened = F.max(F.when(F.col("page") == 1, F.col("n_links")).otherwise(0)).over(w) > 0
    return r.withColumn("kept", (F.col("page") == 1) | opened)


def discovered_links(requests: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Links of the requests that pagination keeps, in link order.

    Columns: pair, term_idx, query, search_date, page, pos, url.
    """
    kept = pagination(requests, search_pages).where("kept").select(
        "pair", "term_idx", "query", "search_date", "page"
    )
    links = fetched_links(search_pages).drop("fetch_id")
    return kept.join(links, ["pair", "query", "search_date", "page"]).select(
        "pair", "term_idx", "query", "search_date", "page", "pos", "url"
    )
