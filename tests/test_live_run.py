"""The live news run with scripted webs. All pages and addresses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from quotelake.operators import fetch
from quotelake.plans import live
from quotelake.queries.live import live_news_run

DAY = dt.date(2024, 1, 2)
REQUEST = "spec_id long, pair string, term_idx int, query string, search_date date, page int, search_url string"


def _requests(spark, plan):
    rows = [(spec, "EURUSD", i, term, DAY, page, f"https://search.test/{term}/{page}") for spec, terms in plan for i, term in enumerate(terms) for page in (1, 2, 3)]
    return spark.createDataFrame(rows, REQUEST)


def _scripted(log, pages):
    """A transport that notes each request in a file and fails until the page's listed attempt."""

    def transport(url):
        with open(log, "a") as f:
            f.write(url + "\n")
        with open(log) as f:
            attempt = f.read().splitlines().count(url)
        good_at, links, dated = pages.get(url, (99, [], False))
        if attempt < good_at:
            return 503, None, None, "busy", 1
        date = '<meta property="article:published_time" content="2024-01-02T10:00:00Z">' if dated else ""
        return 200, "text/html", f"<html>{date}" + "".join(f"<a class=WlydOe href='{u}'>x</a>" for u in links), None, 1

    return transport


def _asked(log):
    with open(log) as f:
        return Counter(f.read().splitlines())


def test_a_run_requests_only_what_is_needed_and_goes_on_after_a_stop(spark, tmp_path):
    search, site = "https://search.test", "https://news.test"
    pages = {
        f"{search}/quiet/1": (1, [], False), f"{search}/busy/1": (2, [f"{site}/a", f"{site}/b"], False),
        f"{search}/busy/2": (1, [f"{site}/b", f"{site}/c"], False), f"{search}/busy/3": (1, [], False),
        f"{site}/a": (1, [], True), f"{site}/b": (5, [], True), f"{site}/c": (3, [], False),
    }
    log = str(tmp_path / "log")
    web = live.live_web(_scripted(log, pages), 0.0)
    requests = _requests(spark, [(1, ["quiet", "busy"]), (2, ["busy"])])
    run = lambda: {r.url[-1]: tuple(r)[1:] for r in live.run_news(requests, web, web, str(tmp_path / "run")).collect()}
    when = dt.datetime(2024, 1, 2, 10)
    assert run() == {"a": (1, True, None, when), "b": (3, False, None, None), "c": (3, True, None, None)}
    first = _asked(log)
    # The pages 2 and 3 of the quiet term are never asked for, and a request of two specs goes out once.
    assert first == {f"{search}/quiet/1": 1, f"{search}/busy/1": 2, f"{search}/busy/2": 1, f"{search}/busy/3": 1, f"{site}/a": 1, f"{site}/b": 3, f"{site}/c": 3}
    assert run() == {"a": (1, True, None, when), "b": (5, True, None, when), "c": (3, True, None, None)}
    assert _asked(log) - first == {f"{site}/b": 2}
    stored = spark.read.parquet(str(tmp_path / "run" / "article_responses"))
    assert stored.where("status = 503").count() == 6


def test_a_rehearsal_gives_each_attempt_its_stored_fetch(spark, odd_dir, tmp_path):
    out = str(tmp_path / "run")
    got = live_news_run(spark, odd_dir, out).collect()
    fetches = spark.read.parquet(os.path.join(odd_dir, "article_pages.parquet")).toPandas().sort_values(["fetched_at", "fetch_id"])
    by_url = {url: rows for url, rows in fetches.groupby("url")}
    assert len(got) == len({r.url for r in got}) > 0
    for r in got:
        answers = [] if r.url not in by_url else list(by_url[r.url].head(3).itertuples())
        good = [a.status == 200 and bool(a.html) for a in answers]
        want = (good.index(True) + 1, True, answers[good.index(True)].fetch_id) if any(good) else (3, False, None)
        assert (r.attempts, r.ok, r.fetch_id) == want
    before = spark.read.parquet(f"{out}/article_responses").where("status = 200").count()
    live_news_run(spark, odd_dir, out)
    assert spark.read.parquet(f"{out}/article_responses").where("status = 200").count() >= before


def test_several_tasks_share_one_busy_domain(spark):
    urls = spark.range(12).select(F.format_string("https://one.test/%d", "id").alias("url"), F.lit("one").alias("domain"), F.lit("page").alias("kind"))

    def slow(url):
        import os
        import time

        time.sleep(0.6)
        return 200, None, str(os.getpid()), None, 600

    got = fetch.fetch_live(fetch.fetch_plan(urls, 0.2), slow, 0.2, partitions=8, lanes=4).toPandas().sort_values("fetched_at")
    assert len(got) == 12 and got.body.nunique() > 1
    assert got.fetched_at.diff().min() >= pd.Timedelta(seconds=0.19)
