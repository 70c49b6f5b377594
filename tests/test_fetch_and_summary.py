"""Polite fetching with a fake transport, and extractive summaries.

Responses and texts below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.operators import fetch as FE
from quotelake.operators.summary import with_summary


def test_fetch_each_url_once_with_spacing(spark):
    urls = [(f"https://{d}.test/{i}", d, "article") for d in ("a", "b") for i in range(3)]
    urls += urls[:2]
    df = spark.createDataFrame(urls, "url string, domain string, kind string")
    plan = FE.fetch_plan(df, delay_s=0.05)
    assert plan.count() == 6
    assert sorted(r.slot for r in plan.where("domain = 'a'").collect()) == [1, 2, 3]

    def transport(url):
        if url.endswith("/2"):
            raise TimeoutError("timed out")
        return 200, "text/html", f"<p>{url}</p>", None, 5

    out = FE.fetch_live(plan, transport, delay_s=0.05).collect()
    assert len(out) == 6 and len({r.url for r in out}) == 6
    failed = [r for r in out if r.status is None]
    assert len(failed) == 2 and all("TimeoutError" in r.error for r in failed)
    for d in ("a", "b"):
        times = sorted(r.fetched_at for r in out if r.domain == d)
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert all(g >= 0.04 for g in gaps)


def test_summary_sentences_in_order(spark):
    text = ("Rates rose sharply today. The euro fell 1.0845 against the dollar! Traders sold euros. "
            "Nothing else.\nMarkets closed higher? Rates rose again. Another line here. Final words.")
    df = spark.createDataFrame([(1, text, "Rates rose"), (2, "", "x"), (3, None, None)], "id int, text string, title string")
    got = {r.id: r.s for r in with_summary(df, "text", "title", "s").collect()}
    sents = got[1].split("\n")
    assert 1 <= len(sents) <= 5
    assert sents[0] == "Rates rose sharply today."
    positions = [text.index(s) for s in sents]
    assert positions == sorted(positions)
    assert "1.0845" in got[1] or all("1.0845" not in s for s in sents)
    assert got[2] == "" and got[3] == ""
