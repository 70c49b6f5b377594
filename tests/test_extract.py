"""Article field extraction and result links on hand-written pages.

All pages, names and URLs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.operators import extract as X
from quotelake.operators import links as L
from quotelake.operators.domains import url_domains


def _one(spark, expr, html, url="https://site.test/a"):
    df = spark.createDataFrame([(html, url)], "html string, url string")
    return df.select(expr(F.col("html"), F.col("url")).alias("v")).first()["v"]


def test_title_priority(spark):
    og = '<html><head><title>T | Site</title><meta content="OG &amp; Co" property="og:title"></head></html>'
    assert _one(spark, lambda h, u: X.title(h), og) == "OG & Co"
    tit = "<title>  Rates\n  rise | Site </title><h1>H</h1>"
    assert _one(spark, lambda h, u: X.title(h), tit) == "Rates rise | Site"
    h1 = "<script>var t='<title>no</title>';</script><h1 class=x>Only <b>H1</b> &#39;here&#x27;</h1>"
    assert _one(spark, lambda h, u: X.title(h), h1) == "Only H1 'here'"
    assert _one(spark, lambda h, u: X.title(h), "<p>nothing</p>") == ""


def test_authors(spark):
    html = ("<meta name='author' content='By Ann Lee and Bo Chan'>"
            '<meta content="Cy D&#233;, Ann Lee" name="author">'
            '<p class="byline">By <a rel="author" href="/p/e">Ed Fox</a></p>')
    assert _one(spark, lambda h, u: X.authors(h), html) == ["Ann Lee", "Bo Chan", "Cy Dé", "Ed Fox"]
    assert _one(spark, lambda h, u: X.authors(h), "<p>none</p>") == []


def test_publish_date_candidates(spark):
    meta = '<meta property="article:published_time" content="2023-04-02T20:16:35+09:00">'
    v = _one(spark, X.publish_info, meta)
    assert v["ts"] == dt.datetime(2023, 4, 2, 11, 16, 35) and v["source"] == "meta"
    bad_meta = '<meta property="article:published_time" content="2023-13-02"><time datetime="2023-05-06">'
    v = _one(spark, X.publish_info, bad_meta)
    assert v["ts"] == dt.datetime(2023, 5, 6) and v["source"] == "time"
    ld = '<script type="application/ld+json">{"datePublished": "2023-01-02T03:04:05Z"}</script>'
    assert _one(spark, X.publish_info, ld)["source"] == "jsonld"
    v = _one(spark, X.publish_info, "<p>x</p>", "https://s.test/fx/20230402/0001/slug")
    assert v["ts"] == dt.datetime(2023, 4, 2) and v["source"] == "url"
    v = _one(spark, X.publish_info, "<p>x</p>", "https://s.test/2023/04/02/slug")
    assert v["source"] == "url"
    assert _one(spark, X.publish_info, '<meta name="date" content="2023-01-01">') is None


def test_body_text_drops_furniture(spark):
    html = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Head</h1>"
            "<p>First para with 1.0845 price.<p>Second para."
            "<p><a href='/x'>Related link text only</a></p></article>"
            "<footer>&copy; Site</footer></body>")
    text = _one(spark, lambda h, u: X.body_text(h), html)
    assert text == "First para with 1.0845 price.\n\nSecond para."


def test_result_links(spark):
    html = ('<div><a class="WlydOe" href="https://a.test/1?x=1&amp;y=2">r</a>'
            "<a href='https://b.test/2' class='foo WlydOe'>r</a>"
            '<a class="WlydOeX" href="https://decoy.test/">d</a>'
            '<a class="WlydOe">no href</a>'
            '<a class="WlydOe" href="https://a.test/1?x=1&amp;y=2">again</a>'
            """<script>var s='<a class="WlydOe" href="/x">';</script></div>""")
    df = spark.createDataFrame([(1, 200, html)], "fetch_id long, status int, html string")
    got = [(r.pos, r.url) for r in L.result_links(df).orderBy("pos").collect()]
    assert got == [(0, "https://a.test/1?x=1&y=2"), (1, "https://b.test/2"), (2, "https://a.test/1?x=1&y=2")]


def test_domains(spark):
    urls = [
        "https://news.site.co.test/a", "https://USER@WWW.Site.Test:8080/a", "http://192.0.2.7/x",
        "https://plain.unknown/x", "www.noscheme.test/a", "https://localhost/x",
    ]
    sfx = spark.createDataFrame([("test", "icann"), ("co.test", "icann")], "suffix string, section string")
    got = {r.url: (r.host, r.domain) for r in url_domains(spark.createDataFrame([(u,) for u in urls], "url string"), sfx).collect()}
    assert got[urls[0]] == ("news.site.co.test", "site")
    assert got[urls[1]] == ("www.site.test", "site")
    assert got[urls[2]] == ("192.0.2.7", "192.0.2.7")
    assert got[urls[3]] == ("plain.unknown", "plain")
    assert got[urls[4]] == (None, "")
    assert got[urls[5]] == ("localhost", "localhost")
