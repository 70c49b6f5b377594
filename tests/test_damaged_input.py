"""Repeated search terms, odd character references, broken markup and damaged files.

All specs, pages and file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotelake.functions.html import decode_entities
from quotelake.operators import extract, specs
from quotelake.streaming import articles


def test_a_term_listed_twice_is_requested_twice(spark):
    job = {"currency pair": "EURUSD", "search terms": ["rates", "euro", "rates"], "start year, month, day": [2024, 1, 1],
           "end year, month, day": [2024, 1, 2], "number of pages": 1}
    files = spark.createDataFrame(
        [(i, f"cfg/{i}.json", dt.datetime(2024, 1, 1), json.dumps(job)) for i in (1, 2)],
        "spec_id long, file_name string, modified_at timestamp, spec_json string",
    )
    got = specs.search_requests(specs.parse_specs(files)).select("spec_id", "query", "term_idx").collect()
    assert sorted(map(tuple, got)) == [(i, *term) for i in (1, 2) for term in (("euro", 1), ("rates", 0), ("rates", 2))]


@pytest.mark.parametrize("text, want", [
    ("&#38;lt;", "&lt;"), ("&amp;lt;", "&lt;"), ("&#x110000;", "&#x110000;"), ("&#xD800;", "&#xD800;"), ("&#9999999;", "&#9999999;"),
    ("a & b &nosuch; &eacute", "a & b &nosuch; &eacute"), ("&#x41;&#66;", "AB"), ("", ""), (None, None),
])
def test_references_decode_once(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(decode_entities(F.col("t"))).first()[0] == want


@pytest.mark.parametrize("tag", ["h1", "header", "figure"])
def test_text_after_an_unclosed_tag_stays(spark, tag):
    page = f"<body><article><{tag}>Top<p>First part.</p><p>Second part.</p></article></body>"
    got = spark.createDataFrame([(page,)], "h string").select(extract.body_text(F.col("h"))).first()[0]
    assert got == "First part.\n\nSecond part."


def test_a_newer_undated_fetch_replaces_a_dated_article(spark, tmp_path):
    dated = "<html><head><meta property='article:published_time' content='2024-01-13T10:00:00Z'></head><body>x</body></html>"
    fetches = spark.createDataFrame(
        [(1, "https://a.test/1", 200, "text/html", dated, None, dt.datetime(2024, 1, 14), 5),
         (2, "https://a.test/1", 200, "text/html", "<html><body>x</body></html>", None, dt.datetime(2024, 1, 15), 5),
         (3, "https://a.test/2", 200, "text/html", dated, None, dt.datetime(2024, 1, 15), 5)],
        articles.FETCH_SCHEMA,
    )
    articles.batch_records(fetches, fetches.select("url").distinct()).write.parquet(str(tmp_path / "table"))
    assert [r.url for r in articles.current_articles(spark, str(tmp_path / "table")).collect()] == ["https://a.test/2"]
