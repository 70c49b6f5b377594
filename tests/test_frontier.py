"""Fetch batching and pagination rules on small hand-built links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quotelake.operators import links as L

DAY = dt.date(2024, 1, 2)


def _links(spark, names):
    rows = [("EURUSD", DAY, 0, 1, i, f"https://{n[0].lower()}.test/{n}", n[0]) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "pair string, search_date date, term_idx int, page int, pos int, url string, domain string")


def _batches(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.batch_no, []).append(r.url.rsplit("/", 1)[1])
    return [sorted(out[k]) for k in sorted(out)]


def _search(spark, counts):
    rows, reqs = [], []
    fid = 0
    for term_idx, per_page in enumerate(counts):
        for page, n in enumerate(per_page, start=1):
            reqs.append((1, "EURUSD", term_idx, f"t{term_idx}", DAY, page))
            html = "".join(f'<a class="WlydOe" href="https://x.test/{term_idx}/{page}/{i}">' for i in range(n))
            fid += 1
            rows.append((fid, "EURUSD", f"t{term_idx}", DAY, page, 200, html, dt.datetime(2024, 1, 3)))
    sp = spark.createDataFrame(rows, "fetch_id long, pair string, term string, search_date date, page int, status int, html string, fetched_at timestamp")
    rq = spark.createDataFrame(reqs, "spec_id long, pair string, term_idx int, query string, search_date date, page int")
    return rq, sp


def test_pagination(spark):
    rq, sp = _search(spark, [[0, 4, 0], [2, 0, 3], [0, 1, 0]])
    kept = {(r.term_idx, r.page): r.kept for r in L.pagination(rq, sp).collect()}
    # Page 2 of the first term is never requested, so its stored links open nothing.
    assert [p for p in (1, 2, 3) if kept[(0, p)]] == [1]
    assert [p for p in (1, 2, 3) if kept[(1, p)]] == [1, 2, 3]
    assert [p for p in (1, 2, 3) if kept[(2, p)]] == [1, 2, 3]
    per = {(r.term_idx, r.page): r.kept for r in L.pagination(rq, sp, per_query=True).collect()}
    assert [p for p in (1, 2, 3) if per[(1, p)]] == [1, 2]
    assert [p for p in (1, 2, 3) if per[(2, p)]] == [1]


def test_specs_of_one_pair_are_planned_apart(spark):
    rq, sp = _search(spark, [[2, 1], [0, 1]])
    alone = rq.where("term_idx = 1").withColumn("spec_id", F.lit(2).cast("long"))
    kept = L.pagination(rq.unionByName(alone), sp).where("kept").select("spec_id", "term_idx", "page").collect()
    assert sorted(map(tuple, kept)) == [(1, 0, 1), (1, 0, 2), (1, 1, 1), (1, 1, 2), (2, 1, 1)]
    assert L.discovered_links(rq.unionByName(rq.withColumn("spec_id", F.lit(3).cast("long"))), sp).count() == 2 * 4
