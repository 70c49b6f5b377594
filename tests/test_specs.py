"""Job specs: validation reasons, day ranges, query dates and search URLs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quotelake.operators import specs as S


def _specs(spark, rows):
    return spark.createDataFrame(
        [(i, f"cfg/{i}.json", j) for i, j in enumerate(rows, start=1)], "spec_id long, file_name string, spec_json string"
    )


def _spec(pair="EURUSD", terms=("a b",), start=(2023, 1, 1), end=(2023, 1, 5), pages=2):
    return json.dumps({
        "currency pair": pair, "search terms": list(terms), "start year, month, day": list(start),
        "end year, month, day": list(end) if end is not None else None, "number of pages": pages,
    })


def test_reasons_in_order(spark):
    rows = [
        _spec(),
        '{"currency pair": "EURUSD", "search terms": [',          # malformed JSON
        json.dumps({"owner": "desk"}),                            # no pair
        _spec(pair=" eurchf ", terms=()),                         # lower-case pair, no terms
        _spec(start=(2024, 2, 30)),                               # impossible date
        _spec(start=(2024, 5, 1), end=(2024, 4, 1)),              # end before start
        _spec(pages=0),
        _spec(end=None),
    ]
    got = {r.spec_id: r for r in S.parse_specs(_specs(spark, rows)).collect()}
    assert got[1].valid and got[1].reason is None and got[1].start_date == dt.date(2023, 1, 1)
    assert [got[i].reason for i in range(2, 8)] == [
        "unparsable", "no_pair", "no_terms", "bad_date", "end_before_start", "no_pages"
    ]
    assert got[4].pair == "EURCHF"
    assert got[8].valid and got[8].end_date is None


def test_stored_specs(spark, sf001):
    from quotelake.sources import tables

    got = {r.file_name: r.reason for r in S.parse_specs(tables.job_specs(spark, sf001)).collect()}
    assert got["cfg/EURUSD.json"] is None
    assert got["cfg/GBPUSD_old.json"] == "end_before_start"
    assert got["cfg/NZDUSD.json"] == "no_pages"
    assert got["cfg/USDCAD.json"] == "bad_date"
    assert got["cfg/EURJPY.json"] == "unparsable"
    assert got["cfg/notes.json"] == "no_pair"
    assert got["cfg/EURCHF.json"] == "no_terms"


def test_day_ranges(spark):
    cases = [((2023, 1, 1), (2023, 1, 5), 4, 4), ((2023, 1, 1), (2023, 1, 1), 0, 0),
             ((2024, 2, 28), (2024, 3, 1), 2, 2)]
    for start, end, n_days, n_query_dates in cases:
        specs = S.parse_specs(_specs(spark, [_spec(start=start, end=end, terms=("x",))]))
        assert S.job_days(specs).count() == n_days
        qd = S.query_dates(specs).collect()
        assert len(qd) == n_query_dates
    specs = S.parse_specs(_specs(spark, [_spec(terms=("Sample Query",))]))
    q = S.query_dates(specs).collect()
    assert {r.length for r in q} == {3}
    assert q[0].label == "Query: Sample Query Date Range: 2023-01-01 - 2023-01-04"


def test_null_end_uses_as_of(spark):
    specs = S.parse_specs(_specs(spark, [_spec(start=(2024, 9, 27), end=None)]))
    days = [r.day for r in S.job_days(specs, as_of=dt.date(2024, 9, 30)).orderBy("day").collect()]
    assert days == [dt.date(2024, 9, 27), dt.date(2024, 9, 28), dt.date(2024, 9, 29)]


def test_search_url(spark):
    df = spark.createDataFrame([("us stocks", dt.date(2023, 1, 5), 2), ("S&P 500 ", dt.date(2023, 1, 5), 1)],
                               "q string, d date, p int")
    urls = [r[0] for r in df.select(S.search_url(F.col("q"), F.col("d"), F.col("p"))).collect()]
    assert urls[0].endswith("?q=us+stocks&tbs=cdr:1,cd_min:01/05/2023,cd_max:01/05/2023&tbm=nws&start=10")
    assert "?q=S%26P+500+&" in urls[1] and urls[1].endswith("start=0")
    spaces = df.select(S.search_url(F.col("q"), F.col("d"), F.col("p"), encoding="spaces")).collect()
    assert "?q=S&P+500+&" in spaces[1][0]


def test_requests_expand_pages(spark):
    specs = S.parse_specs(_specs(spark, [_spec(terms=("a", "b"), pages=3)]))
    r = S.search_requests(specs)
    assert r.count() == 4 * 2 * 3
    assert r.where("page = 3").select(F.min(F.col("search_url").endswith("start=20"))).first()[0]
