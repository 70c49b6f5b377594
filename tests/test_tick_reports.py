"""Tick reports against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from quotelake.queries import ticks as QT

REPORTS = [
    "tick_range_scan", "tick_kind_filter", "minute_bars", "daily_bars", "spread_stats_daily",
    "tick_gaps", "duplicate_ticks", "late_ticks", "hourly_volatility",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, odd_dir, name, scale):
    base = odd_dir if scale == "odd" else os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    df = getattr(QT, name)(spark, base)
    assert_same(df, getattr(QT, name.upper() + "_SQL"), base, rel=1e-7)


def test_range_scan_pushes_filters(spark, sf001):
    plan = QT.tick_range_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "time_msc" in plan.split("PushedFilters")[1][:400]


def test_spread_quantiles_within_rank_error(spark, sf001):
    import duckdb

    got = {(r.pair, r.day): r for r in QT.spread_quantiles_approx(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day, list(ask - bid ORDER BY ask - bid)
        FROM read_parquet('{sf001}/fx_ticks.parquet') WHERE (flags & 6) <> 0 GROUP BY 1, 2
    """).fetchall()
    assert len(rows) == len(got)
    for pair, day, spreads in rows:
        r = got[(pair, day)]
        n = len(spreads)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in spreads
            exact = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, s in enumerate(spreads) if s == v]
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_daily_summary_zero_fills(spark, sf001):
    df = QT.daily_tick_summary(spark, sf001)
    empty = df.where("n_ticks = 0").limit(1).collect()
    assert empty and empty[0].first_ts is None
    assert df.count() == df.select("pair", "day").distinct().count()
