"""Tick reports over a data set folder: each takes ``(spark, base_dir)``.

Reference SQL (DuckDB dialect) for reports whose result can be stated in SQL
sits beside each function; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import specs as S
from quotelake.operators import ticks as T
from quotelake.queries import specs as QS
from quotelake.session import stored_once
from quotelake.sources import tables


def tick_range_scan(spark: SparkSession, base_dir: str, pair: str = "EURUSD",
                    start=dt.datetime(2024, 3, 1), end=dt.datetime(2024, 3, 8)) -> DataFrame:
    """One pair's ticks with instants in ``[start, end)``."""
    return T.range_scan(tables.fx_ticks(spark, base_dir), pair, start, end)


TICK_RANGE_SCAN_SQL = """
SELECT pair, make_timestamp(time_msc * 1000) AS ts, time, time_msc, bid, ask, last, volume, flags
FROM fx_ticks
WHERE pair = 'EURUSD'
  AND time_msc >= epoch_ms(TIMESTAMP '2024-03-01 00:00:00')
  AND time_msc <  epoch_ms(TIMESTAMP '2024-03-08 00:00:00')
"""


def tick_kind_filter(spark: SparkSession, base_dir: str, kind: str = "all") -> DataFrame:
    """Ticks of one kind ('all', 'quote' or 'trade')."""
    return T.kind_filter(tables.fx_ticks(spark, base_dir), kind).select(
        "pair", "time_msc", "bid", "ask", "flags"
    )


TICK_KIND_FILTER_SQL = "SELECT pair, time_msc, bid, ask, flags FROM fx_ticks"


def daily_tick_summary(spark: SparkSession, base_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Tick counts per pair and job day, zero-filled over each valid job's range."""
    days = S.pair_days(S.parse_specs(tables.job_specs(spark, base_dir)), as_of)
    return T.daily_summary(tables.fx_ticks(spark, base_dir), days)


# Job days of valid specs (two specs of one pair counted once), each with its tick counts.
DAILY_TICK_SUMMARY_SQL = QS.VALID_SPECS_SQL + """
, d AS (SELECT DISTINCT pair, day FROM days),
t AS (
  SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE (flags & 6) <> 0) AS nq, min(time_msc) AS lo, max(time_msc) AS hi
  FROM fx_ticks GROUP BY ALL
)
SELECT d.pair, d.day, coalesce(n, 0) AS n_ticks, coalesce(nq, 0) AS n_quote,
       make_timestamp(lo * 1000) AS first_ts, make_timestamp(hi * 1000) AS last_ts
FROM d LEFT JOIN t ON d.pair = t.pair AND d.day = t.day
"""


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bid/ask bars from distinct quote ticks."""
    return T.minute_bars(tables.fx_ticks(spark, base_dir))


MINUTE_BARS_SQL = """
WITH q AS (
  SELECT DISTINCT * FROM fx_ticks WHERE (flags & 6) <> 0
), k AS (
  SELECT *, time_msc - (time_msc % 60000) AS mms FROM q
)
SELECT pair, make_timestamp(mms * 1000) AS minute,
       arg_min(bid, (time_msc, received_at, bid, ask)) AS open_bid,
       max(bid) AS high_bid, min(bid) AS low_bid,
       arg_max(bid, (time_msc, received_at, bid, ask)) AS close_bid,
       arg_min(ask, (time_msc, received_at, bid, ask)) AS open_ask,
       max(ask) AS high_ask, min(ask) AS low_ask,
       arg_max(ask, (time_msc, received_at, bid, ask)) AS close_ask,
       count(*) AS n_ticks
FROM k GROUP BY pair, mms
"""


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mid-price bars and returns per pair."""
    return T.daily_bars(tables.fx_ticks(spark, base_dir))


DAILY_BARS_SQL = """
WITH q AS (
  SELECT DISTINCT * FROM fx_ticks WHERE (flags & 6) <> 0
), d AS (
  SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day,
         (bid + ask) / 2 AS mid, time_msc, received_at, bid, ask FROM q
), b AS (
  SELECT pair, day,
         arg_min(mid, (time_msc, received_at, bid, ask)) AS open,
         max(mid) AS high, min(mid) AS low,
         arg_max(mid, (time_msc, received_at, bid, ask)) AS close,
         count(*) AS n_ticks
  FROM d GROUP BY pair, day
)
SELECT pair, day, open, high, low, close, n_ticks,
       close / lag(close) OVER (PARTITION BY pair ORDER BY day) - 1 AS ret
FROM b
"""


def spread_stats_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread statistics per pair and UTC day."""
    return T.spread_stats_daily(tables.fx_ticks(spark, base_dir))


SPREAD_STATS_DAILY_SQL = """
WITH q AS (
  SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day, ask - bid AS spread
  FROM fx_ticks WHERE (flags & 6) <> 0
), s AS (
  SELECT pair, day, count(*) AS n, avg(spread) AS avg_spread,
         min(spread) AS min_spread, max(spread) AS max_spread
  FROM q GROUP BY pair, day
)
SELECT s.pair, s.day, s.n, s.avg_spread, s.min_spread, s.max_spread,
       (SELECT count(*) FROM q WHERE q.pair = s.pair AND q.day = s.day
          AND q.spread > 3 * s.avg_spread) / s.n AS wide_share
FROM s
"""


def spread_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate spread percentiles (50, 90, 99) per pair and UTC day."""
    return T.spread_quantiles_approx(tables.fx_ticks(spark, base_dir))


def tick_gaps(spark: SparkSession, base_dir: str, min_gap_s: float = 3600.0) -> DataFrame:
    """Silences longer than ``min_gap_s`` in each pair's tick stream."""
    return T.tick_gaps(tables.fx_ticks(spark, base_dir), min_gap_s)


TICK_GAPS_SQL = """
WITH t AS (SELECT DISTINCT pair, time_msc FROM fx_ticks),
g AS (
  SELECT pair, lag(time_msc) OVER (PARTITION BY pair ORDER BY time_msc) AS a, time_msc AS b FROM t
)
SELECT pair, make_timestamp(a * 1000) AS gap_start, make_timestamp(b * 1000) AS gap_end,
       (b - a) / 1000.0 AS gap_s
FROM g WHERE a IS NOT NULL AND (b - a) > 3600000
"""


def duplicate_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats and same-millisecond ticks per pair and UTC day."""
    return T.duplicate_ticks(tables.fx_ticks(spark, base_dir))


DUPLICATE_TICKS_SQL = """
WITH r AS (
  SELECT pair, time, time_msc, bid, ask, last, volume, flags, received_at, count(*) AS copies
  FROM fx_ticks GROUP BY ALL
), m AS (
  SELECT pair, time_msc, sum(copies) AS n_rows, count(*) AS n_distinct FROM r GROUP BY pair, time_msc
)
SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day,
       CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_distinct) AS BIGINT) AS n_distinct,
       CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_repeated,
       CAST(sum(CASE WHEN n_distinct > 1 THEN n_distinct ELSE 0 END) AS BIGINT) AS same_ms
FROM m GROUP BY 1, 2
"""


def late_ticks(spark: SparkSession, base_dir: str, delay_s: float = 3600.0) -> DataFrame:
    """Arrival lag per pair and UTC day, with the count beyond ``delay_s``."""
    return T.late_ticks(tables.fx_ticks(spark, base_dir), delay_s)


LATE_TICKS_SQL = """
WITH l AS (
  SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day,
         (epoch_us(received_at) - time_msc * 1000) / 1e6 AS lag_s
  FROM fx_ticks
)
SELECT pair, day, count(*) AS n, count(*) FILTER (WHERE lag_s > 3600) AS n_late, max(lag_s) AS max_lag_s
FROM l GROUP BY pair, day
"""


def hourly_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly realised volatility of the mid price per pair."""
    return T.hourly_volatility(tables.fx_ticks(spark, base_dir))


HOURLY_VOLATILITY_SQL = """
WITH q AS (SELECT DISTINCT * FROM fx_ticks WHERE (flags & 6) <> 0),
h AS (
  SELECT pair, time_msc - (time_msc % 3600000) AS hms, (bid + ask) / 2 AS mid,
         time_msc, received_at, bid, ask FROM q
), r AS (
  SELECT pair, hms,
         ln(mid / lag(mid) OVER (PARTITION BY pair, hms ORDER BY time_msc, received_at, bid, ask)) AS lr
  FROM h
)
SELECT pair, make_timestamp(hms * 1000) AS hour, count(*) AS n_ticks,
       sqrt(coalesce(sum(lr * lr), 0)) AS rv
FROM r GROUP BY pair, hms
"""




def pair_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely every two pairs moved together, per month."""
    return T.pair_correlations(stored_once(T.daily_bars(tables.fx_ticks(spark, base_dir)).select("pair", "day", "ret"), "daily_returns"))


# Pearson correlation of daily returns over the days that both pairs have one.
PAIR_CORRELATIONS_SQL = """
WITH mids AS (
  SELECT pair, CAST(make_timestamp(time_msc * 1000) AS DATE) AS day, arg_max((bid + ask) / 2, (time_msc, received_at, bid, ask)) AS close
  FROM fx_ticks WHERE (flags & 6) <> 0 GROUP BY ALL
), bars AS (
  SELECT pair, day, close / lag(close) OVER (PARTITION BY pair ORDER BY day) - 1 AS ret FROM mids
)
SELECT CAST(date_trunc('month', a.day) AS DATE) AS month, a.pair AS pair_a, b.pair AS pair_b, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS corr
FROM bars a JOIN bars b ON a.day = b.day AND a.pair < b.pair
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL GROUP BY ALL
"""
