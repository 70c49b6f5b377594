"""Tick operators over the quote feed (``pair, time, time_msc, bid, ask, last,
volume, flags, received_at``).

The feed is the largest table, and one pair may hold a third of its rows, so
nothing here orders or groups a whole pair in one task:

* per-day and per-hour counts are hash aggregates with map-side partial
  aggregation;
* order-dependent work (dedup, first/last tick, returns, gaps) runs in
  ``(pair, minute)`` or ``(pair, hour)`` partitions and is rolled up through
  small per-bucket tables, whose size is bounded by pairs x calendar span, not
  by the tick count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import ms_floor, ms_instant, ms_utc_day

# Change bits of a tick's flags: 2 bid, 4 ask, 8 last, 16 volume.
QUOTE_MASK = 6
TRADE_MASK = 24
KIND_MASKS = {"all": None, "quote": QUOTE_MASK, "trade": TRADE_MASK}

MINUTE_MS = 60_000
HOUR_MS = 3_600_000

TICK_COLUMNS = [
    "pair", "time", "time_msc", "bid", "ask", "last", "volume", "flags", "received_at",
]


def _utc_ms(value) -> int:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def kind_filter(ticks: DataFrame, kind: str = "all") -> DataFrame:
    """Keep ticks of one kind: 'all', 'quote' (bid or ask changed) or 'trade'."""
    if kind not in KIND_MASKS:
        raise ValueError(f"unknown tick kind {kind!r}; use one of {sorted(KIND_MASKS)}")
    mask = KIND_MASKS[kind]
    if mask is None:
        return ticks
    return ticks.where(F.col("flags").bitwiseAND(F.lit(mask)) != 0)


def is_quote(flags: str = "flags") -> Column:
    return F.col(flags).bitwiseAND(F.lit(QUOTE_MASK)) != 0


def range_scan(ticks: DataFrame, pair: str, start, end) -> DataFrame:
    """One pair's ticks with ``start <= time_msc < end`` (UTC instants).

    The bounds become literal filters on stored columns, so the Parquet scan
    receives them as pushed filters and skips row groups.
    """
    lo, hi = _utc_ms(start), _utc_ms(end)
    return (
        ticks.where((F.col("pair") == pair) & (F.col("time_msc") >= lo) & (F.col("time_msc") < hi))
        .select(
            "pair",
            ms_instant(F.col("time_msc")).alias("ts"),
            "time", "time_msc", "bid", "ask", "last", "volume", "flags",
        )
    )


def with_day(ticks: DataFrame, name: str = "day") -> DataFrame:
    return ticks.withColumn(name, ms_utc_day(F.col("time_msc")))


def daily_summary(ticks: DataFrame, days: DataFrame) -> DataFrame:
    """Tick counts per job day (``days``: pair, day), zero-filled.

    Ticks are first narrowed to the job pairs (a semi join against the small
    day table), then reduced per pair and day with partial aggregation; only
    the reduced rows meet the day table.
    """
    job_pairs = days.select("pair").distinct()
    per_day = (
        with_day(ticks.join(job_pairs, "pair", "left_semi"))
        .groupBy("pair", "day")
        .agg(
            F.count(F.lit(1)).alias("n_ticks"),
            F.count(F.when(is_quote(), 1)).alias("n_quote"),
            F.min("time_msc").alias("first_ms"),
            F.max("time_msc").alias("last_ms"),
        )
    )
    return (
        days.select("pair", "day").distinct()
        .join(per_day, ["pair", "day"], "left")
        .select(
            "pair", "day",
            F.coalesce("n_ticks", F.lit(0)).cast("long").alias("n_ticks"),
            F.coalesce("n_quote", F.lit(0)).cast("long").alias("n_quote"),
            ms_instant(F.col("first_ms")).alias("first_ts"),
            ms_instant(F.col("last_ms")).alias("last_ts"),
        )
    )


def distinct_quotes_by_minute(ticks: DataFrame) -> DataFrame:
    """Quote ticks with exact repeats removed, hash-partitioned by pair and minute.

    One shuffle on ``(pair, minute_ms)`` serves the dedup and every later
    per-minute window or aggregate, and a minute of one pair is always small.
    """
    return (
        kind_filter(ticks.select(*TICK_COLUMNS), "quote")
        .withColumn("minute_ms", F.col("time_msc") - F.pmod("time_msc", F.lit(MINUTE_MS)))
        .repartition("pair", "minute_ms")
        .dropDuplicates()
    )


def _order_key() -> Column:
    """Tick order within a pair: time_msc, then received_at, then bid, then ask."""
    return F.struct("time_msc", "received_at", "bid", "ask")


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bid and ask bars from distinct quote ticks."""
    q = distinct_quotes_by_minute(ticks)
    bars = q.groupBy("pair", "minute_ms").agg(
        F.min(_order_key()).alias("o"),
        F.max(_order_key()).alias("c"),
        F.max("bid").alias("high_bid"),
        F.min("bid").alias("low_bid"),
        F.max("ask").alias("high_ask"),
        F.min("ask").alias("low_ask"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return bars.select(
        "pair",
        ms_instant(F.col("minute_ms")).alias("minute"),
        F.col("o.bid").alias("open_bid"), "high_bid", "low_bid", F.col("c.bid").alias("close_bid"),
        F.col("o.ask").alias("open_ask"), "high_ask", "low_ask", F.col("c.ask").alias("close_ask"),
        F.col("n_ticks").cast("long").alias("n_ticks"),
    )


def _mid() -> Column:
    return (F.col("bid") + F.col("ask")) / 2


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Daily mid-price bars and close-to-close returns per pair.

    Distinct quote ticks are reduced per minute (first, last, extremes), then
    rolled up per UTC day; the return is a lag over the daily rows of a pair,
    which number at most the days in the span.
    """
    q = distinct_quotes_by_minute(ticks).withColumn("mid", _mid())
    per_minute = q.groupBy("pair", "minute_ms").agg(
        F.min(F.struct(_order_key().alias("k"), F.col("mid").alias("mid"))).alias("o"),
        F.max(F.struct(_order_key().alias("k"), F.col("mid").alias("mid"))).alias("c"),
        F.max("mid").alias("hi"),
        F.min("mid").alias("lo"),
        F.count(F.lit(1)).alias("n"),
    )
    per_day = (
        per_minute.withColumn("day", ms_utc_day(F.col("minute_ms")))
        .groupBy("pair", "day")
        .agg(
            F.min("o").alias("o"), F.max("c").alias("c"),
            F.max("hi").alias("high"), F.min("lo").alias("low"),
            F.sum("n").alias("n_ticks"),
        )
    )
    w = Window.partitionBy("pair").orderBy("day")
    return per_day.select(
        "pair", "day",
        F.col("o.mid").alias("open"), "high", "low", F.col("c.mid").alias("close"),
        F.col("n_ticks").cast("long").alias("n_ticks"),
        (F.col("c.mid") / F.lag(F.col("c.mid")).over(w) - 1).alias("ret"),
    )


def spread_stats_daily(ticks: DataFrame) -> DataFrame:
    """Spread mean, extremes and share of wide quotes per pair and UTC day.

    Two passes over the quote ticks: daily means (partial aggregation), then a
    count of ticks above three times their day's mean against that small
    per-day table.
    """
    q = with_day(kind_filter(ticks, "quote")).select(
        "pair", "day", (F.col("ask") - F.col("bid")).alias("spread")
    )
    stats = q.groupBy("pair", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("spread").alias("avg_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
    )
    wide = (
        q.join(stats.select("pair", "day", "avg_spread"), ["pair", "day"])
        .groupBy("pair", "day")
        .agg(F.count(F.when(F.col("spread") > 3 * F.col("avg_spread"), 1)).alias("n_wide"))
    )
    return stats.join(wide, ["pair", "day"]).select(
        "pair", "day", F.col("n").cast("long").alias("n"),
        "avg_spread", "min_spread", "max_spread",
        (F.col("n_wide") / F.col("n")).alias("wide_share"),
    )


def spread_quantiles_approx(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile spread per pair and UTC day.

    ``percentile_approx`` merges partial sketches, so no day is gathered in
    one place; with ``accuracy`` a the rank error is at most n / a.
    """
    q = with_day(kind_filter(ticks, "quote")).select(
        "pair", "day", (F.col("ask") - F.col("bid")).alias("spread")
    )
    out = q.groupBy("pair", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return out.select(
        "pair", "day", F.col("n").cast("long").alias("n"),
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
    )


def tick_gaps(ticks: DataFrame, min_gap_s: float = 3600.0, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive distinct tick instants.

    Gaps inside a time bucket come from a lag window within ``(pair, bucket)``;
    gaps that span buckets come from the first and last instant of consecutive
    non-empty buckets, a table of at most pairs x buckets rows.
    """
    inst = (
        ticks.select("pair", "time_msc").distinct()
        .withColumn("bucket", F.floor(F.col("time_msc") / F.lit(bucket_ms)))
    )
    w_in = Window.partitionBy("pair", "bucket").orderBy("time_msc")
    inner = inst.select(
        "pair", F.lag("time_msc").over(w_in).alias("a"), F.col("time_msc").alias("b")
    )
    edges = inst.groupBy("pair", "bucket").agg(
        F.min("time_msc").alias("first_ms"), F.max("time_msc").alias("last_ms")
    )
    w_b = Window.partitionBy("pair").orderBy("bucket")
    across = edges.select(
        "pair", F.lag("last_ms").over(w_b).alias("a"), F.col("first_ms").alias("b")
    )
    gaps = inner.unionByName(across).where(F.col("a").isNotNull())
    gaps = gaps.where((F.col("b") - F.col("a")) > F.lit(min_gap_s * 1000.0))
    return gaps.select(
        "pair",
        ms_instant(F.col("a")).alias("gap_start"),
        ms_instant(F.col("b")).alias("gap_end"),
        ((F.col("b") - F.col("a")) / 1000.0).alias("gap_s"),
    )


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Exact repeats and same-millisecond ticks per pair and UTC day.

    Rows are hash-partitioned once on ``(pair, time_msc)``; the distinct-row
    count and the per-millisecond count then need no further shuffle, and only
    the small per-millisecond summary is regrouped by day.
    """
    rows = ticks.select(*TICK_COLUMNS).repartition("pair", "time_msc")
    distinct_rows = rows.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_ms = distinct_rows.groupBy("pair", "time_msc").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    out = with_day(per_ms).groupBy("pair", "day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.sum(F.when(F.col("n_distinct") > 1, F.col("n_distinct")).otherwise(0)).alias("same_ms"),
    )
    return out.select(
        "pair", "day",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeated"),
        F.col("same_ms").cast("long").alias("same_ms"),
    )


def late_ticks(ticks: DataFrame, delay_s: float = 3600.0) -> DataFrame:
    """Arrival lag (received_at minus the tick instant) per pair and UTC day."""
    lag_s = (F.unix_micros("received_at") - F.col("time_msc") * 1000) / 1e6
    return (
        with_day(ticks.select("pair", "time_msc", "received_at"))
        .withColumn("lag_s", lag_s)
        .groupBy("pair", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("lag_s") > F.lit(float(delay_s)), 1)).alias("n_late"),
            F.max("lag_s").alias("max_lag_s"),
        )
        .select(
            "pair", "day", F.col("n").cast("long").alias("n"),
            F.col("n_late").cast("long").alias("n_late"), "max_lag_s",
        )
    )


def hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Hourly realised volatility of the mid price per pair.

    Squared log returns between consecutive distinct quote ticks are summed
    inside each minute (a window within ``(pair, minute)``); returns that cross
    a minute boundary are added from the first and last mid of consecutive
    minutes of the same hour, at most 60 rows per window.
    """
    q = distinct_quotes_by_minute(ticks).withColumn("mid", _mid())
    w_in = Window.partitionBy("pair", "minute_ms").orderBy("time_msc", "received_at", "bid", "ask")
    r = F.log(F.col("mid") / F.lag("mid").over(w_in))
    per_minute = (
        q.withColumn("r2", r * r)
        .groupBy("pair", "minute_ms")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("r2"), F.lit(0.0)).alias("r2"),
            F.min(F.struct(_order_key().alias("k"), F.col("mid").alias("mid"))).alias("o"),
            F.max(F.struct(_order_key().alias("k"), F.col("mid").alias("mid"))).alias("c"),
        )
        .withColumn("hour_ms", F.col("minute_ms") - F.pmod("minute_ms", F.lit(HOUR_MS)))
    )
    w_h = Window.partitionBy("pair", "hour_ms").orderBy("minute_ms")
    edge = F.log(F.col("o.mid") / F.lag("c.mid").over(w_h))
    per_hour = (
        per_minute.withColumn("e2", F.coalesce(edge * edge, F.lit(0.0)))
        .groupBy("pair", "hour_ms")
        .agg(F.sum("n").alias("n_ticks"), F.sum(F.col("r2") + F.col("e2")).alias("ss"))
    )
    return per_hour.select(
        "pair",
        ms_instant(F.col("hour_ms")).alias("hour"),
        F.col("n_ticks").cast("long").alias("n_ticks"),
        F.sqrt("ss").alias("rv"),
    )


def minute_floor(col: str = "time_msc") -> Column:
    return ms_floor(F.col(col), MINUTE_MS)


def pair_correlations(bars: DataFrame) -> DataFrame:
    """Per month and two pairs: days on which both have a return, and the correlation of the returns.

    ``bars`` holds pair, day and ret; it is read twice, so pass a stored table. A
    correlation needs three common days and two series that vary.
    """
    returns = bars.where("ret is not null")
    side = lambda name: returns.select("day", F.col("pair").alias(f"pair_{name}"), F.col("ret").alias(name))
    known = (F.count("*") >= 3) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))))
    return side("a").join(side("b"), "day").where("pair_a < pair_b").groupBy(F.trunc("day", "month").alias("month"), "pair_a", "pair_b").agg(
        F.count("*").alias("n_days"), F.when(known, corr).alias("corr")
    )
