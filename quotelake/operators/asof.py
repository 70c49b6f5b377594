"""Last quotes at given instants: an index over the quote ticks that answers many lookups in one pass.

Every tick belongs to the first checkpoint at or after it. Checkpoints are the
wanted instants and the ends of all minutes, so the index holds one quote per
checkpoint that has any: its size is bounded by pairs x minutes plus the
instants, not by the ticks. Ticks are aggregated where they are read and never
sorted. The answer to an instant is the last quote among the checkpoints up to
it, first within its day, then from earlier days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import ms_instant
from quotelake.operators.ticks import MINUTE_MS, kind_filter
from quotelake.session import stored_once

DAY_MS = 86_400_000
# Instants up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_INSTANTS = 500_000


def instant_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / 1000).cast("long")


def last_quotes(instants: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each distinct ``(pair, ms)``, ``quote``: the last quote tick of the pair at or before ``ms``.

    Of several quotes at one instant the last has the greatest received_at, then
    bid, then ask. ``quote`` is null without such a tick. Instants without pair
    or time have no row.
    """
    wanted = stored_once(instants.select("pair", "ms").where("pair is not null and ms is not null").distinct(), "instants")
    minute = lambda ms: F.floor(ms / F.lit(MINUTE_MS)).alias("minute")
    cuts = wanted.groupBy("pair", minute(F.col("ms"))).agg(F.collect_set("ms").alias("cuts"))
    if wanted.limit(BROADCAST_INSTANTS + 1).count() <= BROADCAST_INSTANTS:
        cuts = F.broadcast(cuts)
    quotes = kind_filter(ticks, "quote").select(
        "pair", minute(F.col("time_msc")), "time_msc", F.struct("time_msc", "received_at", "bid", "ask").alias("quote")
    )
    checkpoint = F.coalesce(
        F.array_min(F.filter("cuts", lambda cut: cut >= F.col("time_msc"))), (F.col("minute") + 1) * MINUTE_MS - 1
    )
    index = quotes.join(cuts, ["pair", "minute"], "left").groupBy("pair", checkpoint.alias("ms")).agg(F.max("quote").alias("quote"))
    rows = wanted.join(index, ["pair", "ms"], "full_outer").join(wanted.withColumn("asked", F.lit(True)), ["pair", "ms"], "left")
    rows = rows.withColumn("day", F.floor(F.col("ms") / F.lit(DAY_MS)))
    today = Window.partitionBy("pair", "day").orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("pair").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("pair", "day").agg(F.max("quote").alias("last")).select(
        "pair", "day", F.last("last", ignorenulls=True).over(before).alias("earlier")
    )
    found = rows.withColumn("latest", F.last("quote", ignorenulls=True).over(today)).where("asked")
    return found.join(days, ["pair", "day"]).select("pair", "ms", F.coalesce("latest", "earlier").alias("quote"))


def quote_at(articles: DataFrame, ticks: DataFrame, ts_col: str = "publish_date") -> DataFrame:
    """Add quote_ts, bid, ask and staleness_s: the last quote tick at or before ``ts_col``.

    ``articles`` must hold ``pair`` and is read twice, so pass a stored table.
    Values are null without such a tick.
    """
    found = last_quotes(articles.select("pair", instant_ms(F.col(ts_col)).alias("ms")), ticks)
    out = articles.withColumn("ms", instant_ms(F.col(ts_col))).join(found, ["pair", "ms"], "left")
    quote_ts = ms_instant(F.col("quote.time_msc"))
    return out.select(
        *articles.columns, quote_ts.alias("quote_ts"), "quote.bid", "quote.ask",
        ((F.unix_micros(F.col(ts_col)) - F.unix_micros(quote_ts)) / 1e6).alias("staleness_s"),
    )


def price_reaction(articles: DataFrame, ticks: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """One row per article of ``articles(pair, url, publish_date)`` and horizon in minutes: mid prices before and after.

    ``mid_before`` is the mid of the last quote at or before publication,
    ``mid_after`` that of the last quote after it and within the horizon.
    """
    published = instant_ms(F.col("publish_date"))
    rows = stored_once(articles.select(
        "pair", "url", "publish_date", published.alias("ms"), F.explode(F.array(*map(F.lit, horizons))).alias("horizon_min")
    ).withColumn("until", F.col("ms") + F.col("horizon_min").cast("long") * MINUTE_MS), "reactions")
    found = stored_once(last_quotes(rows.select("pair", F.explode(F.array("ms", "until")).alias("ms")), ticks), "quotes")
    mid = lambda quote: (F.col(f"{quote}.bid") + F.col(f"{quote}.ask")) / 2
    out = (
        rows.join(found.withColumnRenamed("quote", "old"), ["pair", "ms"], "left")
        .join(found.select("pair", F.col("ms").alias("until"), F.col("quote").alias("new")), ["pair", "until"], "left")
        .withColumn("mid_before", mid("old")).withColumn("mid_after", F.when(F.col("new.time_msc") > F.col("ms"), mid("new")))
    )
    ret = F.when(F.col("mid_before") != 0, F.col("mid_after") / F.col("mid_before") - 1)
    return out.select("pair", "url", "horizon_min", "publish_date", "mid_before", "mid_after", ret.alias("ret"))
