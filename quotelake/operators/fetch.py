"""Fetching pages politely: each URL once, with a delay between hits on one domain.

The plan is a Spark job: URLs are deduplicated, and each gets a ``slot`` (its
1-based position within its domain) and a start offset of ``(slot - 1) *
delay_s``. Live fetching runs in ``mapInPandas`` over partitions clustered
by domain, so one domain's requests stay in one task and keep their spacing
while many domains run side by side. The transport is a caller-supplied
function ``url -> (status, content_type, body, error, elapsed_ms)``; failures
become rows, never exceptions. A busy domain may be shared by several tasks:
each owns fixed time slots of the domain. Fetching is a side effect, so callers write
the responses to storage before any later step reads them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "url string, domain string, kind string, slot int, status int, content_type string, "
    "body string, error string, fetched_at timestamp, elapsed_ms int"
)

Transport = Callable[[str], tuple]


def fetch_plan(urls: DataFrame, delay_s: float = 0.0, salt_buckets: int = 16) -> DataFrame:
    """One row per distinct URL (url, domain, kind) with its slot and start offset.

    Slots are numbered densely within a domain without sorting a whole
    domain in one task: URLs are ranked inside ``(domain, salt)`` buckets,
    and each bucket is offset by the sizes of the domain's earlier buckets
    (a table of at most domains x ``salt_buckets`` rows).
    """
    distinct = urls.groupBy("url").agg(F.min(F.struct("kind", "domain")).alias("k")).select(
        "url", F.col("k.domain").alias("domain"), F.col("k.kind").alias("kind"),
        F.pmod(F.xxhash64("url"), F.lit(salt_buckets)).cast("int").alias("salt"),
    )
    w = Window.partitionBy("domain", "salt").orderBy("kind", "url")
    ranked = distinct.withColumn("rn", F.row_number().over(w))
    sizes = ranked.groupBy("domain", "salt").agg(F.count(F.lit(1)).alias("n"))
    w_off = Window.partitionBy("domain").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(w_off), F.lit(0))).drop("n")
    plan = ranked.join(offsets, ["domain", "salt"]).withColumn(
        "slot", (F.col("offset") + F.col("rn")).cast("int")
    )
    return plan.select(
        "url", "domain", "kind", "slot",
        ((F.col("slot") - 1) * F.lit(float(delay_s))).cast("double").alias("start_offset_s"),
    )


def next_slot(now: float, delay_s: float, lane: int, lanes: int) -> float:
    """The next instant at or after ``now`` at which ``lane`` of ``lanes`` may send a request.

    Time is cut into slots of one and a half delays that belong to the lanes in
    turn. A request goes out in the first third of its slot, so requests of
    different lanes are at least ``delay_s`` apart.
    """
    width = 1.5 * delay_s
    slot = int(now // width)
    if slot % lanes == lane and now - slot * width <= width / 3:
        return now
    return (slot + 1 + (lane - slot - 1) % lanes) * width


def fetch_live(plan: DataFrame, transport: Transport, delay_s: float = 0.0,
               partitions: int | None = None, lanes: int = 1) -> DataFrame:
    """Run the plan with ``transport``; requests to one domain are at least ``delay_s`` apart.

    With ``lanes`` above 1 that many tasks share a domain, for transports
    slower than the delay. Executors' clocks must then agree to half a delay.
    """
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    ordered = (
        plan.withColumn("lane", F.pmod("slot", F.lit(lanes)).cast("int"))
        .repartition(n, "domain", "lane").sortWithinPartitions("domain", "lane", "slot")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_hit: dict[str, float] = {}
        for b in batches:
            out = []
            for url, domain, kind, slot, lane in zip(b["url"], b["domain"], b["kind"], b["slot"], b["lane"]):
                due = last_hit.get(domain, -1e18) + delay_s
                while delay_s and (now := time.time()) < (due := next_slot(max(due, now), delay_s, lane, lanes) if lanes > 1 else due):
                    time.sleep(due - now)
                last_hit[domain] = time.time()
                started = pd.Timestamp.now(tz="UTC").tz_localize(None)
                try:
                    status, ctype, body, error, elapsed = transport(url)
                except Exception as exc:
                    status, ctype, body, error, elapsed = None, None, None, f"{type(exc).__name__}: {exc}", None
                out.append((url, domain, kind, slot, status, ctype, body, error, started, elapsed))
            yield pd.DataFrame(out, columns=[
                "url", "domain", "kind", "slot", "status", "content_type", "body", "error",
                "fetched_at", "elapsed_ms",
            ]).astype({"status": "Int32", "slot": "Int32", "elapsed_ms": "Int32"})

    return ordered.select("url", "domain", "kind", "slot", "lane").mapInPandas(run, RESPONSE_SCHEMA)


def replay(plan: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer the plan from stored responses (url, status, content_type, body, error,
    fetched_at, elapsed_ms, fetch_id): the latest stored response of each URL, or a
    'not stored' failure."""
    w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    latest = stored.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "fetch_id")
    out = plan.join(latest, "url", "left")
    return out.select(
        "url", "domain", "kind", "slot", "status", "content_type", "body",
        F.when(F.col("fetched_at").isNull(), F.lit("not stored")).otherwise(F.col("error")).alias("error"),
        "fetched_at", "elapsed_ms",
    )
