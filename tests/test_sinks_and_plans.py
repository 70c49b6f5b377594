"""Day-partitioned sinks, merges, the as-of join and story grouping.

Ticks, pages and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from quotelake.operators.asof import quote_at
from quotelake.operators.stories import story_groups
from quotelake.plans import backfill as B

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _days(spark):
    return spark.createDataFrame([("EURUSD", D1), ("EURUSD", D2)], "pair string, tick_date date")


def test_upsert_is_idempotent(spark):
    cols = "pair string, query string, search_date date, page int, pos int, title string"
    old = spark.createDataFrame([("P", "q", D1, 1, 0, "old"), ("P", "q", D1, 1, 1, "keep")], cols)
    new = spark.createDataFrame([("P", "q", D1, 1, 0, "new"), ("P", "q", D1, 2, 0, "added")], cols)
    once = B.upsert(old, new)
    twice = B.upsert(once, new)
    want = {(1, 0, "new"), (1, 1, "keep"), (2, 0, "added")}
    assert {(r.page, r.pos, r.title) for r in once.collect()} == want
    assert {(r.page, r.pos, r.title) for r in twice.collect()} == want


def test_quote_at_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 2, 10, 0, 0)
    ms = lambda d: int(d.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ticks = [
        ("EURUSD", ms(base), 1.0, 1.1, 6, base), ("EURUSD", ms(base), 1.2, 1.3, 6, base + dt.timedelta(seconds=1)),
        ("EURUSD", ms(base + dt.timedelta(hours=3)), 2.0, 2.1, 2, base), ("EURUSD", ms(base + dt.timedelta(hours=4)), 9.0, 9.1, 8, base),
        ("GBPUSD", ms(base), 5.0, 5.1, 4, base),
    ]
    t = spark.createDataFrame([(p, m // 1000, m, b, a, 0.0, 0, f, r) for p, m, b, a, f, r in ticks],
                              "pair string, time long, time_msc long, bid double, ask double, last double, volume long, flags int, received_at timestamp")
    arts = spark.createDataFrame([
        ("EURUSD", "u1", base), ("EURUSD", "u2", base - dt.timedelta(seconds=1)),
        ("EURUSD", "u3", base + dt.timedelta(hours=2)), ("EURUSD", "u4", base + dt.timedelta(days=3)),
        ("USDJPY", "u5", base), ("EURUSD", "u6", None),
    ], "pair string, url string, publish_date timestamp")
    got = {r.url: (r.bid, r.staleness_s) for r in quote_at(arts, t).collect()}
    assert got["u1"] == (1.2, 0.0)
    assert got["u2"] == (None, None)
    assert got["u3"] == (1.2, 7200.0)
    assert got["u4"][0] == 2.0
    assert got["u5"] == (None, None) and got["u6"] == (None, None)


def test_story_groups_match_union_find(spark):
    nodes = [
        ("https://a.test/x?utm=1", "Rates Rise | A"), ("https://a.test/x", "Other"),
        ("https://b.test/y", "RATES rise! | B"), ("https://c.test/z", "Alone"), ("https://d.test/w", ""),
        ("https://e.test/v", ""),
    ]
    df = spark.createDataFrame(nodes, "url string, title string")
    got = {r.url: (r.story_id, r.story_size) for r in story_groups(df).collect()}
    big = sorted(u for u, _ in nodes[:3])
    for u in big:
        assert got[u] == (big[0], 3)
    assert got["https://c.test/z"] == ("https://c.test/z", 1)
    assert got["https://d.test/w"][1] == 1 and got["https://e.test/v"][1] == 1


def _union_find_groups(nodes, link_keys):
    parent = {u: u for u, _ in nodes}

    def find(u):
        while parent[u] != u:
            u = parent[u]
        return u

    by_key = {}
    for u, t in nodes:
        for k in link_keys(u, t):
            by_key.setdefault(k, []).append(u)
    for members in by_key.values():
        for v in members[1:]:
            a, b = find(members[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for u, _ in nodes:
        comps.setdefault(find(u), []).append(u)
    return {u: (min(m), len(m)) for m in comps.values() for u in m}


def test_story_groups_long_chain(spark):
    # A 41-node chain alternating title links and same-page links, least URL at the far end,
    # plus a separate pair: labels must travel the whole chain.
    nodes = []
    for k in range(20):
        base = f"https://h{19 - k:02d}.test/a"
        nodes.append((f"{base}?v=1", f"story {k}"))
        nodes.append((f"{base}?v=2", f"story {k + 1}"))
    nodes.append(("https://zz.test/a", "story 20"))
    nodes += [("https://q.test/1", "lone pair"), ("https://q.test/2", "Lone  Pair")]
    df = spark.createDataFrame(nodes, "url string, title string")
    got = {r.url: (r.story_id, r.story_size) for r in story_groups(df).collect()}

    def keys(u, t):
        norm = " ".join(t.lower().split())
        return [("t", norm), ("u", u.split("?")[0])]

    assert got == _union_find_groups(nodes, keys)
    assert got["https://zz.test/a"][1] == 41
