"""Conversation repair against an exhaustive search. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from types import SimpleNamespace

from quotelake.llm import turns

PLAIN = "conv_id long, turn long, role string, text string, at int"


def _search(marks):
    """Cheapest cost and ASCII-least edits, by trying all edit strings in order of cost."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if 2 * i == len(marks) and last in ("", "a"):
            return cost, audit
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if not audit.endswith("III"):
            for role in set(follow) & {"u", "a"}:
                heapq.heappush(queue, (cost + 3, audit + "I", i, role))
        if 2 * i < len(marks):
            initial, fault = marks[2 * i : 2 * i + 2]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last))
            if fault not in "bd":
                cost += 3 * (fault == "t")
                if initial in follow:
                    heapq.heappush(queue, (cost, audit + "K", i + 1, initial))
                for role in set(follow) & {"u", "a"}:
                    heapq.heappush(queue, (cost + 3, audit + "R", i + 1, role))


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(4)
    for _ in range(1500):
        n = rng.randint(0, 7)
        marks = "".join(rng.choice("uuas-") + rng.choice("----tbd") for _ in range(n))
        want = _search(marks)
        best = turns.cheapest_edits(marks)
        assert min((best[end][0], str(best[end][1])) for end in ("", "a") if end in best) == want
        a, b = sorted(rng.randint(0, n) for _ in range(2))
        parts = [marks[: 2 * a], marks[2 * a : 2 * b], marks[2 * b :]]
        ways = [[SimpleNamespace(start=s, end=e, cost=c, audit=x) for s, e, c, x in turns._slice_edits(part, k > 0)] for k, part in enumerate(parts)]
        assert turns._join_slices([SimpleNamespace(ways=w) for w in ways]) == want


def test_edit_lists_compare_like_strings_even_when_hashes_collide(monkeypatch):
    rng = random.Random(2)
    for prime in (turns.PRIME, 3):
        monkeypatch.setattr(turns, "PRIME", prime)
        lists = [turns.Edits()]
        for _ in range(300):
            lists.append(turns.Edits(rng.choice(lists), rng.choice("DK")))
        if prime == 3:  # a hash this short can also hide a difference from the search, but not from the walk back
            lists = [x for x in lists if x.length < 3]
        for _ in range(4000):
            a, b = rng.choice(lists), rng.choice(lists)
            assert (a < b) == (str(a) < str(b))


def test_repaired_turns_alternate(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi.", 0), (1, 2, "assistant", "Hello.", 0),
        (2, 0, "user", "Hi.", 0), (2, 1, "user", "Are you there?", 0), (2, 5, "assistant", "Yes.", 0),
        (3, 0, "assistant", "Hello.", 0), (3, None, "user", None, 0),
        (4, 0, "user", "Again.", 0), (4, 0, "user", "Again.", 0), (4, 1, None, "Sure", 0), (None, 0, "user", "Lost.", 0),
    ]
    ordered = turns.order_turns(spark.createDataFrame(rows, PLAIN))
    audits = turns.audit_turns(ordered)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 0, 0, 1, 3, "KIKK"), 3: (0, 1, 0, 0, 0, 7, "DIK"), 4: (0, 0, 1, 1, 2, 10, "KDR"),
    }
    repaired = {}
    for r in turns.repair_turns(ordered, audits).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[2] == ["user:Hi.", "assistant:", "user:Are you there?", "assistant:Yes."]
    assert repaired[3] == ["user:", "assistant:Hello."] and repaired[4] == ["user:Again.", "assistant:Sure"]
    digests = {r.conv_id: r.repaired_sha256 for r in turns.digest_turns(turns.repair_turns(ordered, audits)).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in repaired.items()}


def test_a_conversation_over_many_tasks_is_repaired_whole(spark):
    rng = random.Random(9)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice(['.', '.', ''])}", 0) for i in range(600)] + [(8, 0, "user", "x" * 200_000, 0)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ordered = turns.order_turns(spark.createDataFrame(rows, PLAIN))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ordered.where("conv_id = 7").select("slice").distinct().count() > 1
    marks = "".join(r.initial + r.fault for r in ordered.where("conv_id = 7").orderBy("at").collect())
    best = turns.cheapest_edits(marks)
    want = min((best[end][0], str(best[end][1])) for end in ("", "a") if end in best)
    got = {r.conv_id: (r.cost, r.audit) for r in turns.audit_turns(ordered).collect()}
    assert got == {7: want, 8: (4, "D")}


def test_no_turns_give_no_conversations(spark):
    ordered = turns.order_turns(spark.createDataFrame([], PLAIN))
    audits = turns.audit_turns(ordered)
    assert audits.count() == 0 and turns.digest_turns(turns.repair_turns(ordered, audits)).count() == 0
