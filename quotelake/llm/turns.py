"""Repair of conversation structure: the cheapest edits that make the turns alternate, and the repaired turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.joins import saved
from quotelake.llm.text import map_texts

WORDY = r"[^\x20\x09-\x0D]"
WAYS = "array<struct<start:string,end:string,cost:bigint,audit:string>>"
# The role initials that may follow the last one; an empty string stands for no turn so far.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
DELETE, KEEP, INSERT, REROLE = "DKIR"
PRICE = {DELETE: 4, KEEP: 0, INSERT: 3, REROLE: 3}
TRUNCATED = 3
BASE, PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """A list of edits that shares its beginning with others: one edit, a rolling hash, and links 1, 2, 4, ... edits back."""

    __slots__ = ("edit", "length", "digest", "back")

    def __init__(self, before: Edits | None = None, edit: str = "") -> None:
        self.edit, self.length, self.digest, self.back = edit, 0, 0, []
        if before:
            self.length, self.digest = before.length + 1, (before.digest * BASE + ord(edit)) % PRIME
            self.back = [before]
            while len(far := self.back[-1].back) >= len(self.back):
                self.back.append(far[len(self.back) - 1])

    def first(self, length: int) -> Edits:
        """The beginning with so many edits."""
        at, excess = self, self.length - length
        while excess:
            step = excess.bit_length() - 1
            at, excess = at.back[step], excess - (1 << step)
        return at

    def __lt__(self, other: Edits) -> bool:
        """ASCII order, by the first edit in which the two differ."""
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        if a.digest != b.digest:
            for step in reversed(range(len(a.back))):
                if step < len(a.back) and a.back[step].digest != b.back[step].digest:
                    a, b = a.back[step], b.back[step]
            x, y = a.back[0], b.back[0]
        else:
            x, y = a, b
        # Equal hashes are no proof: walk back to the shared edits and note any earlier difference.
        while x is not y:
            if x.edit != y.edit:
                a, b = x, y
            x, y = x.back[0], y.back[0]
        return a.edit < b.edit if a.edit != b.edit else self.length < other.length

    def __str__(self) -> str:
        found, at = [], self
        while at.back:
            found.append(at.edit)
            at = at.back[0]
        return "".join(reversed(found))


def cheapest_edits(marks: str, start: str = "") -> dict[str, tuple[int, Edits]]:
    """For each last initial that a run of turns can end with: the least cost and its ASCII-least edits.

    ``marks`` holds two letters a turn: its role's initial and its fault (``b``
    blank, ``d`` duplicate, ``t`` truncated, ``-`` none). ``start`` is the last
    initial before the run. Two lists of equal cost after the same turns never
    begin one with the other, since only inserts differ and each has a price; so
    the lesser one stays less whatever follows.
    """
    best = _with_inserts({start: (0, Edits())})
    for i in range(0, len(marks), 2):
        initial, fault = marks[i], marks[i + 1]
        after: dict[str, tuple[int, Edits]] = {}
        for last, (cost, edits) in best.items():
            _offer(after, last, cost, edits, DELETE)
            if fault not in "bd":
                cost += TRUNCATED if fault == "t" else 0
                for role in NEXT[last]:
                    if role == initial:
                        _offer(after, role, cost, edits, KEEP)
                    elif role in ROLES:
                        _offer(after, role, cost, edits, REROLE)
        best = _with_inserts(after)
    return best


def _offer(best: dict[str, tuple[int, Edits]], last: str, cost: int, edits: Edits, edit: str) -> bool:
    """Takes ``edits`` and one more edit as the way to end with ``last`` if that is better than the known way."""
    cost += PRICE[edit]
    if last in best and cost > best[last][0]:
        return False
    edits = Edits(edits, edit)
    if last in best and cost == best[last][0] and not edits < best[last][1]:
        return False
    best[last] = cost, edits
    return True


def _with_inserts(best: dict[str, tuple[int, Edits]]) -> dict[str, tuple[int, Edits]]:
    changed = True
    while changed:
        changed = False
        for last, (cost, edits) in list(best.items()):
            for role in NEXT[last]:
                changed |= role in ROLES and _offer(best, role, cost, edits, INSERT)
    return best


def _slice_edits(marks: str, continues: bool) -> list[tuple[str, str, int, str]]:
    starts = NEXT if continues else [""]
    return [(start, end, cost, str(edits)) for start in starts for end, (cost, edits) in cheapest_edits(marks, start).items()]


def _join_slices(slices: list) -> tuple[int, str]:
    """The cheapest way through a conversation's slices that ends without a turn or with the assistant."""
    best = {"": (0, "")}
    for one in slices:
        after: dict[str, tuple[int, str]] = {}
        for way in one.ways:
            if way.start in best:
                cost, audit = best[way.start]
                found = cost + way.cost, audit + way.audit
                after[way.end] = min(after.get(way.end, found), found)
        best = after
    return min(best[end] for end in ("", "a") if end in best)


def order_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` in order, with what their own role and text tell.

    A conversation's turns follow by ``turn`` (nulls first), then by role and
    text. Null roles and texts become one blank; turns without ``conv_id`` belong
    to no conversation and are left out. Turns are dealt out by range, so that a
    very long conversation spans many tasks: ``slice`` is the part of the table
    and ``at`` the place in it. ``fault`` is ``b`` for a text without any word, and
    ``t`` for one that does not end a sentence.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    dealt = turns.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")
    initial = F.left("role", F.lit(1))
    fault = F.when(~F.col("text").rlike(WORDY), "b").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-")
    return saved(dealt.select(
        "*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("slice"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"),
        F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("digest"),
    ))


def audit_turns(ordered: DataFrame) -> DataFrame:
    """One row per conversation of ``order_turns``: missing turn numbers, faults, illegal neighbours, and the cheapest edits.

    A turn with the role and text of an earlier one is a duplicate. ``audit`` has a
    letter per edit: D deletes a turn, K keeps it, R gives it the role that fits,
    and I inserts an empty turn. Each slice of a conversation is solved for
    itself, for every state it may start in; then the slices are joined.
    """
    first = ordered.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    # Only the conversation at the beginning of a slice can have turns in the slice before.
    continues = F.min(F.col("at").bitwiseAND((1 << 33) - 1)) == 0
    slices = ordered.join(first, "at", "left").groupBy("conv_id", "slice").agg(
        F.array_sort(F.collect_list(F.struct("at", F.concat("initial", fault).alias("mark")))).mark.alias("marks"), continues.alias("continues")
    )
    marks = F.array_join("marks", "").alias("marks")
    solved = slices.select("conv_id", "slice", marks, "continues").withColumn("ways", F.udf(lambda marks, continues: _slice_edits(marks, continues), WAYS)("marks", "continues"))
    whole = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("slice", "marks", "ways"))).alias("slices"))
    edits = whole.select("conv_id", F.array_join("slices.marks", "").alias("marks"), F.udf(lambda slices: _join_slices(slices), "cost long, audit string")("slices").alias("edits"))
    numbers = ordered.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    count = lambda letter: F.regexp_count("marks", F.lit(f".{letter}")).cast("long")
    initials = F.regexp_replace("marks", "(.).", "$1")
    legal = F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    return edits.join(numbers, "conv_id").select(
        "conv_id", "gaps", count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        (F.length(initials) - 1 - legal).cast("long").alias("illegal"), "edits.cost", "edits.audit",
    )


def repair_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audit_turns``: ``(conv_id, place, role, text)``, in order within each partition.

    A conversation's turns pass through one task as a stream behind its edits.
    """
    turns = ordered.select("conv_id", "at", "role", "text", F.lit(None).cast("string").alias("audit"))
    edits = audits.select("conv_id", F.lit(-1).cast("long").alias("at"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    lined = turns.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", "at")

    def repaired(rows: Iterator[tuple]) -> Iterable[tuple]:
        conv_id, edits, place, last = None, iter(""), 0, ""

        def emit(role: str, text: str) -> tuple:
            nonlocal place, last
            place, last = place + 1, role[:1]
            return conv_id, place, role, text

        for text, new_id, role, audit in rows:
            if audit is not None:
                yield from (emit(ROLES[NEXT[last][-1]], "") for _ in edits)
                conv_id, edits, place, last = new_id, iter(audit), 0, ""
                continue
            while (edit := next(edits)) == INSERT:
                yield emit(ROLES[NEXT[last][-1]], "")
            if edit != DELETE:
                yield emit(role if edit == KEEP else ROLES[NEXT[last][-1]], text.decode("utf-8", "replace"))
        yield from (emit(ROLES[NEXT[last][-1]], "") for _ in edits)

    kept = [F.col(c) for c in ("conv_id", "role", "audit")]
    return map_texts(lined, F.col("text"), kept, repaired, "conv_id long, place long, role string, text string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of turns in order: SHA-256 over lines ``role:text``."""

    def digests(rows: Iterator[tuple]) -> Iterable[tuple]:
        conv_id, digest = None, None
        for text, new_id, place, role in rows:
            if place == 1:
                if digest:
                    yield conv_id, digest.hexdigest()
                conv_id, digest = new_id, hashlib.sha256()
            digest.update(b"\n" * (place > 1) + role.encode() + b":" + text)
        if digest:
            yield conv_id, digest.hexdigest()

    return map_texts(repaired, F.col("text"), [F.col(c) for c in ("conv_id", "place", "role")], digests, "conv_id long, repaired_sha256 string")
