"""Benchmark decontamination by template: finds benchmark items in documents, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quotelake.llm.joins import broadcast_if_small
from quotelake.llm.text import hash_words, map_texts, ngrams, word_ids
from quotelake.session import checkpoint_root

WINDOW = 5
COVERAGE = 0.8
NUMBER = re.compile(rb"\d(?:[\d.,:/]*\d)?")
UNITS = frozenset(
    b"mm cm m km mg g kg ml l s ms h min sec hour hours day days week weeks month months year years minute minutes second "
    b"seconds mile miles foot feet inch inches pound pounds ounce ounces dollar dollars euro euros cent cents percent usd eur "
    b"metre metres meter meters litre litres liter liters gram grams kilogram kilograms kilometre kilometres kilometer kilometers".split()
)
EDGES = bytes(32 if chr(b) in "\"'`()[]{}<>.,;:!?*_$%+-" else b for b in range(256))
UNIT_IDS = np.array([word_ids(unit)[0] for unit in sorted(UNITS)])
NUMERIC, UNIT, NAME = (np.uint64(k) for k in (101, 102, 103))
FILTER_BITS = 22


def template(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, slots, starts, ends)``: word hashes with placeholders in the slots, and where the words lie.

    A number is a slot, a unit is one after a number, and a capitalised word is
    one (a name) unless it opens a sentence.
    """
    plain = NUMBER.sub(lambda m: b"0" * len(m[0]), text).lower().translate(EDGES)
    ids, starts, ends = hash_words(plain)
    ids = ids[:, 0]
    if not len(ids):
        return ids, np.zeros(0, bool), starts, ends
    raw = np.frombuffer(text + b" ", np.uint8)
    first, second = raw[starts], raw[starts + 1]
    number = (first >= 48) & (first <= 57)
    unit = np.isin(ids, UNIT_IDS) & np.concatenate([[False], number[:-1]])
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second < 0x9F)
    opens = np.concatenate([[True], np.isin(raw[ends[:-1]], list(b".!?:\n"))])
    name = capital & ~opens & ~unit
    return np.select([number, unit, name], [NUMERIC, UNIT, NAME], ids), number | unit | name, starts, ends


def _slot_values(text: bytes, slots: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, n: int) -> list[str]:
    return [text[starts[k] : ends[k]].lower().decode("utf-8", "replace") for k in range(at, at + n) if slots[k]]


def _windows(text: bytes, ids: np.ndarray, slots: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """One hash per ``n`` neighbouring template words.

    A window of placeholders alone says nothing, so its hash stands for its
    values: rows of numbers match only where the numbers do.
    """
    hashes = ngrams(ids, n)
    filled = np.concatenate([[0], np.cumsum(slots)])
    for at in np.flatnonzero(filled[n:] - filled[:-n] == n).tolist() if len(hashes) else ():
        hashes[at] = xxhash.xxh3_64_intdigest("\0".join(_slot_values(text, slots, starts, ends, at, n)))
    return hashes


def _slot_roles(text: bytes, slots: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, n: int) -> list[str]:
    """The slots' values, a number's with the word after it: '2 dogs' and '2 cats' are different slots."""
    word = lambda k: text[starts[k] : ends[k]].lower().translate(EDGES).strip().decode("utf-8", "replace") if k < len(starts) else ""
    return [f"{word(k)} {word(k + 1)}" if 48 <= text[starts[k]] <= 57 else word(k) for k in range(at, at + n) if slots[k]]


@F.pandas_udf(ArrayType(IntegerType()))
def _contradictions(placements: pd.Series) -> pd.Series:
    """Positions of the changed windows that contradict the commonest filling of their slots."""

    def odd(windows: np.ndarray | None) -> list[int]:
        if windows is None:
            return []
        counts = Counter(filled for w in windows for filled in zip(w["roles"], w["new"]))
        usual: dict[str, str] = {}
        for (role, new), _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
            usual.setdefault(role, new)
        return [w["at"] for w in windows if list(w["old"]) != list(w["new"]) and any(usual[r] != v for r, v in zip(w["roles"], w["new"]))]

    return pd.Series([odd(windows) for windows in placements], dtype=object)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage, new_values)``: each document that holds a benchmark item.

    Texts become templates: numbers, names and units turn into typed
    placeholders. Windows of placeholders alone match only with equal values. A document holds an item when it has at least ``coverage`` of
    the item's windows of ``n`` template words. Within one placement of the item,
    equal values in different roles may stand for different ones: "2 dogs and 2
    cats" is also held by "3 dogs and 4 cats". A
    number's role is the word after it. Windows with unchanged values always
    count. Others count unless one of their values differs from the one that most
    often stands for the same value and role in this placement.
    ``new_values`` tells that some counted window differs, as in a
    re-parameterised question.

    Null texts and items shorter than ``n`` words match nothing. Rows with a
    null id are left out. Repeated rows give one result per pair of ids.
    """
    checkpoint_root(docs.sparkSession)

    def item_windows(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, item_id in rows:
            ids, *places = template(text)
            hashes = _windows(text, ids, *places, n)
            for at, window in enumerate(hashes.view(np.int64).tolist()):
                yield item_id, len(hashes), at, window, _slot_values(text, *places, at, n), _slot_roles(text, *places, at, n)

    items = map_texts(
        benchmark.where("item_id is not null").dropDuplicates(["item_id"]), F.col("text"), [F.col("item_id")], item_windows,
        "item_id long, windows int, item_at int, window long, item_values array<string>, roles array<string>",
    ).checkpoint()
    # One bit per hash prefix: a fixed-size table that tells most other windows apart before any row is made.
    prefixes = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toPandas()["bit"]
    sent = docs.sparkSession.sparkContext.broadcast(prefixes.to_numpy(np.int64))

    def hits(rows: Iterator[tuple]) -> Iterable[tuple]:
        known = np.zeros(1 << FILTER_BITS, bool)
        known[sent.value] = True
        for text, doc_id in rows:
            ids, *places = template(text)
            hashes = _windows(text, ids, *places, n)
            for at in np.flatnonzero(known[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]).tolist():
                yield doc_id, at, int(hashes[at].view(np.int64)), _slot_values(text, *places, at, n)

    found = map_texts(
        docs.where("doc_id is not null"), F.col("text"), [F.col("doc_id")], hits,
        "doc_id long, doc_at int, window long, doc_values array<string>",
    )
    placed = found.join(broadcast_if_small(items), "window").withColumn("placement", F.col("doc_at") - F.col("item_at"))
    window = F.struct(F.col("item_at").alias("at"), F.col("item_values").alias("old"), F.col("doc_values").alias("new"), "roles")
    placements = placed.groupBy("doc_id", "item_id", "windows", "placement").agg(F.collect_set(window).alias("held"))
    filled = F.array_distinct(F.flatten(F.transform("held", lambda w: F.arrays_zip(w["roles"].alias("role"), w["new"].alias("new")))))
    consistent = F.size(filled) == F.size(F.array_distinct(F.flatten("held.roles")))
    return (
        placements.withColumn("odd", _contradictions(F.when(~consistent, F.col("held"))))
        .select("doc_id", "item_id", "windows", "odd", F.explode("held").alias("held")).where(~F.array_contains("odd", F.col("held.at")))
        .select("doc_id", "item_id", "windows", F.col("held.at").alias("at"), (F.col("held.old") != F.col("held.new")).alias("changed"))
        .groupBy("doc_id", "item_id", "windows").agg(F.count_distinct("at").alias("held"), F.max("changed").alias("new_values"))
        .where(F.col("held") >= F.col("windows") * coverage)
        .select("doc_id", "item_id", (F.col("held") / F.col("windows")).alias("coverage"), "new_values")
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it holds."""
    return find_benchmark_items(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    held = find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
