"""Removal of long repeated passages by suffix array: every byte of a 400-byte string that also starts elsewhere goes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.joins import broadcast_if_small
from quotelake.llm.text import CHUNK, _BYTES, _INVERSES, _POWERS, map_texts, mix
from quotelake.session import checkpoint_root

LENGTH = 400
CORE = 100


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every run of ``width`` values, from running bests within blocks."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % width)]).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    behind = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(text: bytes, length: int = LENGTH, core: int = CORE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, positions)`` of cores, so that every string of ``length`` bytes holds one chosen by its content alone.

    The core is the run of ``core`` bytes with the smallest hash in the string.
    Equal strings therefore choose the same core at the same place.
    """
    width, hashes, places = length - core + 1, [], []
    for at in range(0, len(text) - length + 1, CHUNK - length + 1):
        part = np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[: len(part)])])
        found = mix((sums[core:] - sums[:-core]) * _INVERSES[: len(part) - core + 1])
        least = _sliding(found, width, np.minimum)
        edge = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == found)
        hashes.append(found[chosen])
        places.append(chosen + at)
    if not places:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], places


def _common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common start of paired rows, at most ``most``."""
    different = a != b
    return np.minimum(np.where(different.any(axis=1), different.argmax(axis=1), a.shape[1]), most)


def _neighbours(rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows, and the common start of each with the one before it."""
    order = np.lexsort(rows.T[::-1])
    return order, _common(rows[order[1:]], rows[order[:-1]], np.minimum(sizes[order[1:]], sizes[order[:-1]]))


def extents(left: np.ndarray, left_size: np.ndarray, right: np.ndarray, right_size: np.ndarray, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """How far left and right each occurrence of one core lies in a repeat of at least ``spare`` more bytes; -1 for none.

    ``right`` holds what follows each occurrence, ``left`` what precedes it,
    backwards. The occurrences are sorted by what follows, which makes them a
    suffix array; a stack scan over the common starts of neighbours visits its
    intervals, the groups that share a continuation. Within an interval the left
    extensions are compared in the same way, which gives the maximal repeats.
    """
    n = len(left)
    reach_left, reach_right = np.full(n, -1), np.full(n, -1)

    def visit(members: np.ndarray, shared: int) -> None:
        order, same = _neighbours(left[members], left_size[members])
        best = np.maximum(np.append(same, -1), np.insert(same, 0, -1))
        hit = best + shared >= spare
        at = members[order[hit]]
        reach_left[at] = np.maximum(reach_left[at], best[hit])
        reach_right[at] = np.maximum(reach_right[at], shared)

    order, same = _neighbours(right, right_size)
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*same.tolist(), -1]):
        start = i
        while stack and stack[-1][0] > depth:
            shared, start = stack.pop()
            visit(order[start : i + 1], shared)
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))
    return reach_left, reach_right


def repeated_ranges(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """``(doc_id, starts, ends)``: byte ranges of each document covered by strings of ``length`` bytes that also start elsewhere.

    Only cores that occur more than once go on, with the bytes around them;
    occurrences in the same surroundings share one entry.
    """
    checkpoint_root(docs.sparkSession)
    spare = length - core

    def find(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, doc_id in rows:
            hashes, places = anchors(text, length, core)
            around = ((text[max(0, p - spare) : p][::-1], text[p + core : p + core + spare]) for p in places.tolist())
            for value, place, (before, after) in zip(hashes.view(np.int64).tolist(), places.tolist(), around):
                key = int.from_bytes(hashlib.blake2b(before + b"|" + after + b"%d" % len(before), digest_size=8).digest(), "little", signed=True)
                yield doc_id, value, place, key

    found = map_texts(docs, F.col("text"), [F.col("doc_id")], find, "doc_id long, core long, place long, around long").checkpoint()
    surroundings = found.groupBy("core", "around").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "place")).alias("at"))
    several = surroundings.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("times").alias("times")).where("times > 1")
    entries = surroundings.select("core", "around", "at", F.col("times").alias("own")).join(several, "core").checkpoint()
    wanted = entries.where("kinds > 1").groupBy("at.doc_id").agg(F.collect_list(F.struct("core", "around", F.col("at.place").alias("place"))).alias("asked")).checkpoint()

    def fetch(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, asked in rows:
            for one in asked:
                p = one["place"]
                yield one["core"], one["around"], text[max(0, p - spare) : p][::-1], text[p + core : p + core + spare]

    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi").join(wanted, "doc_id")
    contexts = map_texts(texts, F.col("text"), [F.col("asked")], fetch, "core long, around long, before binary, after binary")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in _and_end(batches):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            values = rows["core"].to_numpy()
            cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
            whole = len(rows) if batch is None else (cuts[-1] if len(cuts) else 0)
            held = rows.iloc[whole:]
            if whole:
                yield _scan_groups(rows.iloc[:whole], [c for c in cuts if c < whole], spare)

    reach = contexts.repartition("core").sortWithinPartitions("core").mapInPandas(scan, "core long, around long, back long, ahead long")
    reach = entries.join(reach, ["core", "around"], "left").select(
        "core", "around",
        F.when(F.col("own") > 1, spare).otherwise(F.coalesce("back", F.lit(-1))).alias("back"),
        F.when(F.col("own") > 1, spare).otherwise(F.coalesce("ahead", F.lit(-1))).alias("ahead"),
    ).where("back >= 0")
    ranges = found.join(reach, ["core", "around"])
    return ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(F.greatest(F.col("place") - F.col("back"), F.lit(0)).alias("start"), (F.col("place") + core + F.col("ahead")).alias("end")))).alias("ranges")
    ).select("doc_id", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))


def _and_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _matrix(values: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = values.str.len().to_numpy(np.int64)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), np.uint8).reshape(-1, width), sizes


def _scan_groups(rows: pd.DataFrame, cuts: list[int], spare: int) -> pd.DataFrame:
    (left, left_size), (right, right_size) = _matrix(rows["before"], spare), _matrix(rows["after"], spare)
    back, ahead = np.full(len(rows), -1), np.full(len(rows), -1)
    starts, ends = np.array([0, *cuts]), np.array([*cuts, len(rows)])
    a = starts[ends - starts == 2]
    l = _common(left[a], left[a + 1], np.minimum(left_size[a], left_size[a + 1]))
    r = _common(right[a], right[a + 1], np.minimum(right_size[a], right_size[a + 1]))
    hit = l + r >= spare
    for i in (a[hit], a[hit] + 1):
        back[i], ahead[i] = l[hit], r[hit]
    for s, e in zip(starts.tolist(), ends.tolist()):
        if e - s > 2:
            back[s:e], ahead[s:e] = extents(left[s:e], left_size[s:e], right[s:e], right_size[s:e], spare)
    return pd.DataFrame({"core": rows["core"], "around": rows["around"], "back": back, "ahead": ahead})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs(doc_id, text)``.

    Every byte covered by a ``length``-byte string that also starts anywhere
    else is removed, in the same document or another; overlaps count, and
    strings are judged on the input. Null and empty texts have 0 bytes. Document
    ids must be unique; rows with a null id are reported with nothing removed.
    """
    ranges = repeated_ranges(docs.where("doc_id is not null"), length, length // 4).checkpoint()

    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, doc_id, starts, ends in rows:
            kept, at, removed, spans = hashlib.sha256(), 0, 0, 0
            reach = -1
            for start, end in zip(starts or (), ends or ()):
                end = min(end, len(text))  # equal surroundings may both end with their texts
                spans += start > reach
                kept.update(text[at:start] if start > at else b"")
                removed += max(0, end - max(start, reach, 0))
                reach = at = max(reach, end)
            kept.update(text[max(at, 0) :])
            yield doc_id, len(text), removed, spans, kept.hexdigest()

    # Only texts that lose something meet their ranges; the others stay where they are.
    texts, touched = docs.select("doc_id", "text"), broadcast_if_small(ranges.select("doc_id"))
    whole = texts.join(touched, "doc_id", "left_anti").select("*", F.lit(None).cast("array<long>").alias("starts"), F.lit(None).cast("array<long>").alias("ends"))
    return map_texts(
        texts.join(touched, "doc_id", "left_semi").join(ranges, "doc_id").unionByName(whole), F.col("text"), [F.col("doc_id"), F.col("starts"), F.col("ends")], cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` after passages of 400 repeated bytes are removed."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
