"""Words as 64-bit ids: the shared text representation of the operators in this package.

Texts stay UTF-8 bytes. ``bytes.split()`` cuts at ASCII white space only and
``bytes.lower()`` changes A-Z only, so a word is the same everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


CHUNK = 1 << 16
_BASE = 0xD1342543DE82EF95
_POWERS, _INVERSES = (
    np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(CHUNK, base, np.uint64))]) for base in (_BASE, pow(_BASE, -1, 1 << 64))
)
_BYTES = np.frombuffer(b"".join(xxhash.xxh3_64_digest(bytes([b])) for b in range(256)), np.uint64)
_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> SHIFT)) * MIX
    return values ^ (values >> np.uint64(32))


def hash_words(text: bytes, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, starts, ends)`` of the words between ASCII white space.

    ``ids`` has one column with the word's hash and one for each of
    ``prefixes``: the hash of the word's first so many bytes. A running sum of
    scrambled bytes gives any word's hash by a subtraction, so no word becomes a
    Python object. Long texts are taken in chunks that end at white space.
    """
    found, at = [], 0
    while at < len(text):
        part = np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at)
        inside = ~_SPACE[part]
        if at + len(part) < len(text) and inside[-1] and not _SPACE[text[at + len(part)]]:
            gaps = np.flatnonzero(~inside)
            if not len(gaps):  # one word longer than a chunk
                end = at + len(text[at:].split(None, 1)[0])
                own = [xxhash.xxh3_64_intdigest(text[at:end]), *(xxhash.xxh3_64_intdigest(text[at : at + k]) for k in prefixes)]
                found.append((np.array([own], np.uint64), np.array([at]), np.array([end])))
                at = end
                continue
            part, inside = part[: gaps[-1] + 1], inside[: gaps[-1] + 1]
        padded = np.zeros(len(part) + 2, bool)
        padded[1:-1] = inside
        edges = np.flatnonzero(padded[1:] != padded[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[: len(part)])])
        stops = [ends, *(np.minimum(starts + k, ends) for k in prefixes)]
        ids = np.stack([mix((sums[stop] - sums[starts]) * _INVERSES[starts]) for stop in stops], axis=1)
        found.append((ids, starts + at, ends + at))
        at += len(part)
    if not found:
        return np.zeros((0, 1 + len(prefixes)), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found))


def word_ids(text: bytes) -> np.ndarray:
    """One 64-bit hash per word."""
    return hash_words(text)[0][:, 0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; a plain sort is faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return values if len(values) < 2 else values[np.concatenate([[True], values[1:] != values[:-1]])]


def ngrams(ids: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` neighbouring ids; none when there are fewer."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for k in range(n if len(out) else 0):
        out = mix(out + ids[k : k + len(out)])
    return out


def map_texts(
    df: DataFrame, text: Column, keep: list[Column], fn: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Runs ``fn`` over each partition's rows ``(utf-8 bytes, *keep)`` and returns the tuples it yields.

    A null text arrives as ``b""``. Rows are handed over one at a time, so a
    very long text is the only one in Python's memory.
    """
    names = [f"k{i}" for i in range(len(keep))]
    source = df.select(F.coalesce(text, F.lit("")).cast("binary").alias("text"), *(c.alias(n) for c, n in zip(keep, names)))
    out = source.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            kept = [batch.column(1 + i).to_pylist() for i in range(len(names))]
            texts = batch.column(0)
            for i in range(batch.num_rows):
                yield (texts[i].as_py(), *(k[i] for k in kept))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in fn(rows(batches)):
            held.append(row)
            if len(held) == 2000:
                yield to_batch(held)
                held = []
        if held:
            yield to_batch(held)

    def to_batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*held), arrow)], schema=arrow
        )

    return source.mapInArrow(run, out)
