"""Byte-level BPE: encoding by joining the tokens of two halves, and decoding back to bytes."""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import map_texts

# How a text is cut into pieces before merging; no token crosses such a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SAFE_CUT = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")
BLOCK = 1 << 16
LEAF = 6
MOST_RUNS = 1 << 18
MOST_JOINS = 1 << 16


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def split_pattern() -> str:
    """``SPLIT`` with the letters and numbers that the tiktoken library knows.

    The ``regex`` module may follow a newer Unicode version. Characters that only
    it takes for letters or numbers are sorted with the symbols.
    """
    either = r"[\p{L}\p{N}]"
    known = tiktoken.Encoding("letters", pat_str=either, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    newer = [ord(c) for c in regex.findall(either, unassigned) if not known.encode_ordinary(c)]
    if not newer:
        return SPLIT
    starts, ends = (sorted(set(newer) - {c + step for c in newer}) for step in (1, -1))
    newer = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))
    symbols = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{newer}]]")
    return "(?V1)" + regex.sub(r"(?<= \?)(\\p\{[LN]\})", lambda m: f"[{m[1]}--[{newer}]]", symbols)


class ByteBpe:
    """Encodes and decodes texts with one vocabulary; ids are packed as little-endian unsigned 32-bit integers.

    Encoding rests on one fact: tokens are the encoding of their joined bytes if
    and only if each two neighbours are the encoding of their own joined bytes.
    So two encoded halves join by re-encoding tokens around the seam until the
    neighbours on both sides of the window fit.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = dict(zip(ranks.values(), ranks))
        self.merge = lru_cache(MOST_JOINS)(self._merge)
        self.fit = lru_cache(MOST_JOINS)(lambda a, b: self.merge(self.tokens[a] + self.tokens[b]) == (a, b))
        self.runs = _Runs(self)

    def encode_run(self, run: str) -> bytes:
        """Packed ids of text without inner white space. A word of letters alone is one piece."""
        if not run.removeprefix(" ").isalpha():
            pieces = self.pattern.findall(run)
            if len(pieces) > 1:
                return b"".join(map(self.runs.__getitem__, pieces))
        ids = self.encode_piece(run.encode("utf-8", "surrogateescape"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def __reduce__(self) -> tuple:
        return ByteBpe, (self.ranks, self.pattern.pattern)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Merges the neighbours whose join has the least rank, leftmost first, until no join is a token."""
        rank_of, none = self.ranks.get, sys.maxsize
        parts = [piece[i : i + 1] for i in range(len(piece))]
        joins = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (least := min(joins)) < none:
            i = joins.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(joins):
                joins[i] = rank_of(parts[i] + parts[i + 1], none)
        return tuple(self.ranks[part] for part in parts)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece: long pieces are halved, and the ids of the halves joined."""
        if len(piece) <= LEAF:
            return list(self.merge(piece))
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the joined bytes of two encoded parts."""
        for at, token in enumerate(right):
            if not left or self.fit(left[-1], token):
                return left + right[at:]
            window = self.tokens[token]
            while True:
                window = self.tokens[left.pop()] + window
                renewed = self.merge(window)
                if not left or self.fit(left[-1], renewed[0]):
                    break
            left += renewed
        return left

    def encode(self, text: str) -> bytes:
        """Packed ids of a text. Long texts are halved at a blank between two words, where a piece always ends."""
        if len(text) > BLOCK and (cut := SAFE_CUT.search(text, len(text) // 2)):
            return self.encode(text[: cut.start()]) + self.encode(text[cut.start() :])
        return b"".join(map(self.runs.__getitem__, RUNS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for, joined pair by pair."""
        if len(ids) > BLOCK:
            half = len(ids) // 8 * 4
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Runs(dict):
    """Packed ids by run, emptied when it holds too many."""

    def __init__(self, codec: ByteBpe) -> None:
        self.codec = codec

    def __missing__(self, run: str) -> bytes:
        if len(self) >= MOST_RUNS:
            self.clear()
        ids = self[run] = self.codec.encode_run(run)
        return ids


def encode_texts(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``, as the tiktoken library encodes ordinary text.

    ``ids`` packs little-endian unsigned 32-bit integers. Null and empty texts
    have no ids. Null ids and repeated rows are encoded like any other row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(codec)

    def encoded(rows: Iterator[tuple]) -> Iterable[tuple]:
        # The codec and the runs it knows stay with the Python worker for its next tasks.
        encode = sent.value.encode
        for text, doc_id in rows:
            yield doc_id, encode(text.decode("utf-8", "surrogateescape"))

    return map_texts(docs, F.col("text"), [F.col("doc_id")], encoded, "doc_id long, ids binary")


def decode_ids(tokens: DataFrame, codec: ByteBpe) -> DataFrame:
    """``tokens(doc_id, ids)`` with a column ``text``: the bytes that the ids stand for; none for null ids."""
    sent = tokens.sparkSession.sparkContext.broadcast(codec)

    def decoded(rows: Iterator[tuple]) -> Iterable[tuple]:
        for ids, doc_id in rows:
            yield doc_id, ids, sent.value.decode(ids)

    return map_texts(tokens, F.col("ids"), [F.col("doc_id")], decoded, "doc_id long, ids binary, text binary")


def document_tokens(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every text of ``documents``, with digests of its ids and of the text decoded from them.

    ``ranks_path`` defaults to the many-language vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = ByteBpe(load_ranks(path), split_pattern())
    tokens = decode_ids(encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), codec), codec)
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
