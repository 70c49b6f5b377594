"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from quotelake.llm import tokens


@pytest.fixture(scope="module")
def ranks():
    """A small vocabulary: all bytes, then joins of earlier tokens."""
    rng, found = random.Random(3), {bytes([b]): b for b in range(256)}
    pool = [bytes([b]) for b in b" abcx'1." + "é漢".encode()]
    while len(found) < 700:
        joined = rng.choice(pool) + rng.choice(pool)
        if joined not in found and len(joined) < 12:
            found[joined] = len(found)
            pool.append(joined)
    return found


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("small", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})


def _same(codec, library, text):
    ids = codec.encode(text)
    assert ids == np.array(library.encode_ordinary(text), "<u4").tobytes(), text[:80]
    assert codec.decode(ids) == text.encode()


def test_random_texts_encode_like_the_library(ranks, library):
    codec, rng = tokens.ByteBpe(ranks, tokens.split_pattern()), random.Random(5)
    alphabet = "  \n\t\r\x85\xa0 \x1cab'scx1.é漢😀՘\U0003347a"
    for _ in range(5000):
        _same(codec, library, "".join(rng.choices(alphabet, k=rng.randint(0, 40))))
    for _ in range(500):
        _same(codec, library, "".join(rng.choices("abcx"[: rng.randint(1, 4)], k=rng.randint(25, 400))))


@pytest.mark.parametrize("text", ["x" * 70_001, "ab" * 40_000, " " * 70_000, "abc cab. " * 20_000, "é" * 40_000])
def test_very_long_texts(ranks, library, text):
    _same(tokens.ByteBpe(ranks, tokens.split_pattern()), library, text)


def test_tables_of_texts(spark, ranks, library, tmp_path):
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "abc cab", 0.5), (3, "abc cab", 0.5), (None, "x", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids double")
    codec = tokens.ByteBpe(ranks, tokens.SPLIT)
    got = tokens.decode_ids(tokens.encode_texts(docs, codec), codec).collect()
    want = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows]
    assert sorted(map(repr, ((r.doc_id, bytes(r.ids), bytes(r.text)) for r in got))) == sorted(map(repr, want))
    assert tokens.encode_texts(docs.limit(0), codec).count() == 0
    path = tmp_path / "small.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for t, r in ranks.items()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: r for r in tokens.document_tokens(spark, str(tmp_path), str(path)).collect()}
    assert digests[1].n_tokens == 0 and digests[3].decoded_sha256 == hashlib.sha256(b"abc cab").hexdigest()
    assert digests[3].n_tokens == len(library.encode_ordinary("abc cab"))
