"""The filter audit against a plain replay of every order of the filters. Texts are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from quotelake.llm import filter_audit


def _replay(docs, labels):
    """The report's rows from applying each order to the list of documents, one filter after the other."""
    texts = {}
    for i, text, _ in docs:
        if i is not None:
            texts[text or ""] = min(i, texts.get(text or "", i))
    failed = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": i is not None and texts[text] < i,
        }
        failed.append((lang or "", {f for f, hit in tests.items() if hit}, labels.get(i, (0, 0))))
    rows, total = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {f[0] for f in failed}:
            live, gone = [f for f in failed if f[0] == part], []
            only = Counter(next(iter(f[1])) for f in live if len(f[1]) == 1)
            for step, letter in enumerate(order, 1):
                removed = [f for f in live if letter in f[1]]
                redundant = sum(letter in f[1] for f in gone)
                live, gone = [f for f in live if letter not in f[1]], gone + removed
                total[part, letter] += len(removed)
                rows[part, order, step] = [len(live), len(removed), redundant, only[letter], *(sum(f[2][k] for f in removed) for k in (0, 1))]
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_a_replay(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)]
    docs = [(1, None, None), (2, "", "en"), (2, "", "en"), (None, "", "en"), (None, None, None)]
    for i in range(3, 120):
        text = " ".join(rng.choices(words[: rng.choice([60, 900])], k=rng.choice([20, 130, 200])))
        text = text.upper() if rng.random() < 0.2 else text
        docs.append((i, text + rng.choice(["", "", " 5 % #"]), rng.choice(["en", "de", "fr", None])))
    docs += [(200 + i, docs[rng.randrange(5, 100)][1], rng.choice(["en", "de"])) for i in range(40)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 230, 3)}
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, lang string, mask int, digest int")
    marks = spark.createDataFrame([(i, *q) for i, q in labels.items()] + [(None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    report = filter_audit.audit_filters(filter_audit.mask_cells(table, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in report} == _replay(docs, labels)
    assert len(report) == 600 * 4


def test_no_documents_give_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.mask_cells(docs, labels)).count() == 0
