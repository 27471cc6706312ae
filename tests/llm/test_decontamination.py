"""Benchmark passages against a search of every window at every place."""

from __future__ import annotations

import random
import re

from fundscope.llm import decontamination
from fundscope.llm.decontamination import drop_leaks, find_leaks

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def brute(text, items):
    doc, hit, named = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    named.add(str(item))
    return len(doc), len(hit), sorted(named)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "é", "Straße", "a", "b", "I", "İ", "ΑΣ", "ας", "x1", "Kelvin"]

    def some(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(1, some(25)), (2, some(10)), (3, some(4)), (10, some(12)), (4, ""), (5, None),
             (2, "one two"), (7, "the " * 15)]
    texts = [some(30) + items[0][1][10:90].upper() + some(20), some(3) + items[1][1] + "tail",
             items[2][1], "one, TWO one", None, "", "?!", "the " * 40, some(200) + items[3][1] * 2,
             some(5000) + items[0][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "y")],
                                 "doc_id BIGINT, text STRING, items STRING")
    table = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = find_leaks(docs, table).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == brute(texts[r.doc_id], items), r.doc_id
    clean = drop_leaks(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if not r.n_hit}


def test_large_benchmark_counts_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 2)
    passage = [f"w{i}" for i in range(16)]
    items = [(1, " ".join(passage))]
    texts = [" ".join(passage[i:]) for i in range(12)]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"),
                       spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    assert sorted(r.doc_id for r in found) == list(range(12))
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == brute(texts[r.doc_id], items)


def test_empty_inputs(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id BIGINT, text STRING")
    table = spark.createDataFrame([(1, "a b c")], "item_id BIGINT, text STRING")
    assert find_leaks(docs.limit(0), table).count() == 0
    assert [tuple(r)[2:] for r in find_leaks(docs, table.limit(0)).collect()] == [(3, 0, [])]
