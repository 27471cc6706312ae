"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from fundscope.llm import simhash as sh


def brute_components(fingerprints):
    """Smallest index reachable over links of at most three bits."""
    label = list(range(len(fingerprints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fingerprints):
            for j, b in enumerate(fingerprints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  three\tFOUR five É"
    words = ["one", "two", "three", "four", "five", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert sh.simhash(text.encode()) % 2**64 == want
    assert sh.simhash(b"Ab C") % 2**64 == xxhash.xxh64_intdigest("ab c", 42)
    assert sh.simhash(None) == sh.simhash(b" \n") == 0


def test_every_three_positions_are_avoided_by_a_set():
    for three in sh.combinations(range(8), 3):
        assert any(not set(three) & set(s) for s in sh.POSITION_SETS)


@pytest.mark.parametrize("large", [4096, 3])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, large):
    monkeypatch.setattr(sh, "LARGE_POSTING", large)
    rng = random.Random(5)
    values = [0]
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.append(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    values = list(dict.fromkeys(values))
    signed = [int(np.uint64(v).view("i8")) for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint BIGINT")
    found = sh.connected_components(sh.fingerprint_links(table)).collect()
    label = {r.vertex: r.component for r in found}
    want = brute_components(values)
    groups = {}
    for value, w in zip(signed, want):
        groups.setdefault(w, set()).add(label.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame(
        [(5, base, "x"), (3, base + " more", "x"), (9, "quite another text here", "x"),
         (9, "quite another text here", "x"), (7, None, None), (2, "", ""), (None, base, "y")],
        "doc_id BIGINT, text STRING, fingerprint STRING")
    found = {(r.doc_id, r.component_id) for r in sh.near_copies(docs).collect()}
    linked = bin((sh.simhash(base.encode()) ^ sh.simhash((base + " more").encode())) % 2**64)
    first = 3 if linked.count("1") <= 3 else 5
    assert found == {(5, first), (3, 3), (9, 9), (7, 2), (2, 2), (None, first)}
    kept = sh.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({first, 3, 9, 2})
    assert sh.drop_near_copies(docs.limit(0)).count() == 0
