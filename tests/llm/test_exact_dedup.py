"""Exact deduplication against plain Python hashing, and growth of the index."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import Row

from fundscope.llm.exact_dedup import drop_copies, find_copies

SCHEMA = "doc_id BIGINT, text STRING, digest STRING"


def test_matches_plain_hashing(spark, tmp_path):
    texts = ["a", "b", "a", None, "", "c ", "c", "a" * 100_000, "é", "a"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[hashlib.sha256((t or "").encode()).digest()].append(i)
    got = {r.doc_id: r for r in find_copies(docs, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for digest, ids in groups.items():
        for i in ids:
            assert (bytes(got[i].digest), got[i].keep_id, got[i].group_size, got[i].kept) == (
                digest, max(ids), len(ids), i == max(ids))


def test_later_batches_meet_the_index(spark, tmp_path):
    first = spark.createDataFrame([(1, "a", ""), (2, "b", "")], SCHEMA)
    second = spark.createDataFrame([(3, "b", ""), (4, "c", ""), (5, "c", "")], SCHEMA)
    assert {r.doc_id for r in drop_copies(first, str(tmp_path)).collect()} == {1, 2}
    assert {r.doc_id for r in drop_copies(second, str(tmp_path)).collect()} == {5}
    assert {r.doc_id for r in drop_copies(first, str(tmp_path)).collect()} == {1, 2}


def test_repeated_rows_null_ids_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", None), (None, "n", ""),
                                  (None, "n", ""), (None, "a", "")], SCHEMA)
    kept = drop_copies(docs, str(tmp_path / "one"))
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(
        [Row(doc_id=1, text="a", digest="x"), Row(doc_id=1, text="b", digest=None),
         Row(doc_id=None, text="n", digest="")], key=str)
    assert drop_copies(docs.limit(0), str(tmp_path / "two")).count() == 0
