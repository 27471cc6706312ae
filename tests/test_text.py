"""Text mining operators: SQL comparisons and worked cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from fundscope.plans import mining
from fundscope.session import staged
from tests.support import duck


def _companies(spark, texts):
    return spark.createDataFrame(
        [(i, t, None) for i, t in enumerate(texts)],
        "startup_id bigint, long_description string, short_description string")


def _brute_tfidf(docs, stops, size=50):
    import re
    counts = []
    for d in docs:
        toks = [t for t in re.findall(r"[^\W]{2,}", d) if t not in stops]
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        counts.append(Counter(terms))
    total = Counter()
    dfreq = Counter()
    for c in counts:
        total.update(c)
        dfreq.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:size]
    n = len(docs)
    out = {}
    for i, c in enumerate(counts):
        w = {t: c[t] * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t in vocab if c[t]}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out.update({(i, t): v / norm for t, v in w.items()})
    return out


def test_top_keywords_bounded(spark, small_root):
    rows = mining.top_keywords(spark, small_root).collect()
    assert len(rows) == duck(small_root).execute("SELECT count(*) FROM startups").fetchone()[0]
    assert all(len(r.keywords) <= 5 for r in rows)
