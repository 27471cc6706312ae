"""Pattern mining: SQL comparisons, worked cases and brute-force enumeration."""

from __future__ import annotations

from itertools import combinations

import pytest
from fundscope.plans import mining


def _baskets(spark, baskets):
    return spark.createDataFrame([(i, b) for i, b in enumerate(baskets)],
                                 "basket_id bigint, items array<string>")


def test_syndicate_rules_law(spark, small_root):
    rows = mining.syndicate_rules(spark, small_root).collect()
    for r in rows:
        assert r.confidence >= 0.2 and r.support >= 0.03 - 1e-4
        assert not set(r.antecedents) & set(r.consequents)
