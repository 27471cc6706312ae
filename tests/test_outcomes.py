"""The outcome model: fixed split, no leak of the status, quality and edge cases."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from fundscope.operators.outcomes import ordered_share, outcome_split, train_outcome_model
from fundscope.sources.tables import read_table


def tables(spark, root):
    return [read_table(spark, root, n) for n in ("startups", "funding_rounds", "startup_investors")]


def test_quality_and_independence_from_test_status(spark, mid_root):
    startups, rounds, links = tables(spark, mid_root)
    scored = train_outcome_model(startups, rounds, links)
    rows = {r.startup_id: r for r in scored.collect()}
    assert len(rows) == startups.count() and all(0 <= r.failure_probability <= 1 for r in rows.values())
    test = [r for r in rows.values() if r.split == "test"]
    assert 0.1 < len(test) / sum(r.split != "score" for r in rows.values()) < 0.3
    pairs = [(a.failure_probability > b.failure_probability)
             + (a.failure_probability == b.failure_probability) / 2
             for a, b in product(test, test) if a.outcome > b.outcome]
    share = sum(pairs) / len(pairs)
    assert share >= 0.9 and abs(ordered_share(scored) - share) < 0.01
    held = [r.startup_id for r in test if r.outcome == 1]
    changed = startups.withColumn("operating_status", F.when(
        F.col("startup_id").isin(held), "ipo").otherwise(F.col("operating_status")))
    for r in train_outcome_model(changed, rounds, links).collect():
        assert abs(r.failure_probability - rows[r.startup_id].failure_probability) < 1e-5


def test_one_outcome_or_none(spark, small_root):
    startups, rounds, links = tables(spark, small_root)
    for status, want in (("closed", 1.0), ("ipo", 0.0), ("operating", 0.5), ("Closed", 0.5)):
        alike = startups.withColumn("operating_status", F.lit(status))
        got = train_outcome_model(alike, rounds, links).select("failure_probability").distinct()
        assert [r[0] for r in got.collect()] == [want]
    assert outcome_split(startups.limit(0)).count() == 0
    assert train_outcome_model(startups.limit(0), rounds, links).collect() == []
