"""Segmentation, risk and the risk reports."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundscope.operators import segments
from fundscope.schemas import STARTUPS
from tests.support import duck


@pytest.fixture(scope="module")
def startups(spark, small_root):
    from fundscope.sources.tables import read_table
    return read_table(spark, small_root, "startups")


def test_standardize_population_deviation(spark):
    rows = [(i, "n", None, None, "x", None, None, None, None, 2000, "operating", None, None,
             None, Decimal(10), i, True, None, None) for i in (1, 2, 3)]
    z = segments.standardize_features(spark.createDataFrame(rows, STARTUPS), as_of_year=2020)
    got = sorted(round(r.z_rounds, 4) for r in z.collect())
    assert got == [-1.2247, 0.0, 1.2247]
    assert all(r.z_years_active == 0.0 and r.z_log_funding == 0.0 for r in z.collect())


def test_failure_risk_formula_and_ranges(spark, startups, small_root):
    got = {r.startup_id: r for r in segments.failure_risk(startups).collect()}
    con = duck(small_root)
    want = {r[0]: r[3] for r in con.execute(segments.FAILURE_RISK_SQL).fetchall()}
    for sid, r in got.items():
        if r.operating_status == "closed":
            assert 0.80 <= r.failure_probability <= 0.95
        elif r.operating_status == "acquired":
            assert 0.05 <= r.failure_probability <= 0.15
        else:
            assert abs(r.failure_probability - want[sid]) < 1e-9


def test_failure_risk_worked_case(spark):
    rows = [(i, "n", None, None, "x", None, None, None, None, 2000, st, None, None, None,
             Decimal(v), 1, True, None, None)
            for i, (st, v) in enumerate([("operating", 0), ("ipo", 500), ("operating", 999)])]
    got = [r.failure_probability for r in segments.failure_risk(
        spark.createDataFrame(rows, STARTUPS)).orderBy("startup_id").collect()]
    assert got == [0.7, 0.5, 0.1]


def test_risk_histogram_and_tiers(spark, startups):
    hist = segments.risk_histogram(startups).collect()
    assert [r.bin for r in hist] == list(range(1, 21))
    n = startups.count()
    assert sum(r.startup_count for r in hist) == n
    counts = segments.risk_tier_counts(startups).collect()[0]
    assert counts.high_count + counts.medium_count + counts.low_count == counts.total_count == n


@pytest.mark.parametrize("limits", [{"n_init": 3}, {"n_init": 2, "max_iter": 1}])
def test_segments_laws(spark, startups, limits):
    seg = segments.segment_companies(startups, **limits)
    z = segments.standardize_features(startups)
    j = z.join(seg, "startup_id").collect()
    assert len(j) == startups.count()
    ids = {r.cluster_id for r in j}
    assert ids <= {0, 1, 2, 3}
    means = {}
    for c in ids:
        members = [r for r in j if r.cluster_id == c]
        means[c] = [sum(getattr(r, f) for r in members) / len(members) for f in segments.Z_COLUMNS]
    for r in j:
        v = [getattr(r, f) for f in segments.Z_COLUMNS]
        own = sum((a - b) ** 2 for a, b in zip(v, means[r.cluster_id]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(v, m)) + 1e-9 for m in means.values())
        assert r.cluster_label == segments.CLUSTER_LABELS[r.cluster_id]


def test_risk_ranking_is_a_total_order(spark, startups):
    preds = startups.select("startup_id", F.lit("x").alias("cluster_label"))
    rows = segments.risk_ranking(startups, preds).orderBy("risk_rank").collect()
    assert [r.risk_rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.failure_probability, r.startup_id) for r in rows]
    probs = [r.failure_probability for r in rows]
    assert probs == sorted(probs, reverse=True)
    assert len(set(keys)) == len(keys) and not math.isnan(probs[0])


def _company(i, status, funding, rounds, founded=2000):
    return (i, f"n{i}", None, None, "x", None, "US", None, "c", founded, status, None, None, None,
            funding, rounds, True, None, None)


def test_segment_reports_worked_case(spark):
    companies = spark.createDataFrame(
        [_company(1, "operating", Decimal(10), 1, 2010), _company(2, "ipo", Decimal(30), 3, 2000),
         _company(3, "closed", Decimal(5), 2), _company(4, "operating", Decimal(5), 0)], STARTUPS)
    predictions = spark.createDataFrame(
        [(1, 0, "A", Decimal("0.2")), (2, 0, "A", Decimal("0.4")), (3, 1, "B", Decimal("0.9")),
         (9, 1, "B", Decimal("0.1"))],
        "startup_id bigint, cluster_id int, cluster_label string, failure_probability decimal(5,4)")
    profiles = [tuple(r) for r in segments.cluster_profiles(companies, predictions).collect()]
    assert profiles == [(0, "A", 2, pytest.approx(0.3), 20.0, 2.0), (1, "B", 1, 0.9, 5.0, 2.0)]
    summary = [tuple(r) for r in segments.cluster_summary(companies, predictions, 2020).collect()]
    assert summary == [("A", 2, 20.0, 2.0, 15.0), ("B", 1, 5.0, 2.0, 20.0)]
    analysis = spark.createDataFrame([(1, "positive", Decimal("0.5"))],
                                     "startup_id bigint, sentiment_label string, "
                                     "sentiment_score decimal(5,4)")
    rows = segments.company_explorer(companies, analysis, predictions).collect()
    assert [(r.startup_id, r.sentiment_label, r.sentiment_score, r.cluster_label,
             r.failure_probability) for r in rows] == [
        (2, "neutral", 0.0, "A", 0.4), (1, "positive", 0.5, "A", 0.2),
        (3, "neutral", 0.0, "B", 0.9), (4, "neutral", 0.0, "Unclustered", 0.0)]


def test_predictions_worked_case(spark):
    status = ["operating", "ipo", "closed", "acquired", "operating", "operating"]
    companies = spark.createDataFrame(
        [_company(i, s, Decimal(10 ** i), i, 2000 + i) for i, s in enumerate(status)], STARTUPS)
    rows = segments.build_predictions(companies, as_of_year=2020).orderBy("startup_id").collect()
    assert [r.predicted_status for r in rows] == [
        "operating", "operating", "closed", "acquired", "operating", "operating"]
    assert {(r.model_name, r.model_version) for r in rows} == {("KMeans_RiskProfiler", "v1.0")}
    assert len({r.prediction_id for r in rows}) == len(rows)
    assert float(rows[0].failure_probability) == 0.7 and float(rows[5].failure_probability) == 0.1
    assert all(r.cluster_label == segments.CLUSTER_LABELS[r.cluster_id] for r in rows)


def test_few_different_companies(startups):
    three = startups.limit(3)
    copies = three.unionByName(three.withColumn("startup_id", -F.col("startup_id")))
    segments_of = {r.startup_id: r.cluster_id for r in segments.segment_companies(copies).collect()}
    assert all(segments_of[i] == segments_of[-i] for i in segments_of)
    assert set(segments_of.values()) == {0, 1, 2}
    assert segments.segment_companies(startups.limit(0)).collect() == []
    assert {r.cluster_id for r in segments.segment_companies(startups.limit(9)).collect()} == {0, 1, 2, 3}
