"""Preparation, quality and insight operators against SQL and worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundscope.functions.text import WS, clean_text, normalize_domain, normalize_name, strip_ws
from fundscope.operators import prepare
from fundscope.plans import preparing
from tests.support import duck


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_cases(spark):
    got = _one(spark, clean_text, ["Café-Grade  AI_v2!", None, "", "  a\tb c  "])
    assert got == ["café grade ai_v2", "", "", "a b c"]


def test_normalize_domain_cases(spark):
    got = _one(spark, normalize_domain, ["HTTPS://www.Example.com/a", "www.example.com/a",
                                         "http://host:8080", "https://app.x.example/login?next=/home",
                                         None, ""])
    assert got == ["example.com", "www.example.com", "host:8080", "app.x.example", "", ""]


def test_normalize_name_cases(spark):
    got = _one(spark, normalize_name, ["Acme Inc.", "Acme, Inc.", "Co-Pilot", "Tobacco",
                                       "Acme Co Labs", None, "  ÉCOLE   Ltd  "])
    assert got == ["acme", "acme,", "-pilot", "tobacco", "acme  labs", "", "école"]


def test_funding_features_cases(spark):
    from decimal import Decimal

    from fundscope.schemas import STARTUPS
    base = (None,) * 4
    rows = [(1, "a", None, None, "x", *base, 2016, "operating", None, None, None,
             Decimal(16000000), 4, True, None, None),
            (2, "b", None, None, "x", *base, 2030, "operating", None, None, None,
             Decimal(100), 0, True, None, None)]
    df = spark.createDataFrame(rows, STARTUPS)
    out = {r.startup_id: r for r in prepare.funding_features(df, as_of_year=2026).collect()}
    assert out[1].years_active == 10 and out[1].funding_per_round == 4000000
    assert out[1].annual_funding_velocity == 1600000 and round(out[1].log_total_funding, 4) == 16.5881
    assert out[2].years_active == 1 and out[2].funding_per_round == 0
    assert out[2].annual_funding_velocity == 100


def test_correlation_matrix_shape(spark, small_root):
    rows = preparing.correlation_matrix(spark, small_root).collect()
    assert len(rows) == 36
    m = {(r.feature_x, r.feature_y): r.correlation for r in rows}
    for (x, y), v in m.items():
        assert v is None or -1 <= v <= 1
        assert (v is None and m[(y, x)] is None) or abs(v - m[(y, x)]) < 1e-12
    con = duck(small_root)
    want = con.execute(
        "SELECT corr(total_funding_usd::DOUBLE, funding_rounds_count) FROM startups").fetchone()[0]
    assert abs(m[("total_funding", "rounds_count")] - want) < 1e-9


def test_clip_outliers_rank_bounds(spark, mid_root):
    out = preparing.clip_outliers(spark, mid_root)
    rows = out.collect()
    values = sorted(float(r.total_funding_usd) for r in rows)
    n = len(values)
    import math
    lo, hi = rows[0].lower_bound, rows[0].upper_bound
    for bound, q in ((lo, 0.01), (hi, 0.99)):
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == bound]
        assert ranks and min(abs(r - exact) for r in ranks) <= 0.005 * n + 1
    for r in rows:
        assert lo <= r.clipped_funding_usd <= hi
        if lo <= r.total_funding_usd <= hi:
            assert r.clipped_funding_usd == r.total_funding_usd


def test_both_ends_are_stripped_of_every_white_space_character(spark):
    """All characters below the surrogates; the class WS decides which are white space."""
    texts = spark.range(1, 0xD800).selectExpr(
        "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS c").selectExpr(
        "c", r"concat(c, ' \n', c, 'a b', c, c) AS text")
    expected = F.when(F.col("c").rlike(f"^{WS}$"), "a b").otherwise(F.col("text"))
    assert texts.where(~strip_ws(F.col("text")).eqNullSafe(expected)).collect() == []
    assert spark.range(1).select(strip_ws(F.lit(None).cast("string"))).first()[0] is None
