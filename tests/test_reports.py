"""Reports against DuckDB statements of the same reports."""

from __future__ import annotations

import pytest

from fundscope.operators import reports
from fundscope.plans import reporting
from tests.support import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    ("executive_kpis", reports.EXECUTIVE_KPIS_SQL, False),
    ("industry_summary", reports.INDUSTRY_SUMMARY_SQL, False),
    ("stage_summary", reports.STAGE_SUMMARY_SQL, False),
    ("stage_share", reports.STAGE_SHARE_SQL, False),
    ("investor_leaderboard", reports.INVESTOR_LEADERBOARD_SQL, True),
    ("country_distribution", reports.COUNTRY_DISTRIBUTION_SQL, False),
    ("country_share", reports.COUNTRY_SHARE_SQL, False),
    ("status_distribution", reports.STATUS_DISTRIBUTION_SQL, True),
    ("status_share", reports.STATUS_SHARE_SQL, True),
    ("funding_by_status", reports.FUNDING_BY_STATUS_SQL, False),
    ("top_funded_companies", reports.TOP_FUNDED_COMPANIES_SQL, True),
    ("etl_run_history", reports.ETL_RUN_HISTORY_SQL, True),
    ("last_successful_run", reports.LAST_SUCCESSFUL_RUN_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, scale, name, sql, ordered):
    from tests.conftest import data_root
    root = data_root(scale)
    got = rows_of(getattr(reporting, name)(spark, root))
    want = sql_rows(duck(root), sql)
    assert_same_rows(got, want, ordered=ordered)


def test_kpis_empty_tables(spark):
    from fundscope.schemas import FUNDING_ROUNDS, INVESTORS, STARTUPS
    empty = [spark.createDataFrame([], s) for s in (STARTUPS, FUNDING_ROUNDS, INVESTORS)]
    row = reports.executive_kpis(*empty).collect()[0]
    assert all(v == 0 for v in row)


def test_kpis_rates_half_even(spark):
    from fundscope.schemas import FUNDING_ROUNDS, INVESTORS, STARTUPS
    rows = [(i, f"c{i}", None, None, "AI", None, None, None, None, None, s, None, None, None,
             None, 0, True, None, None) for i, s in enumerate(["operating", "closed", "ipo"])]
    s = spark.createDataFrame(rows, STARTUPS)
    e = [spark.createDataFrame([], x) for x in (FUNDING_ROUNDS, INVESTORS)]
    row = reports.executive_kpis(s, *e).collect()[0]
    assert row.failure_rate_percent == 33.33
    assert row.success_rate_percent == 33.33


def test_money_labels(spark):
    from pyspark.sql import functions as F

    from fundscope.functions.labels import money_label
    df = spark.createDataFrame([(2500000.0,), (999.5,), (1234.0,), (0.0,), (None,),
                                (2.5e9,)], "v double")
    got = [r[0] for r in df.select(money_label(F.col("v"))).collect()]
    assert got == ["$2.50M", "$1000", "$1.2K", "$0", "$0", "$2.50B"]
