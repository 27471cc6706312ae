"""Links, totals and get-or-create against SQL and worked cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fundscope.operators import links
from fundscope.plans import loading
from fundscope.schemas import LANDED_RECORDS
from tests.conftest import data_root
from tests.support import assert_same_rows, duck, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_totals_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(rows_of(loading.refresh_company_totals(spark, root)),
                     sql_rows(duck(root), links.REFRESH_COMPANY_TOTALS_SQL))


def test_allocate_round_worked_case(spark):
    rounds = spark.createDataFrame([(1, 10, Decimal("100.00")), (2, 11, None),
                                    (3, 12, Decimal("0.05"))],
                                   "round_id bigint, startup_id bigint, amount_raised_usd decimal(18,2)")
    writes = spark.createDataFrame(
        [(1, 1, 7), (2, 1, 8), (3, 1, 9), (4, 1, 7), (5, 2, 7), (6, None, 5), (7, 3, 1),
         (8, 3, 2)], "write_id bigint, round_id bigint, investor_id bigint")
    got = {(r.round_id, r.investor_id): (r.is_lead_investor, r.investment_amount_usd, r.startup_id)
           for r in links.allocate_round(rounds, writes).collect()}
    assert got[(1, 7)] == (True, Decimal("33.33"), 10)
    assert got[(1, 8)] == (False, Decimal("33.33"), 10)
    assert got[(2, 7)] == (True, None, 11)
    assert got[(3, 1)][1] == Decimal("0.03")
    assert len(got) == 6


def test_upsert_links_last_write_wins(spark):
    from fundscope.schemas import LINK_WRITES, STARTUP_INVESTORS
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame([(1, 10, 20, 30, False, Decimal("5.00"), t)], STARTUP_INVESTORS)
    writes = spark.createDataFrame(
        [(1, 10, 20, 31, None, Decimal("1.00"), t), (2, 10, 20, 31, True, Decimal("2.00"), t),
         (3, 10, 20, None, None, Decimal("1.00"), t), (4, 10, 20, None, None, Decimal("2.00"), t),
         (5, 10, 20, 30, None, None, t), (6, 10, 99, 30, True, None, t)], LINK_WRITES)
    s = spark.createDataFrame([(10,)], "startup_id bigint")
    i = spark.createDataFrame([(20,)], "investor_id bigint")
    r = spark.createDataFrame([(30,), (31,)], "round_id bigint")
    merged, rejected = links.upsert_links(stored, writes, s, i, r)
    rows = sorted((x.round_id or 0, x.is_lead_investor, x.investment_amount_usd)
                  for x in merged.collect())
    assert rows == [(0, False, Decimal("1.00")), (0, False, Decimal("2.00")),
                    (30, False, None), (31, True, Decimal("2.00"))]
    assert [x.missing_parent for x in rejected.collect()] == [["investor_id"]]
    ids = [x.startup_investor_id for x in merged.collect()]
    assert len(set(ids)) == 4 and min(i for i in ids if i != 1) > 1


def test_get_or_create_companies(spark, small_root):
    ids = loading.get_or_create_companies(spark, small_root).collect()
    con = duck(small_root)
    max_id = con.execute("SELECT max(startup_id) FROM startups").fetchone()[0]
    names = [r.name for r in ids]
    assert len(names) == len(set(names))
    for r in ids:
        assert (r.startup_id > max_id) == r.created
    created = sorted((r.startup_id for r in ids if r.created))
    assert len(created) == len(set(created))


def test_created_companies_keep_their_values(spark):
    # These records are made up for the test.
    fields = {"seq": 0, "name": "", "industry": None, "operating_status": None,
              "total_funding_usd": None, "funding_rounds_count": None, "is_active": None}
    rows = [{"seq": 1, "name": "Acme", "industry": "Fintech", "operating_status": "closed",
             "total_funding_usd": "5", "funding_rounds_count": "2", "is_active": False},
            {"seq": 2, "name": "ACME ", "industry": "Other"}, {"seq": 3, "name": "Plain", "industry": " "},
            {"seq": 4, "name": "Odd", "total_funding_usd": "nan"}, {"seq": 5, "name": "known"}]
    names = [f.name for f in spark.createDataFrame([], LANDED_RECORDS).schema]
    landed = spark.createDataFrame([tuple({**fields, **r}.get(n) for n in names) for r in rows],
                                   LANDED_RECORDS)
    stored = spark.createDataFrame([(9, "Known"), (4, "KNOWN")], "startup_id bigint, name string")
    ids, new = links.get_or_create_companies(landed, stored)
    assert {r.name: (r.created, r.startup_id if not r.created else None) for r in ids.collect()} == {
        "Acme": (True, None), "Plain": (True, None), "Odd": (True, None), "known": (False, 4)}
    assert {r.name: (r.industry, r.operating_status, r.total_funding_usd, r.funding_rounds_count,
                     r.is_active) for r in new.collect()} == {
        "Acme": ("Fintech", "closed", 5, 2, False), "Plain": ("Unknown", "operating", 0, 0, True),
        "Odd": ("Unknown", "operating", 0, 0, True)}


def test_investor_names_reuse_the_smallest_id(spark):
    stored = spark.createDataFrame([(3, "North Fund"), (2, "north fund ")], "investor_id bigint, name string")
    incoming = spark.createDataFrame([(1, "NORTH FUND"), (2, "South"), (5, "south")],
                                     "arrival bigint, name string")
    ids, new = links.get_or_create_investors(incoming, stored, order_col="arrival")
    assert {(r.name, r.investor_id, r.created) for r in ids.collect()} == {
        ("NORTH FUND", 2, False), ("South", 5, True)}
    assert [r.name for r in new.collect()] == ["South"]
