"""The deal load on worked cases and on the sample, with every written table read back."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from fundscope.operators.deals import load_deals
from fundscope.plans import loading
from fundscope.schemas import LANDED_DEALS, TABLES
from fundscope.sources.tables import read_table, table_path

IDS = {"startups": "startup_id", "investors": "investor_id", "funding_rounds": "round_id",
            "startup_investors": "startup_investor_id"}


def store(spark, root, name, rows):
    """Write a table from rows that name some of its columns."""
    fields = [f.name for f in spark.createDataFrame([], TABLES[name]).schema]
    table = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[name])
    table.write.parquet(table_path(root, name))


@pytest.fixture
def loaded(spark, tmp_path):
    # Deals, companies and investors are made up for the test.
    root, out = f"{tmp_path}/in", f"{tmp_path}/out"
    store(spark, root, "startups", [
        {"startup_id": 7, "name": "acme", "total_funding_usd": Decimal(1), "funding_rounds_count": 9},
        {"startup_id": 4, "name": "ACMÉ ", "total_funding_usd": Decimal(1), "funding_rounds_count": 9},
        {"startup_id": 9, "name": "Other", "total_funding_usd": Decimal(5), "funding_rounds_count": 3}])
    store(spark, root, "investors", [{"investor_id": 2, "name": "Fund"}])
    store(spark, root, "funding_rounds", [{"round_id": 50, "startup_id": 4, "amount_raised_usd": Decimal(10)}])
    store(spark, root, "startup_investors", [{"startup_investor_id": 80, "startup_id": 4}])

    def people(*names):
        return [(n, None, "France") for n in names]

    store(spark, root, "landed_deals", [
        {"deal_id": 1, "company_name": "Acme", "amount_raised_usd": Decimal(100),
         "investors": people("New", " ", "fund", "NEW", None, "Third")},
        {"deal_id": 2, "company_name": "Fresh", "round_type": "debt", "investors": people("third")},
        {"deal_id": 3, "company_name": "FRESH", "round_type": "seed", "amount_raised_usd": Decimal(7)},
        {"deal_id": 4, "company_name": " \t"}, {"deal_id": 5, "company_name": "X", "round_type": "ipo"}])
    rows = loading.load_funding_deals(spark, root, out).collect()
    return rows, {n: spark.read.parquet(table_path(out, n)).collect()
                  for n in (*IDS, "rejected_deals", "scraping_logs")}


def test_worked_deals(loaded):
    rows, tables = loaded
    third = Decimal("33.33")
    assert sorted(((r.deal_id, r.round_type, r.startup_id, r.investor_name, r.investor_id,
                    r.is_lead_investor, r.investment_amount_usd) for r in rows), key=str) == [
        (1, "seed", 4, "New", None, True, third), (1, "seed", 4, "Third", None, False, third),
        (1, "seed", 4, "fund", 2, False, third), (2, "debt", None, "third", None, True, None),
        (3, "seed", None, None, None, None, None)]
    totals = {r.name: (r.total_funding_usd, r.funding_rounds_count) for r in tables["startups"]}
    assert totals == {"acme": (1, 9), "ACMÉ ": (110, 2), "Other": (5, 3), "Fresh": (7, 2)}
    assert sorted(r.name for r in tables["investors"]) == ["New", "Third"]
    assert {r.deal_id: r.reason for r in tables["rejected_deals"]} == {
        4: "no company name", 5: "unknown round type"}
    assert sorted((r.status, r.records_scraped) for r in tables["scraping_logs"]) == [
        ("in_progress", 0), ("success", 3)]


def test_sample_load_is_consistent(spark, small_root, tmp_path):
    out = str(tmp_path)
    rows = loading.load_funding_deals(spark, small_root, out).collect()
    ids, new = {}, {}
    for name, column in IDS.items():
        new[name] = read_table(spark, out, name).collect()
        before = [] if name == "startups" else read_table(spark, small_root, name).collect()
        every = [r[column] for r in [*before, *new[name]]]
        assert len(every) == len(set(every)), name
        ids[name] = set(every)
    for link in new["startup_investors"]:
        assert link.investor_id in ids["investors"] and link.round_id in ids["funding_rounds"]
        assert link.startup_id in ids["startups"]
    assert len(new["funding_rounds"]) == len({r.deal_id for r in rows})
    assert len(new["startup_investors"]) == sum(r.investor_name is not None for r in rows)
    raised = defaultdict(list)
    for r in [*read_table(spark, small_root, "funding_rounds").collect(), *new["funding_rounds"]]:
        raised[r.startup_id].append(r.amount_raised_usd or 0)
    touched = {r.startup_id for r in new["funding_rounds"]}
    for s in new["startups"]:
        if s.startup_id in touched:
            assert (s.total_funding_usd, s.funding_rounds_count) == (
                sum(raised[s.startup_id]), len(raised[s.startup_id]))


def test_no_deals(spark, small_root, tmp_path):
    stored = [read_table(spark, small_root, n) for n in IDS]
    out = load_deals(spark.createDataFrame([], LANDED_DEALS), *stored)
    assert out["decisions"].collect() == [] and out["startups"].count() == stored[0].count()
