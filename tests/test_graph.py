"""Influence against a direct solution, and merged companies against union-find."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from fundscope.operators.graph import investor_influence
from fundscope.operators.merging import duplicate_groups, merge_companies
from fundscope.plans import loading
from fundscope.schemas import STARTUPS
from fundscope.sources.tables import read_table

LINKS = "investor_id bigint, round_id bigint"


def direct(links):
    """Partner count, top partner and influence from the matrix of all weights."""
    teams = defaultdict(set)
    for investor, round_ in links:
        if round_ is not None:
            teams[round_].add(investor)
    shared = Counter(p for team in teams.values() for p in combinations(sorted(team), 2))
    ids = sorted({i for pair in shared for i in pair})
    w = np.zeros((len(ids), len(ids)))
    for (a, b), n in shared.items():
        w[ids.index(a), ids.index(b)] = w[ids.index(b), ids.index(a)] = n
    r = np.linalg.solve(np.eye(len(ids)) - 0.85 * w / w.sum(axis=0), np.full(len(ids), 0.15 / len(ids)))
    return {i: ((w[k] > 0).sum(), ids[int(w[k].argmax())], r[k]) for k, i in enumerate(ids)}


@pytest.mark.parametrize("seed", range(2))
def test_influence_equals_direct_solution(spark, seed):
    rng = random.Random(seed)
    links = [(1 if rng.random() < 0.2 else rng.randrange(2, 40), rng.choice([None, *range(45)]))
             for _ in range(150)]
    links += [(100, 900), (101, 900), (100, 900), (102, 901)]
    got = investor_influence(spark.createDataFrame(links, LINKS)).collect()
    want = direct(links)
    assert {r.investor_id: (r.partner_count, r.top_partner_id) for r in got} == {
        i: v[:2] for i, v in want.items()}
    assert all(abs(r.influence / want[r.investor_id][2] - 1) < 1e-3 for r in got)
    assert abs(sum(r.influence for r in got) - 1) < 1e-3


def test_no_partners(spark):
    assert investor_influence(spark.createDataFrame([(1, 1), (2, None)], LINKS)).collect() == []


def companies(spark, rows):
    fields = [c.split()[0] for c in STARTUPS.split(", ")]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], STARTUPS)


def union_find(rows):
    parent = {r["startup_id"]: r["startup_id"] for r in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(rows, 2):
        domain = a["domain"] and b["domain"] and a["domain"].lower() == b["domain"].lower()
        name = (a["name"].strip().lower() == b["name"].strip().lower() and a["name"].strip()
                and a["country"] and a["country"] == b["country"])
        if domain or name:
            one, other = sorted((root(a["startup_id"]), root(b["startup_id"])))
            parent[other] = one
    return {i: root(i) for i in parent}


@pytest.mark.parametrize("seed", range(2))
def test_groups_equal_union_find(spark, seed):
    rng = random.Random(seed)
    rows = [{"startup_id": i, "name": f"{rng.choice(['acme', 'Acme', 'zeta'])} {rng.randrange(25)}",
             "domain": rng.choice([None, "", f"d{rng.randrange(60)}.example", f"D{rng.randrange(60)}.example"]),
             "country": rng.choice([None, "", "France", "India", "Unknown"])}
            for i in rng.sample(range(1000), 100)]
    want = union_find(rows)
    sizes = Counter(want.values())
    got = duplicate_groups(companies(spark, rows)).collect()
    assert {r.startup_id: (r.survivor_id, r.group_size) for r in got} == {
        i: (s, sizes[s]) for i, s in want.items()}


def test_survivor_takes_first_values_and_all_rows(spark):
    rows = [{"startup_id": 5, "name": "Café Co", "domain": "", "country": "France",
             "legal_name": "", "long_description": "own"},
            {"startup_id": 9, "name": "cafe", "domain": "cafe.example", "country": "FRANCE",
             "legal_name": "Late", "long_description": "other"},
            {"startup_id": 7, "name": "x", "domain": "http://CAFE.example/a", "country": None,
             "legal_name": "First"}, {"startup_id": 8, "name": "alone", "legal_name": ""}]
    table = companies(spark, rows)
    groups = duplicate_groups(table)
    rounds = spark.createDataFrame([(1, 9), (2, 7), (3, 8), (4, 99)], "round_id bigint, startup_id bigint")
    out = merge_companies(groups, table, {"rounds": rounds}, {"notes": rounds})
    kept = {r.startup_id: r for r in out["startups"].collect()}
    assert set(kept) == {5, 8} and kept[8].legal_name == ""
    assert (kept[5].legal_name, kept[5].domain, kept[5].long_description, kept[5].name) == (
        "First", "http://CAFE.example/a", "own", "Café Co")
    assert sorted(map(tuple, out["rounds"].collect())) == [(1, 5), (2, 5), (3, 8), (4, 99)]
    assert sorted(map(tuple, out["notes"].collect())) == [(3, 8), (4, 99)]


def test_merge_job_writes_tables_and_a_second_run_merges_nothing(spark, mid_root, tmp_path):
    groups = loading.merge_duplicate_companies(spark, mid_root, str(tmp_path)).collect()
    assert any(r.group_size > 1 for r in groups)
    survivors = {r.survivor_id for r in groups}
    assert {r.startup_id for r in read_table(spark, str(tmp_path), "startups").collect()} == survivors
    for name in ("funding_rounds", "startup_investors"):
        assert read_table(spark, str(tmp_path), name).count() == read_table(spark, mid_root, name).count()
    again = loading.merge_duplicate_companies(spark, str(tmp_path)).collect()
    assert all(r.group_size == 1 for r in again) and len(again) == len(survivors)
