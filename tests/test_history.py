"""Versions of reported company state against a replay of the reports in order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from fundscope.operators.history import FIELDS, company_history, company_versions, reported_values
from fundscope.schemas import LANDED_RECORDS
from fundscope.sources.tables import read_table

REPORT = ("startup_id bigint, seq bigint, extracted_at timestamp, operating_status string, "
          "employee_count_range string, total_funding_usd double")


def replay(reports):
    """All versions, by applying one company's reports moment by moment."""
    out = []
    for company, own in groupby(sorted(reports), key=lambda r: r[0]):
        state, versions = (None, None, None), []
        for at, group in groupby(sorted(own, key=lambda r: (r[2], r[1])), key=lambda r: r[2]):
            new = state
            for row in group:
                new = tuple(v if v is not None else s for v, s in zip(row[3:], new))
            if new != state:
                versions.append((at, new))
            state = new
        ends = [at for at, _ in versions[1:]] + [None]
        out += [(company, at, end, *new) for (at, new), end in zip(versions, ends)]
    return sorted(out, key=str)


def test_versions_of_random_reports(spark):
    rng = random.Random(5)
    start = datetime(2024, 1, 30, 22)
    reports = [(rng.choice([1, 1, 1, 2, 3]), seq, start + timedelta(hours=rng.randrange(90)),
                rng.choice([None, None, "closed", "ipo"]), rng.choice([None, "1-10", "11-50"]),
                rng.choice([None, None, 1.0, 2.5])) for seq in range(300)]
    reports.append((4, 999, start, None, None, None))  # reports nothing
    got = company_versions(spark.createDataFrame(reports, REPORT)).collect()
    assert sorted((tuple(r) for r in got), key=str) == replay(reports)


def test_reported_values(spark):
    names = [f.name for f in spark.createDataFrame([], LANDED_RECORDS).schema]

    def record(seq, status, size, funding):
        values = {"seq": seq, "operating_status": status, "employee_count_range": size,
                  "total_funding_usd": funding}
        return tuple(values.get(n) for n in names)

    landed = spark.createDataFrame(
        [record(1, " Closed ", " 1-10 ", "1e3"), record(1, " Closed ", " 1-10 ", "1e3"),
         record(2, "shut down", " ", "inf"), record(3, None, None, "-5"), record(4, "IPO", "", "nan")],
        LANDED_RECORDS)
    got = {r.seq: tuple(r[f] for f in FIELDS) for r in reported_values(landed).collect()}
    assert got == {1: ("closed", "1-10", 1000.0), 2: (None, None, None), 3: (None, None, None),
                   4: ("ipo", None, None)}


def test_landing_order_and_copies_do_not_matter(spark, small_root):
    landed, startups = (read_table(spark, small_root, n) for n in ("landed_records", "startups"))
    once = sorted(map(str, company_history(landed, startups).collect()))
    again = landed.unionByName(landed.limit(50)).orderBy("domain")
    assert once and once == sorted(map(str, company_history(again, startups).collect()))
