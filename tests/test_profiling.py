"""Column profiles and the funding cube."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from fundscope.operators import cube, profiling
from fundscope.plans import exporting, reporting
from fundscope.schemas import INVESTORS
from fundscope.sources.tables import read_table
from tests.conftest import data_root
from tests.support import assert_same_rows, duck, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_funding_cube_matches_sql(spark, scale):
    root = data_root(scale)
    got = reporting.funding_cube(spark, root)
    assert_same_rows(rows_of(got), sql_rows(duck(root), cube.FUNDING_CUBE_SQL))


def test_cube_of_no_rounds_is_empty(spark, small_root):
    tables = [read_table(spark, small_root, t).limit(0)
              for t in ("startups", "funding_rounds", "startup_investors")]
    assert cube.funding_cube(*tables).count() == 0


def test_profile_worked_case(spark):
    rows = [("a", 1, Decimal("1.50")), ("A", 2, None), ("a", 2, Decimal("2.50")), ("", None, None),
            (None, 7, None), ("  \t", None, None), ("x" * 100, None, None), ("x" * 100, 0, None)]
    df = spark.createDataFrame(rows, "t string, i int, d decimal(18,2)")
    got = {r.column_name: tuple(r)[2:] for r in profiling.profile_table(df, "made_up").collect()}
    assert got == {"t": (8, 1, 2, 5, 2, None, None, None), "i": (8, 3, None, 4, 2, 0, 7, 2.4),
                   "d": (8, 6, None, 2, 1, 1.5, 2.5, 2.0)}
    empty = profiling.profile_table(df.limit(0), "made_up").collect()
    assert sorted(tuple(r)[1:7] for r in empty if r.column_name != "t") == [
        ("d", 0, 0, None, 0, 0), ("i", 0, 0, None, 0, 0)]


def test_profiles_equal_plain_counts(spark, odd_root, tmp_path):
    got = {r.column_name: r for r in exporting.profile_tables(spark, odd_root, f"{tmp_path}/p")
           .filter("table_name = 'investors'").collect()}
    rows = read_table(spark, odd_root, "investors").collect()
    assert list(got) and len(got) == len(INVESTORS.split(", "))
    for name, r in got.items():
        counts = Counter(row[name] for row in rows if row[name] is not None)
        assert (r.row_count, r.null_count) == (len(rows), sum(row[name] is None for row in rows))
        assert (r.distinct_count, r.top_count) == (len(counts), max(counts.values(), default=0))
