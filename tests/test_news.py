"""Companies named in headlines: worked cases, and every headline read word by word."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from fundscope.functions.text import clean_text, normalize_name
from fundscope.operators.news import company_news, headlines
from fundscope.schemas import FEED_PAYLOADS
from fundscope.sources.tables import read_table


def named(title, companies):
    """Ids of the companies whose words stand in the title and in no longer name's place."""
    places = [(i, i + len(words), company) for company, words in companies for i in range(len(title))
              if words and title[i:i + len(words)] == words]
    return {c for a, b, c in places
            if not any(x <= a and b <= y and y - x > b - a for x, y, _ in places)}


def test_worked_headlines(spark):
    # Headlines and companies are made up for the test.
    titles = ["Nova Labs raises $5M", "NOVA, and Nova Labs!", "Café opens", "Cafe opens", "", "Nova Labs raises $5M"]
    payloads = [(n, "story_search_x", datetime(2024, 1, day), None,
                 json.dumps({"hits": [{"title": t} for t in titles]})) for n, day in ((1, 9), (2, 3))]
    companies = [(1, "Nova"), (2, "Nova Labs Inc."), (3, "nova labs"), (4, "Café"), (5, "Inc"), (6, None)]
    found = company_news(spark.createDataFrame(payloads, FEED_PAYLOADS),
                         spark.createDataFrame(companies, "startup_id bigint, name string")).collect()
    assert {(r.startup_id, r.title): r.seen_count for r in found} == {
        (2, titles[0]): 4, (3, titles[0]): 4, (1, titles[1]): 2, (2, titles[1]): 2, (3, titles[1]): 2,
        (4, titles[2]): 2}
    assert {r.first_seen_at for r in found} == {datetime(2024, 1, 3)}


def test_sample_headlines(spark, small_root):
    payloads, startups = (read_table(spark, small_root, n) for n in ("feed_payloads", "startups"))
    names = startups.select("startup_id", clean_text(normalize_name(F.col("name"))).alias("w")).collect()
    companies = [(r.startup_id, r.w.split()) for r in names]
    want = defaultdict(set)
    for r in headlines(payloads).select("title", clean_text(F.col("title")).alias("w")).collect():
        for company in named(r.w.split(), companies):
            want[r.title].add(company)
    got = defaultdict(set)
    for r in company_news(payloads, startups).collect():
        assert r.startup_id not in got[r.title]
        got[r.title].add(r.startup_id)
    assert want and got == want


def test_no_companies(spark, small_root):
    payloads, startups = (read_table(spark, small_root, n) for n in ("feed_payloads", "startups"))
    assert company_news(payloads, startups.limit(0)).collect() == []
    assert company_news(payloads.limit(0), startups).collect() == []
