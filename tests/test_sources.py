"""Payload parsing, field extraction and page parsing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from fundscope.functions.html import parse_page
from fundscope.plans.collecting import source_audit
from fundscope.schemas import COMPANY_PAGES, FEED_PAYLOADS
from fundscope.sources import pages


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "payload_id bigint, source string, payload string")


def test_page_parse_rules():
    # Made-up page: nested h1 tags, unclosed paragraphs, a script holding '</p>'.
    html = ("<html><head><TITLE> Acme </TITLE><meta property='og:title' content=' OG '>"
            "<meta property='og:title' content='second'>"
            "<script type='application/ld+json'>[{\"headline\": \"H\", \"description\": 3}]"
            "</script></head><body><h1>Acme <b>Labs</b></h1>"
            "<p>" + "a" * 45 + "<p>short<script>var x='</p>';</script></body></html>")
    out = parse_page(html)
    assert out["title"] == "Acme" and out["h1"] == "AcmeLabs"
    assert out["og_title"] == "OG" and out["meta_description"] is None
    assert out["ld_headline"] == "H" and out["ld_description"] == "3"
    assert out["blocks"] == ["a" * 45 + " short", "short"]


def test_page_profiles_fallbacks(spark):
    rows = [(1, "https://a.example", 200, "<title>T</title><p>" + "x" * 50 + "</p>"),
            (2, "https://b.example", 404, "<h1>B</h1>"),
            (3, "https://c.example", 200, "<meta name='description' content='desc'>"),
            (4, "https://d.example", 200, None)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, http_status int, html string")
    got = {r.page_id: r for r in pages.page_profiles(df).collect()}
    assert set(got) == {1, 3}
    assert got[1].name == "T" and got[1].short_description == "x" * 50
    assert got[3].name == "https://c.example" and got[3].long_description == "desc"


def test_source_audit_worked_case(spark, tmp_path):
    # Made-up payloads: one good feed, one source whose only payload is cut off.
    feed = "<rss><channel><item><title>A raises $1M</title><link>l</link></item></channel></rss>"
    (spark.createDataFrame([(1, "news_feed", None, None, feed), (2, "news_feed", None, None, ""),
                            (3, "story_search_startup", None, None, '{"hits":[{"ti')], FEED_PAYLOADS)
     .write.parquet(f"{tmp_path}/feed_payloads.parquet"))
    (spark.createDataFrame([(8, "https://b.example", None, 200, "<h1>B</h1>"),
                            (7, "https://a.example", None, 200, "<h1>A</h1>")], COMPANY_PAGES)
     .write.parquet(f"{tmp_path}/company_pages.parquet"))
    got = {tuple(r) for r in source_audit(spark, str(tmp_path)).collect()}
    assert got == {("news_feed", None, "success", 1), ("story_search_startup", None, "failed", 0),
                   ("web_scraper_requests", "https://a.example", "success", 2)}
