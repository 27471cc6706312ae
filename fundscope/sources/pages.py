"""Fetched company pages -> metadata, summaries and company records.

Pages are parsed once each inside ``mapInPandas`` (Arrow batches; Spark
spreads the pages over tasks).  Everything after the parse -- block filtering,
summaries, fallback chains -- is column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.html import parse_page

META_FIELDS = ["title", "h1", "og_title", "og_description", "meta_description", "ld_headline",
               "ld_description"]
PARSED_SCHEMA = ("page_id bigint, url string, " + ", ".join(f"{c} string" for c in META_FIELDS)
                 + ", blocks array<string>")


def _parse_batches(batches: Iterator[pd.DataFrame], min_block: int,
                   max_blocks: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            fields = parse_page(html, min_block, max_blocks)
            rows.append({"page_id": int(pid), "url": url, **fields})
        yield pd.DataFrame(rows, columns=["page_id", "url", *META_FIELDS, "blocks"])


def parsed_pages(pages: DataFrame, min_block: int = 40, max_blocks: int = 6) -> DataFrame:
    """Successful (HTTP 200) pages with HTML, parsed into metadata and blocks."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()
                      & (F.col("html") != "")).select("page_id", "url", "html")
    return ok.mapInPandas(lambda it: _parse_batches(it, min_block, max_blocks), PARSED_SCHEMA)


def page_metadata(pages: DataFrame) -> DataFrame:
    return parsed_pages(pages).select("page_id", "url", *META_FIELDS)


def summary_column(blocks: Column, min_block: int = 40, max_blocks: int = 6) -> Column:
    """The first ``max_blocks`` blocks of at least ``min_block`` characters, joined."""
    kept = F.slice(F.filter(blocks, lambda t: F.length(t) >= min_block), 1, max_blocks)
    return F.array_join(kept, " ")


def page_summary(pages: DataFrame) -> DataFrame:
    return parsed_pages(pages).select("page_id", summary_column(F.col("blocks")).alias("summary"))


def _first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def profiles_from_parsed(parsed: DataFrame) -> DataFrame:
    summary = summary_column(F.col("blocks"))
    s = F.coalesce(_first_non_empty(F.col("og_description"), F.col("meta_description"),
                                    F.col("ld_description")), F.lit(""))
    with_s = parsed.select("*", summary.alias("_summary"), s.alias("_s"))
    long_d = F.when(F.col("_summary") == "", F.col("_s")).otherwise(F.col("_summary"))
    return with_s.select(
        "page_id",
        _first_non_empty(F.col("h1"), F.col("og_title"), F.col("ld_headline"), F.col("title"),
                         F.col("url")).alias("name"),
        F.col("url").alias("domain"),
        F.lit("Technology").alias("industry"),
        F.lit("operating").alias("operating_status"),
        F.when(F.col("_s") == "", F.substring(long_d, 1, 250)).otherwise(F.col("_s"))
        .alias("short_description"),
        long_d.alias("long_description"),
        F.col("url").alias("source_url"))


def page_profiles(pages: DataFrame) -> DataFrame:
    """One company record per successful page through ordered fallback chains."""
    return profiles_from_parsed(parsed_pages(pages))
