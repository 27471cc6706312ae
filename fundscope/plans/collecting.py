"""Collection jobs: landed payloads and fetched pages -> items and company records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import news
from fundscope.schemas import SCRAPING_LOGS
from fundscope.sources import feeds, pages
from fundscope.sources.sinks import append_rows, replace_table
from fundscope.sources.tables import read_table

WEB_SCRAPER = "web_scraper_requests"


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_pages")


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_items(_payloads(spark, root))


def story_hits(spark: SparkSession, root: str) -> DataFrame:
    return feeds.story_hits(_payloads(spark, root))


def _fields(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return feeds.item_fields(_payloads(spark, root)).select("source", "payload_id", "item_pos",
                                                            *cols)


def extract_amount(spark: SparkSession, root: str) -> DataFrame:
    return _fields(spark, root, "total_funding_usd")


def extract_company(spark: SparkSession, root: str) -> DataFrame:
    return _fields(spark, root, "name")


def classify_industry(spark: SparkSession, root: str) -> DataFrame:
    return _fields(spark, root, "industry")


def url_origin(spark: SparkSession, root: str) -> DataFrame:
    return _fields(spark, root, "domain", "source_url")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_records(_payloads(spark, root))


def story_records(spark: SparkSession, root: str) -> DataFrame:
    return feeds.story_records(_payloads(spark, root))


def union_sources(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    records, rejected = feeds.union_sources(_payloads(spark, root))
    if rejected_path:
        append_rows(rejected, rejected_path)
    return records.select("seq", "source", "payload_id", "item_pos", "name", "domain",
                          "total_funding_usd", "industry", "source_url")


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_metadata(_pages(spark, root))


def page_summary(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_summary(_pages(spark, root))


def page_profiles(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_profiles(_pages(spark, root))


def company_news(spark: SparkSession, root: str) -> DataFrame:
    return news.company_news(_payloads(spark, root), read_table(spark, root, "startups"))


def log_collection(rows: DataFrame, log_path: str) -> None:
    """Append audit rows of collection attempts to the scraping log, with the time."""
    append_rows(rows.withColumn("scraped_at", F.current_timestamp()), log_path, SCRAPING_LOGS,
                "log_id")


def _audit_row(counted: DataFrame) -> DataFrame:
    """Audit rows from (source_name, target_url, n): success needs at least one record."""
    return counted.select("source_name", "target_url",
                          F.when(F.col("n") >= 1, "success").otherwise("failed").alias("status"),
                          F.col("n").cast("int").alias("records_scraped"))


def _page_run(page_table: DataFrame) -> DataFrame:
    return page_table.agg(F.min_by("url", "page_id").alias("target_url")).select(
        F.lit(WEB_SCRAPER).alias("source_name"), "target_url")


def _page_audit(page_table: DataFrame, profiles: DataFrame) -> DataFrame:
    n = profiles.select(F.count(F.lit(1))).scalar()
    return _audit_row(_page_run(page_table).withColumn("n", n))


def scrape_company_pages(spark: SparkSession, root: str, log_path: str | None = None,
                         profiles_path: str | None = None) -> DataFrame:
    """Whole page job: profile records, plus start and end rows in the scraping log.

    The start row is written first, so an interrupted run leaves a trace.
    """
    page_table = _pages(spark, root)
    if log_path:
        log_collection(_page_run(page_table).select("*", F.lit("in_progress").alias("status"),
                                                    F.lit(0).alias("records_scraped")), log_path)
    profiles = pages.page_profiles(page_table)
    if profiles_path:
        profiles = replace_table(profiles, profiles_path)
    if log_path:
        log_collection(_page_audit(page_table, profiles), log_path)
    return profiles


def payload_items(payloads: DataFrame) -> DataFrame:
    """The payload_id of every item or hit read from the payloads."""
    return (feeds.feed_items(payloads).select("payload_id")
            .unionByName(feeds.story_hits(payloads).select("payload_id")))


def payload_audit(payloads: DataFrame) -> DataFrame:
    """One audit row per payload source with its parsed item count."""
    counted = (payload_items(payloads).groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"))
               .join(payloads.select("payload_id", "source"), "payload_id")
               .groupBy("source").agg(F.sum("n").alias("n")))
    return _audit_row(payloads.select("source").distinct().join(counted, "source", "left")
                      .select(F.col("source").alias("source_name"),
                              F.lit(None).cast("string").alias("target_url"),
                              F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def source_audit(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """One audit row per collection source with its parsed record count."""
    page_table = _pages(spark, root)
    out = payload_audit(_payloads(spark, root)).unionByName(
        _page_audit(page_table, pages.page_profiles(page_table)))
    if log_path:
        log_collection(out, log_path)
    return out
