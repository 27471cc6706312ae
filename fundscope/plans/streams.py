"""Streaming jobs over a folder of tables; progress is kept under the shared
checkpoint folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundscope.session import checkpoint_dir
from fundscope.sources.tables import read_table, table_path
from fundscope.streaming import ingest


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def upsert_links_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    return ingest.upsert_links_stream(
        spark, table_path(root, "link_writes"), _work(spark, "link-stream", work),
        read_table(spark, root, "startup_investors"), read_table(spark, root, "startups"),
        read_table(spark, root, "investors"), read_table(spark, root, "funding_rounds"))


def upsert_landed_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    return ingest.upsert_landed_stream(
        spark, table_path(root, "landed_records"), _work(spark, "landed-stream", work),
        read_table(spark, root, "startups"))


def ingest_feed_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    return ingest.ingest_feed_stream(
        spark, table_path(root, "feed_payloads"), _work(spark, "feed-stream", work),
        read_table(spark, root, "startups"))


def deal_flow_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    return ingest.deal_flow_stream(spark, table_path(root, "landed_deals"),
                                   _work(spark, "deal-stream", work))
