"""Incremental ingestion with Structured Streaming.

Each job reads newly landed files with an explicit schema and keeps its progress
in a streaming checkpoint, which must sit on shared storage. What a micro-batch
adds is written to a folder named by the batch, so a batch that is replayed after
a stop replaces its own result, and nothing is applied twice or lost.

Link writes are reduced to the decisive ones, which are merged with the stored links
once all batches have arrived; writes are ordered by write_id, so any split and any
order of arrival give the same table. Company records are merged into the table that
the batch before left, late records when they arrive. Deals are reduced to a digest and
a time per announcement; a batch reads earlier digests only to tell what it has changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope import schemas
from fundscope.operators import links, matching, quality
from fundscope.operators.deals import DEFAULT_ROUND_TYPE
from fundscope.plans.loading import feed_records_as_landed, landed_for_load
from fundscope.sources.sinks import existing_rows, replace_table, write_version


def _run(spark: SparkSession, source_path: str, schema: str, work: str,
         per_batch: Callable[[DataFrame, int], None], max_files: int | None) -> None:
    """Pass all files that have landed since the last run to ``per_batch``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(source_path):
        # A single landed file: watch its folder, but only for files of its name.
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    (reader.parquet(source_path).writeStream.foreachBatch(per_batch)
     .option("checkpointLocation", os.path.join(work, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def upsert_links_stream(spark: SparkSession, writes_path: str, work: str, stored_links: DataFrame,
                        startups: DataFrame, investors: DataFrame, rounds: DataFrame,
                        max_files: int | None = None) -> DataFrame:
    """Link writes as a stream, merged last-write-wins into the stored links.

    ``work`` gets a folder of decisive writes and one of rejected writes, with the
    missing parents, for each micro-batch, and the merged table.
    """
    changes, rejected_path = os.path.join(work, "changes"), os.path.join(work, "rejected")

    def per_batch(writes: DataFrame, batch: int) -> None:
        accepted, rejected = links.valid_link_writes(writes, startups, investors, rounds)
        write_version(links.decisive_writes(accepted), changes, batch)
        write_version(rejected, rejected_path, batch)

    _run(spark, writes_path, schemas.LINK_WRITES, work, per_batch, max_files)
    arrived = existing_rows(spark, changes, schemas.LINK_WRITES).drop("version")
    merged, _ = links.upsert_links(stored_links, arrived, startups, investors, rounds)
    return replace_table(merged, os.path.join(work, "merged"))


def _companies_before(spark: SparkSession, base: str, batch: int,
                      startups: DataFrame) -> DataFrame:
    """The company table that the last batch before ``batch`` left, at first ``startups``."""
    for version in range(batch - 1, -1, -1):  # batches without rows may leave no table
        try:
            return spark.read.schema(startups.schema).parquet(os.path.join(base, f"version={version}"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return startups


def _merge_companies(spark: SparkSession, path: str, schema: str, work: str, startups: DataFrame,
                     to_landed: Callable[[DataFrame], DataFrame],
                     max_files: int | None) -> DataFrame:
    """Merge each batch of records into the company table, and write rejected ones beside it."""
    base, newest = os.path.join(work, "companies"), os.path.join(work, "newest")

    def per_batch(rows: DataFrame, batch: int) -> None:
        before = _companies_before(spark, base, batch, startups)
        records = landed_for_load(to_landed(rows))
        write_version(quality.quarantined_records(records), os.path.join(work, "rejected"), batch)
        merged = matching.upsert_companies(matching.dedupe_batch(records, before), before)
        write_version(merged.select(*startups.columns), base, batch)
        replace_table(spark.createDataFrame([(batch,)], "batch bigint"), newest)

    _run(spark, path, schema, work, per_batch, max_files)
    last = existing_rows(spark, newest, "batch bigint").first()
    return _companies_before(spark, base, last.batch + 1 if last else 0, startups)


def upsert_landed_stream(spark: SparkSession, records_path: str, work: str, startups: DataFrame,
                         max_files: int | None = None) -> DataFrame:
    """Landed company records as a stream (late rows included), merged per micro-batch."""
    return _merge_companies(spark, records_path, schemas.LANDED_RECORDS, work, startups,
                            lambda rows: rows, max_files)


def ingest_feed_stream(spark: SparkSession, payloads_path: str, work: str, startups: DataFrame,
                       max_files: int | None = None) -> DataFrame:
    """Feed and story payloads as a stream, parsed and merged per micro-batch."""
    return _merge_companies(spark, payloads_path, schemas.FEED_PAYLOADS, work, startups,
                            feed_records_as_landed, max_files)


ANNOUNCED = ("digest STRING, round_type STRING, amount DECIMAL(18,2), first_at TIMESTAMP, "
             "before_at TIMESTAMP")
WEEKLY = "week_start DATE, round_type STRING, deal_count BIGINT, total DECIMAL(38,2)"


def _weekly_change(changed: DataFrame) -> DataFrame:
    """What changed announcements add to their week and take from the one they were in before."""
    moves = changed.select("round_type", F.coalesce("amount", F.lit(0)).alias("amount"), F.inline(F.array(
        F.struct(F.col("first_at").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("before_at").alias("at"), F.lit(-1).alias("sign"))))).where("at is not null")
    return moves.groupBy(F.to_date(F.date_trunc("week", "at")).alias("week_start"), "round_type").agg(
        F.sum(F.col("sign").cast("bigint")).alias("deal_count"),
        F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount")))
        .cast("decimal(38,2)").alias("total"))


def deal_flow_stream(spark: SparkSession, deals_path: str, work: str,
                     max_files: int | None = None) -> DataFrame:
    """Announced deals and money per week and stage, from a stream of landed deals.

    Deals that differ only in id and arrival are one announcement, made when the first
    of them landed. ``work/weeks`` holds the table as of the last micro-batch.
    """
    seen, changes = os.path.join(work, "announced"), os.path.join(work, "changes")
    weeks = os.path.join(work, "weeks")

    def current(last: int | None = None) -> DataFrame:
        rows = existing_rows(spark, changes, WEEKLY)
        if last is not None and "version" in rows.columns:
            rows = rows.where(F.col("version") <= last)
        return (rows.groupBy("week_start", "round_type")
                .agg(F.sum("deal_count").alias("deal_count"),
                     F.sum("total").cast("double").alias("total_announced_usd"))
                .where("deal_count > 0"))

    def per_batch(deals: DataFrame, batch: int) -> None:
        told = [c for c in deals.columns if c not in ("deal_id", "landed_at")]
        new = (deals.select(F.sha2(F.to_json(F.struct(*told), {"ignoreNullFields": "false"}), 256)
                            .alias("digest"),
                            F.coalesce("round_type", F.lit(DEFAULT_ROUND_TYPE)).alias("round_type"),
                            F.col("amount_raised_usd").alias("amount"), "landed_at")
               .groupBy("digest", "round_type", "amount").agg(F.min("landed_at").alias("first_at")))
        earlier = existing_rows(spark, seen, ANNOUNCED)
        if "version" in earlier.columns:  # a replayed batch doesn't see its own result
            earlier = earlier.where(F.col("version") < batch)
        before = (earlier.join(new.select("digest"), "digest", "left_semi")
                  .groupBy("digest").agg(F.min("first_at").alias("before_at")))
        changed = new.join(before, "digest", "left").where("before_at is null or first_at < before_at")
        path = write_version(changed, seen, batch)
        write_version(_weekly_change(spark.read.schema(ANNOUNCED).parquet(path)), changes, batch)
        replace_table(current(batch), weeks)

    _run(spark, deals_path, schemas.LANDED_DEALS, work, per_batch, max_files)
    return current()
