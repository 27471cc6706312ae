"""Load and merge jobs: entity resolution, upserts, links and stored totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import deals, history, links, matching, merging, quality
from fundscope.operators.prepare import transform_records
from fundscope.operators.segments import build_predictions
from fundscope.operators.text import build_text_analysis
from fundscope.plans.collecting import log_collection, payload_audit, payload_items
from fundscope.plans.run_log import logged_runs
from fundscope.session import staged
from fundscope.schemas import TABLES
from fundscope.sources.csv import RECORD_FIELDS, csv_records
from fundscope.sources.feeds import union_sources
from fundscope.sources.sinks import append_rows, existing_rows, replace_table, write_version
from fundscope.sources.tables import read_table, table_path


def refresh_company_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    refreshed = links.refresh_company_totals(read_table(spark, root, "startups"),
                                             read_table(spark, root, "funding_rounds"))
    if out:
        replace_table(refreshed, out)
    return refreshed.select("startup_id", "total_funding_usd", "funding_rounds_count")


def allocate_round(spark: SparkSession, root: str) -> DataFrame:
    return links.allocate_round(read_table(spark, root, "funding_rounds"),
                                read_table(spark, root, "link_writes"))


def upsert_links(spark: SparkSession, root: str, out_base: str | None = None,
                 version: int = 1, rejected_path: str | None = None) -> DataFrame:
    merged, rejected = links.upsert_links(
        read_table(spark, root, "startup_investors"), read_table(spark, root, "link_writes"),
        read_table(spark, root, "startups"), read_table(spark, root, "investors"),
        read_table(spark, root, "funding_rounds"))
    if out_base:
        write_version(merged, out_base, version)
    if rejected_path:
        append_rows(rejected, rejected_path)
    return merged


def get_or_create_companies(spark: SparkSession, root: str,
                            append_path: str | None = None) -> DataFrame:
    ids, new_rows = links.get_or_create_companies(read_table(spark, root, "landed_records"),
                                                  read_table(spark, root, "startups"))
    if append_path:
        append_rows(new_rows, append_path)
    return ids


def get_or_create_investors(spark: SparkSession, root: str) -> DataFrame:
    """Canonical investor id per stored investor name (re-delivered names reuse ids)."""
    investors = read_table(spark, root, "investors")
    incoming = investors.select("name", F.col("investor_id").alias("arrival"))
    ids, _ = links.get_or_create_investors(incoming, investors, order_col="arrival")
    return ids


def landed_for_load(landed: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Landed raw records transformed and validated, ready for matching."""
    return quality.with_validation(transform_records(landed, as_of_year, keep_all=True,
                                             keep=("batch_id",)))


def resolve_entities(spark: SparkSession, root: str) -> DataFrame:
    t = transform_records(read_table(spark, root, "landed_records"), keep_all=True)
    return matching.resolve_entities(t, read_table(spark, root, "startups"))


def _decided(spark: SparkSession, root: str,
             landed: str = "landed_records") -> tuple[DataFrame, DataFrame]:
    startups = read_table(spark, root, "startups")
    records = landed_for_load(read_table(spark, root, landed))
    return matching.dedupe_batch(records, startups), startups


DECISION_COLUMNS = ["seq", "batch_id", "outcome", "target_startup_id", "target_seq"]


def dedupe_batch(spark: SparkSession, root: str) -> DataFrame:
    decided, _ = _decided(spark, root)
    return decided.select(*DECISION_COLUMNS)


def dedupe_batch_large(spark: SparkSession, root: str) -> DataFrame:
    """The same decisions for the load in ``hot_records``, mostly about one company."""
    decided, _ = _decided(spark, root, "hot_records")
    return decided.select(*DECISION_COLUMNS)


def upsert_companies(spark: SparkSession, root: str, out_base: str | None = None,
                     version: int = 1) -> DataFrame:
    decided, startups = _decided(spark, root)
    merged = matching.upsert_companies(decided, startups)
    if out_base:
        write_version(merged, out_base, version)
    return merged


def run_audit(spark: SparkSession, root: str, runs_path: str | None = None) -> DataFrame:
    """The audit row of each landed batch; ``runs_path`` gets start and end rows per run."""
    with logged_runs(read_table(spark, root, "landed_records"), runs_path, "landed_records") as end:
        decided, _ = _decided(spark, root)
        return end(decided)


LOADED_COLUMNS = ["startup_id", "source_seq", "name", "legal_name", "domain", "industry",
                  "country", "operating_status", "short_description", "long_description",
                  "employee_count_range", "total_funding_usd", "funding_rounds_count",
                  "is_active"]


def _load(landed: DataFrame, startups: DataFrame, source: str, out_base: str | None, version: int,
          runs_path: str | None, quarantine_path: str | None,
          derived_base: str | None) -> DataFrame:
    """Validate and merge landed records, writing to each of the paths that is given.

    The sequential dedupe orders records by (batch_id, seq), so one distributed
    merge gives the table that a load batch by batch would leave behind.
    """
    records = landed_for_load(landed)
    if quarantine_path:
        append_rows(quality.quarantined_records(records), quarantine_path)
    with logged_runs(landed, runs_path, source) as end:
        decided = matching.dedupe_batch(records, startups)
        merged = matching.upsert_companies(decided, startups)
        if out_base:
            merged = startups.sparkSession.read.parquet(write_version(merged, out_base, version))
        if runs_path:
            end(decided)
    if derived_base:
        _rebuild_derived(decided, merged, derived_base)
    return merged.select(*LOADED_COLUMNS)


def _rebuild_derived(decided: DataFrame, merged: DataFrame, base: str) -> None:
    """Replace the tables computed from companies, if the load changed any."""
    if not decided.filter(F.col("outcome") != "failed").isEmpty():
        table = merged.drop("source_seq")
        replace_table(build_text_analysis(table), os.path.join(base, "text_analysis"))
        replace_table(build_predictions(table), os.path.join(base, "predictions"))


def upsert_landed_records(spark: SparkSession, root: str, out_base: str | None = None,
                          version: int = 1, runs_path: str | None = None,
                          quarantine_path: str | None = None,
                          derived_base: str | None = None) -> DataFrame:
    """Whole load: transform, validate, merge in batch order, audit, rebuild derived tables."""
    return _load(read_table(spark, root, "landed_records"), read_table(spark, root, "startups"),
                 "landed_records", out_base, version, runs_path, quarantine_path, derived_base)


def feed_records_as_landed(payloads: DataFrame) -> DataFrame:
    """Union-source records shaped as landed raw records (one batch, text numbers)."""
    records, _ = union_sources(payloads)
    return records.select(
        "seq", F.lit(0).cast("bigint").alias("batch_id"), "source", "name", "legal_name",
        "domain", "industry", "sub_industry", "country", "state", "city",
        F.col("founding_year").cast("string").alias("founding_year"), "operating_status",
        "short_description", "long_description", "employee_count_range",
        F.col("total_funding_usd").cast("string").alias("total_funding_usd"),
        F.col("funding_rounds_count").cast("string").alias("funding_rounds_count"), "is_active")


def ingest_feed_payloads(spark: SparkSession, root: str, out_base: str | None = None,
                         version: int = 1, runs_path: str | None = None,
                         quarantine_path: str | None = None, log_path: str | None = None,
                         derived_base: str | None = None) -> DataFrame:
    """Whole ingestion: payloads -> records -> clean, validate, merge -> audit.

    ``log_path`` gets one row per source with the number of items read from it.
    """
    payloads = read_table(spark, root, "feed_payloads")
    landed = feed_records_as_landed(payloads)
    if quarantine_path:
        append_rows(quality.quarantined_payloads(payloads, payload_items(payloads)),
                    quarantine_path)
    if log_path:
        log_collection(payload_audit(payloads), log_path)
    return _load(landed, read_table(spark, root, "startups"), "feed_payloads", out_base, version,
                 runs_path, quarantine_path, derived_base)


def load_company_csv(spark: SparkSession, root: str, out_base: str | None = None,
                     version: int = 1, runs_path: str | None = None,
                     quarantine_path: str | None = None,
                     derived_base: str | None = None) -> DataFrame:
    """Load landed CSV files as one batch; returns the outcome of each of their records.

    Records that don't fit their file's header are malformed: they are set aside in the
    quarantine with those that break a constraint, and change nothing.
    """
    startups = read_table(spark, root, "startups")
    records = staged(csv_records(read_table(spark, root, "company_csv")), "csv-records")
    malformed = records.where("malformed").select("file_id", "record_no")
    landed = records.where("not malformed").select(
        F.col("file_id").alias("batch_id"), F.col("record_no").alias("seq"),
        F.col("name").alias("written_name"), *RECORD_FIELDS,
        F.lit(None).cast("boolean").alias("is_active"))
    checked = quality.with_validation(
        transform_records(landed, keep_all=True, keep=("batch_id", "written_name")))
    if quarantine_path:
        failed = checked.select(F.col("batch_id").alias("file_id"), F.col("seq").alias("record_no"),
                                F.explode("reasons").alias("reason"))
        replace_table(failed.unionByName(malformed.withColumn("reason", F.lit("malformed"))),
                      quarantine_path)
    with logged_runs(records.select(F.lit(0).alias("batch_id")), runs_path, "company_csv") as end:
        decided = staged(matching.dedupe_batch(checked, startups), "csv-decisions")
        merged = matching.upsert_companies(decided, startups)
        if out_base:
            merged = spark.read.parquet(write_version(merged, out_base, version))
        inserted = decided.select(F.col("ord").alias("target_ord"),
                                  F.col("batch_id").alias("target_file_id"),
                                  F.col("seq").alias("target_record_no"))
        outcomes = decided.join(inserted, "target_ord", "left").select(
            F.col("batch_id").alias("file_id"), F.col("seq").alias("record_no"),
            F.col("written_name").alias("name"), "outcome", "target_startup_id", "target_file_id",
            "target_record_no").unionByName(malformed.withColumn("outcome", F.lit("malformed")),
                                            allowMissingColumns=True)
        if runs_path:
            end(outcomes.select(F.lit(0).alias("batch_id"), F.when(
                F.col("outcome") == "malformed", "failed").otherwise(F.col("outcome")).alias("outcome")))
    if derived_base:
        _rebuild_derived(decided, merged, derived_base)
    return outcomes


def company_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What landed records reported about each stored company over time, written to ``out``."""
    versions = history.company_history(read_table(spark, root, "landed_records"),
                                       read_table(spark, root, "startups"))
    return replace_table(versions, out) if out else versions


def merge_duplicate_companies(spark: SparkSession, root: str,
                              out_root: str | None = None) -> DataFrame:
    """Merge stored companies that duplicate each other; returns the survivor of each company.

    ``out_root``, another table folder, receives the merged companies, the rounds
    and links that now belong to the survivors, and the derived rows that remain.
    """
    startups = read_table(spark, root, "startups")
    groups = merging.duplicate_groups(startups)
    if out_root:
        groups = staged(groups, "merged-groups")
        merged = merging.merge_companies(
            groups, startups,
            {name: read_table(spark, root, name) for name in ("funding_rounds", "startup_investors")},
            {name: existing_rows(spark, table_path(root, name), TABLES[name])
             for name in ("text_analysis", "predictions")})
        for name, table in merged.items():
            replace_table(table, table_path(out_root, name))
    return groups


def load_funding_deals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load landed funding deals; returns the investors of each accepted deal.

    ``out_root``, another table folder, gets all companies with refreshed totals;
    new investors, rounds and links are appended there, as are rejected deals with
    their reason and the start and end of the run in the scraping log.
    """
    landed = read_table(spark, root, "landed_deals")
    loaded = deals.load_deals(landed, *(read_table(spark, root, name) for name in (
        "startups", "investors", "funding_rounds", "startup_investors")))
    if out_root:
        log_path = table_path(out_root, "scraping_logs")
        run = spark.range(1).select(F.lit("deal_loader").alias("source_name"))
        log_collection(run.select("*", F.lit("in_progress").alias("status"),
                                  F.lit(0).alias("records_scraped")), log_path)
        for name in ("investors", "funding_rounds", "startup_investors"):
            append_rows(loaded[name], table_path(out_root, name), TABLES[name])
        append_rows(loaded["rejected"], table_path(out_root, "rejected_deals"))
        replace_table(loaded["startups"], table_path(out_root, "startups"))
        log_collection(run.select("*", F.lit("success").alias("status"),
                                  F.lit(loaded["funding_rounds"].count()).cast("int")
                                  .alias("records_scraped")), log_path)
    return loaded["decisions"]
