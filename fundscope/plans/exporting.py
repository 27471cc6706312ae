"""Whole-report exports and the quarantine of rejected inputs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import links, profiling, quality, reports, segments, text
from fundscope.operators.stats import number_rows
from fundscope.plans import mining, preparing, reporting
from fundscope.plans.collecting import payload_items
from fundscope.session import staged
from fundscope.sources.sinks import export_json, replace_table
from fundscope.sources.tables import read_table


def export_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every dashboard report as JSON records, one row per report row.

    ``out`` receives one folder of JSON lines per report, replacing the last export.
    """
    startups = read_table(spark, root, "startups")
    predictions = staged(segments.build_predictions(startups), "predictions")
    tables = {
        "kpis": reporting.executive_kpis(spark, root),
        "industry": reporting.industry_summary(spark, root),
        "funding_stages": reporting.stage_summary(spark, root),
        "investors": reporting.investor_leaderboard(spark, root),
        "sentiment": text.sentiment_distribution(startups),
        "words": text.word_frequencies(startups),
        "clustering": segments.cluster_profiles(startups, predictions),
        "association_rules": mining.market_rules(spark, root),
        "startups": segments.company_explorer(startups, text.build_text_analysis(startups),
                                              predictions),
        "etl_runs": reports.etl_run_history(read_table(spark, root, "etl_runs")),
    }
    records = []
    for name, table in tables.items():
        numbered = number_rows(table)
        if out:
            export_json(numbered.orderBy("rank").drop("rank"), os.path.join(out, name))
        record = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        records.append(numbered.select(F.lit(name).alias("report"), F.col("rank").alias("position"),
                                       record.alias("record")))
    return reduce(DataFrame.unionByName, records)


def quarantine_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every input row that the load jobs reject, once per reason; ``out`` is replaced."""
    payloads = read_table(spark, root, "feed_payloads")
    _, rejected = links.valid_link_writes(
        read_table(spark, root, "link_writes"), read_table(spark, root, "startups"),
        read_table(spark, root, "investors"), read_table(spark, root, "funding_rounds"))
    found = (quality.quarantined_payloads(payloads, payload_items(payloads))
             .unionByName(quality.quarantined_records(preparing.validate_records(spark, root)))
             .unionByName(quality.quarantined_links(rejected)))
    return replace_table(found, out) if out else found


def profile_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The profile of every column of the stored tables, written to ``out`` if given."""
    profiles = reduce(DataFrame.unionByName, [
        profiling.profile_table(read_table(spark, root, name), name)
        for name in ("startups", "investors", "funding_rounds", "startup_investors")])
    return replace_table(profiles, out) if out else profiles
