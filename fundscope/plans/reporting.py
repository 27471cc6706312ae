"""Report jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import cube, reports, trends
from fundscope.sources.tables import read_table


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_kpis(read_table(spark, root, "startups"),
                                  read_table(spark, root, "funding_rounds"),
                                  read_table(spark, root, "investors"))


def industry_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.industry_summary(read_table(spark, root, "startups"))


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.sector_concentration(read_table(spark, root, "startups"))


def stage_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.stage_summary(read_table(spark, root, "funding_rounds"))


def stage_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.stage_share(read_table(spark, root, "funding_rounds"))


def stage_report_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.stage_report_labels(read_table(spark, root, "funding_rounds"))


def investor_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.investor_leaderboard(read_table(spark, root, "investors"),
                                        read_table(spark, root, "startup_investors"))


def country_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_distribution(read_table(spark, root, "startups"))


def country_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_share(read_table(spark, root, "startups"))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_distribution(read_table(spark, root, "startups"))


def status_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_share(read_table(spark, root, "startups"))


def funding_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.funding_by_status(read_table(spark, root, "startups"))


def top_funded_companies(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_funded_companies(read_table(spark, root, "startups"))


def etl_run_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.etl_run_history(read_table(spark, root, "etl_runs"))


def last_successful_run(spark: SparkSession, root: str) -> DataFrame:
    return reports.last_successful_run(read_table(spark, root, "etl_runs"))


def funding_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends.funding_trends(read_table(spark, root, "funding_rounds"))


def valuation_step_ups(spark: SparkSession, root: str) -> DataFrame:
    return trends.valuation_step_ups(read_table(spark, root, "funding_rounds"))


def funding_cube(spark: SparkSession, root: str) -> DataFrame:
    return cube.funding_cube(read_table(spark, root, "startups"),
                             read_table(spark, root, "funding_rounds"),
                             read_table(spark, root, "startup_investors"))


def source_reliability(spark: SparkSession, root: str) -> DataFrame:
    return trends.source_reliability(read_table(spark, root, "scraping_logs"))
