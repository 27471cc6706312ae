"""Preparation, quality and insight jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import insights, prepare, quality
from fundscope.schemas import TABLES
from fundscope.sources.sinks import existing_rows, replace_table
from fundscope.sources.tables import read_table, table_path


def _startups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "startups")


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    return prepare.clean_records(read_table(spark, root, "landed_records"))


def transform_records(spark: SparkSession, root: str) -> DataFrame:
    return prepare.transform_records(read_table(spark, root, "landed_records"))


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    cleaned = prepare.clean_records(read_table(spark, root, "landed_records"), wide=True)
    return quality.validate_records(cleaned)


def impute_companies(spark: SparkSession, root: str) -> DataFrame:
    return prepare.impute_companies(_startups(spark, root))


def normalize_domain(spark: SparkSession, root: str) -> DataFrame:
    return prepare.domain_keys(_startups(spark, root))


def normalize_name(spark: SparkSession, root: str) -> DataFrame:
    return prepare.name_keys(_startups(spark, root))


def funding_features(spark: SparkSession, root: str) -> DataFrame:
    return prepare.funding_features(_startups(spark, root))


def status_flags(spark: SparkSession, root: str) -> DataFrame:
    return prepare.status_flags(_startups(spark, root))


def processed_companies(spark: SparkSession, root: str) -> DataFrame:
    return prepare.processed_companies(_startups(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return prepare.clean_text_columns(_startups(spark, root))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_orphans(read_table(spark, root, "funding_rounds"),
                                read_table(spark, root, "startup_investors"),
                                _startups(spark, root), read_table(spark, root, "investors"))


def cascade_delete_companies(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Delete the closed companies; returns the surviving investment links.

    ``out_root``, another table folder, receives the surviving companies, rounds,
    links and derived rows.
    """
    startups = _startups(spark, root)
    closed = startups.filter(F.col("operating_status") == "closed").select("startup_id")
    derived = {name: existing_rows(spark, table_path(root, name), TABLES[name])
               for name in ("text_analysis", "predictions")}
    out = quality.cascade_delete(startups, read_table(spark, root, "funding_rounds"),
                                 read_table(spark, root, "startup_investors"), closed, derived)
    if out_root:
        out = {name: replace_table(table, table_path(out_root, name))
               for name, table in out.items()}
    return out["startup_investors"].drop("created_at")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.correlation_matrix(prepare.processed_companies(_startups(spark, root)))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    return insights.label_encode(_startups(spark, root), read_table(spark, root, "investors"),
                                 read_table(spark, root, "funding_rounds"))


def clip_outliers(spark: SparkSession, root: str) -> DataFrame:
    return insights.clip_outliers(_startups(spark, root))


def median_by_stage(spark: SparkSession, root: str) -> DataFrame:
    return insights.median_by_stage(read_table(spark, root, "funding_rounds"))


def follow_on_signal(spark: SparkSession, root: str) -> DataFrame:
    return insights.follow_on_signal(_startups(spark, root),
                                     read_table(spark, root, "funding_rounds"))


def stage_progression(spark: SparkSession, root: str) -> DataFrame:
    return insights.stage_progression(_startups(spark, root),
                                      read_table(spark, root, "funding_rounds"))


def low_velocity_flag(spark: SparkSession, root: str) -> DataFrame:
    return insights.low_velocity_flag(_startups(spark, root))
