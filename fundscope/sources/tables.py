"""Typed scans of stored tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a table folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table with its explicit schema.

    Projections and filters applied later are pushed into the Parquet scan by
    Catalyst, so callers select only the columns they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table from a relational database in parallel ranges of a numeric key."""
    return spark.read.jdbc(url, name, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
