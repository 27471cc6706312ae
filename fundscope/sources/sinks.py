"""Sinks: append, full replace, versioned tables and JSON export.

Parquet has no MERGE and Spark refuses to overwrite a table it is reading, so
merged tables are written as new versions (one folder per version) and read
back by the next run; derived tables are replaced in full.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def existing_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def largest_id(spark: SparkSession, path: str, schema: str, column: str) -> int:
    """The largest ``column`` value stored at ``path``, 0 for a new or empty table."""
    return existing_rows(spark, path, schema).agg(F.max(column)).first()[0] or 0


def append_rows(df: DataFrame, path: str, schema: str | None = None,
                id_column: str | None = None) -> None:
    """Append rows to a Parquet table (facts and audit rows; no duplicate check).

    With a ``schema``, the rows take its columns and types, and columns that they
    lack are NULL. ``id_column`` gets new ids above every stored one.
    """
    if schema:
        if id_column:
            last = largest_id(df.sparkSession, path, schema, id_column)
            df = df.withColumn(id_column, F.monotonically_increasing_id() + last + 1)
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Fully refresh a derived table and return what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, base: str, version: int | str) -> str:
    """Write ``df`` as version ``version`` under ``base``; replays overwrite it."""
    path = os.path.join(base, f"version={version}")
    df.write.mode("overwrite").parquet(path)
    return path


def export_json(df: DataFrame, path: str) -> None:
    """Write a report as JSON records, keeping the report's row order and its NULLs.

    A sorted DataFrame is range-partitioned, so part files in name order hold
    the rows in report order.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
