"""Column profiles: missing, blank, distinct and most frequent values, and number ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from fundscope.functions.text import strip_ws

#: Longer values are counted by their SHA-256 digest, so whole texts aren't shuffled.
LONGEST_KEY = 64


def _value_key(field: StructField) -> Column:
    value = F.col(field.name).cast("string")
    if not isinstance(field.dataType, StringType):
        return value
    return F.when(F.length(value) > LONGEST_KEY, F.sha2(value, 256)).otherwise(value)


def _summary(field: StructField) -> Column:
    """What one pass over the table tells about a column."""
    value = F.col(field.name)
    numeric = isinstance(field.dataType, (IntegralType, DecimalType))
    number = value if isinstance(field.dataType, DecimalType) else value.cast("decimal(20,0)")
    no_number = F.lit(None).cast("double")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count_if(strip_ws(value) == "") if isinstance(field.dataType, StringType)
         else F.lit(None).cast("bigint")).alias("blank_count"),
        (F.min(value).cast("double") if numeric else no_number).alias("min_value"),
        (F.max(value).cast("double") if numeric else no_number).alias("max_value"),
        (F.sum(number).cast("double") / F.count(value) if numeric else no_number)
        .alias("mean_value"))


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, also if it is empty.

    Equal values are counted before and after a shuffle by column and value, so a
    frequent value is spread over all tasks that read it.
    """
    fields = table.schema.fields
    summaries = (table.agg(F.array(*[_summary(f) for f in fields]).alias("s"))
                 .select(F.explode("s").alias("s")).select("s.*"))
    values = table.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _value_key(f).alias("value"))
        for f in fields])).alias("v")).select("v.*").filter(F.col("value").isNotNull())
    counts = (values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"),
                                          F.max("n").alias("top_count")))
    return (summaries.join(counts, "column_name", "left")
            .na.fill(0, ["distinct_count", "top_count"])
            .select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
                    "blank_count", "distinct_count", "top_count", "min_value", "max_value",
                    "mean_value"))
