"""Display labels for report columns: compact money text and stage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled(value: Column, divisor: int, places: int) -> Column:
    """``value / divisor`` rounded half away from zero on its decimal value."""
    exact = value.cast("decimal(30,8)") / F.lit(divisor).cast("decimal(12,0)")
    return F.round(exact, places).cast(f"decimal(30,{places})").cast("string")


def money_label(value: Column) -> Column:
    """Compact dollars: $2.50B, $2.50M, $1.2K, $999; NULL or 0 gives $0."""
    return (F.when(value.isNull() | (value == 0), F.lit("$0"))
            .when(value >= 1e9, F.concat(F.lit("$"), _scaled(value, 10 ** 9, 2), F.lit("B")))
            .when(value >= 1e6, F.concat(F.lit("$"), _scaled(value, 10 ** 6, 2), F.lit("M")))
            .when(value >= 1e3, F.concat(F.lit("$"), _scaled(value, 10 ** 3, 1), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), _scaled(value, 1, 0))))


def stage_label(round_type: Column) -> Column:
    """series_d_plus -> SERIES D PLUS."""
    return F.upper(F.replace(round_type, F.lit("_"), F.lit(" ")))
