"""Versions of what was reported about each stored company over time.

Reports are first reduced to one row per company and moment. State is then carried
forward within each company's days, and from day to day over one row per day, so a
company behind much of the reports is still shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.text import is_blank, strip_ws
from fundscope.operators.matching import resolve_entities
from fundscope.operators.prepare import STATUSES, transform_records
from fundscope.session import staged

FIELDS = ["operating_status", "employee_count_range", "total_funding_usd"]
DAY = ["startup_id", "day"]


def reported_values(landed: DataFrame) -> DataFrame:
    """seq, extracted_at and the fields that each record reports; NULL where it says nothing.

    Deliveries of the same record count once.
    """
    once = landed.dropDuplicates(["seq"])
    status = strip_ws(F.lower("operating_status"))
    size = strip_ws(F.col("employee_count_range"))
    funding = transform_records(once).select("seq", F.col("total_funding_usd").alias("funding"))
    return once.join(funding, "seq").select(
        "seq", "extracted_at",
        F.when(status.isin(STATUSES), status).alias("operating_status"),
        F.when(~is_blank(size), size).alias("employee_count_range"),
        F.when((F.col("funding") > 0) & (F.col("funding") < float("inf")), F.col("funding"))
        .alias("total_funding_usd"))


def _latest(field: str, order: str) -> Column:
    """The value of ``field`` in the last row that has one."""
    return F.max(F.when(F.col(field).isNotNull(), F.struct(order, field)))[field].alias(field)


def company_versions(reports: DataFrame) -> DataFrame:
    """One row per company and change of its reported state, with the time it held.

    ``reports`` has startup_id, seq, extracted_at and the reported fields. Reports of
    the same moment take effect together, the one with the largest seq winning.
    """
    moments = staged(reports.groupBy("startup_id", F.col("extracted_at").alias("valid_from"))
                     .agg(*[_latest(f, "seq") for f in FIELDS])
                     .withColumn("day", F.to_date("valid_from")), "reported-moments")
    days = Window.partitionBy("startup_id").orderBy("day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(*DAY).agg(*[_latest(f, "valid_from") for f in FIELDS])
               .select(*DAY, *[F.last(f, ignorenulls=True).over(before).alias(f"earlier_{f}")
                               for f in FIELDS]))
    times = Window.partitionBy(*DAY).orderBy("valid_from")
    so_far = times.rowsBetween(Window.unboundedPreceding, 0)
    states = moments.join(carried, DAY).select(
        *DAY, "valid_from", F.struct(*[F.coalesce(F.last(f, ignorenulls=True).over(so_far),
                                                  F.col(f"earlier_{f}")).alias(f)
                                       for f in FIELDS]).alias("state"),
        F.struct(*[F.col(f"earlier_{f}").alias(f) for f in FIELDS]).alias("carried"))
    last = F.coalesce(F.lag("state").over(times), F.col("carried"))
    changes = staged(states.withColumn("last", last).where(~F.col("state").eqNullSafe(F.col("last"))),
                     "company-versions")
    following = (changes.groupBy(*DAY).agg(F.min("valid_from").alias("first"))
                 .select(*DAY, F.lead("first").over(days).alias("next_day")))
    return changes.join(following, DAY).select(
        "startup_id", "valid_from",
        F.coalesce(F.lead("valid_from").over(times), F.col("next_day")).alias("valid_to"),
        *[F.col("state")[f].alias(f) for f in FIELDS])


def company_history(landed: DataFrame, startups: DataFrame) -> DataFrame:
    """The versions of all stored companies that landed records report on."""
    matched = (resolve_entities(transform_records(landed.dropDuplicates(["seq"]), keep_all=True),
                                startups)
               .where("matched_startup_id is not null")
               .select("seq", F.col("matched_startup_id").alias("startup_id")))
    return company_versions(reported_values(landed).join(matched, "seq"))
