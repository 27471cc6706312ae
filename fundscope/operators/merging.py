"""Stored companies that duplicate each other, merged into one per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.text import normalize_domain, normalize_name
from fundscope.operators.graph import connected_components
from fundscope.operators.links import NAME_EQUALITY
from fundscope.operators.matching import FILL_FIELDS
from fundscope.session import staged


def _equal(text: Column) -> Column:
    return F.collate(text, NAME_EQUALITY)


def duplicate_groups(startups: DataFrame) -> DataFrame:
    """The survivor and the size of each company's group: one row per company.

    Companies are duplicates if they share a domain key, or a name key and a
    country; duplicates of duplicates belong to the same group. The smallest id
    survives. Case, accents and trailing spaces don't count, and blank keys match
    nothing. Each company is linked with the first one that has its key, so a key
    of many companies costs one link for each.
    """
    none = _equal(F.lit(""))
    keys = (startups.select("startup_id", F.inline(F.array(
        F.struct(F.lit("domain").alias("kind"), _equal(normalize_domain(F.col("domain"))).alias("key"),
                 _equal(F.lit("-")).alias("place")),
        F.struct(F.lit("name").alias("kind"), _equal(normalize_name(F.col("name"))).alias("key"),
                 _equal(F.col("country")).alias("place")))))
        .where((F.col("key") != none) & (F.col("place") != none)))
    shared = (keys.groupBy("kind", "key", "place")
              .agg(F.min("startup_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    links = (keys.join(shared, ["kind", "key", "place"])
             .select(F.col("startup_id").alias("a"), F.col("first").alias("b")))
    groups = staged(connected_components(links), "company-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    members = groups.join(sizes, "component").withColumnRenamed("vertex", "startup_id")
    return startups.select("startup_id").join(members, "startup_id", "left").select(
        "startup_id", F.coalesce("component", "startup_id").alias("survivor_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def merge_companies(groups: DataFrame, startups: DataFrame, dependants: dict[str, DataFrame],
                    derived: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All tables after the merge of ``groups``, by name.

    A survivor keeps its values; blank descriptive fields take the group's first
    value by ascending id. Rows of ``dependants`` move to the survivors, and rows
    of ``derived`` tables are dropped with the companies that they describe.
    """
    merged = groups.where("group_size > 1").select("startup_id", "survivor_id")
    absorbed = merged.where("startup_id != survivor_id")

    def value(field: str) -> Column:
        return F.when(F.col(field) != "", F.col(field))

    found = (startups.select("startup_id", *FILL_FIELDS).join(merged, "startup_id")
             .groupBy(F.col("survivor_id").alias("startup_id"))
             .agg(*[F.min_by(field, F.when(value(field).isNotNull(), F.col("startup_id")))
                    .alias(f"found_{field}") for field in FILL_FIELDS]))
    kept = startups.join(absorbed, "startup_id", "left_anti").join(found, "startup_id", "left")
    out = {"startups": kept.select(*[
        F.coalesce(value(c), F.col(f"found_{c}"), F.col(c)).alias(c) if c in FILL_FIELDS else F.col(c)
        for c in startups.columns])}
    for name, table in dependants.items():
        out[name] = (table.join(absorbed, "startup_id", "left")
                     .withColumn("startup_id", F.coalesce("survivor_id", "startup_id"))
                     .select(*table.columns))
    for name, table in derived.items():
        out[name] = table.join(absorbed, "startup_id", "left_anti").select(*table.columns)
    return out
