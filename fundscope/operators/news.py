"""Stored companies that collected headlines name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.text import clean_text, normalize_name
from fundscope.sources.feeds import feed_items, story_hits
from fundscope.session import staged

#: Headlines are read from whole payloads, however many items these hold.
ALL_ITEMS = 2 ** 31 - 1


def headlines(payloads: DataFrame) -> DataFrame:
    """Each distinct title with the number of times it was collected and the first time."""
    titles = (feed_items(payloads, ALL_ITEMS).select("payload_id", "title")
              .unionByName(story_hits(payloads, ALL_ITEMS).select("payload_id", "title")))
    return (titles.join(payloads.select("payload_id", "fetched_at"), "payload_id")
            .groupBy("title").agg(F.count("*").alias("seen_count"),
                                  F.min("fetched_at").alias("first_seen_at")))


def _passages(words: Column, lengths: list[int]) -> Column:
    """Every run of neighbouring words of one of the lengths: start, end and phrase."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.when(F.size(words) >= n, F.transform(starts, lambda i: F.struct(
            i.alias("start"), (i + n).alias("end"),
            F.array_join(F.slice(words, i, F.lit(n)), " ").alias("phrase"))))

    return F.flatten(F.array_compact(F.array(*[runs(n) for n in lengths])))


def company_news(payloads: DataFrame, startups: DataFrame) -> DataFrame:
    """One row per company and headline that names it.

    A headline names a company when the words of the company's name, without legal
    designators, stand in it side by side. Words inside a longer name don't count.
    """
    names = staged(startups.select("startup_id",
                                   clean_text(normalize_name(F.col("name"))).alias("phrase"))
                   .where("phrase != ''"), "company-names")
    # Names have few different lengths, so only these small numbers reach the driver.
    lengths = [r.n for r in names.select(F.size(F.split("phrase", " ")).alias("n")).distinct().collect()]
    if not lengths:
        lengths = [1]
    found = staged(headlines(payloads), "headlines")
    passages = (found.select("title", F.split(clean_text(F.col("title")), " ").alias("words"))
                .select("title", F.inline(_passages(F.col("words"), sorted(lengths))))
                .join(names.select("phrase").distinct(), "phrase", "left_semi"))
    # An earlier start, or the same start and a later end, comes first.
    outer = (Window.partitionBy("title").orderBy("start", F.desc("end"))
             .rowsBetween(Window.unboundedPreceding, -1))
    named = (passages.withColumn("reach", F.max("end").over(outer))
             .where("reach is null or reach < end").select("title", "phrase").distinct())
    return (named.join(names, "phrase").join(found, "title")
            .select("startup_id", "title", "seen_count", "first_seen_at"))
