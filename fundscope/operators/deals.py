"""Landed funding deals turned into companies, investors, rounds and links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.text import is_blank, strip_ws
from fundscope.operators.links import (NAME_EQUALITY, equal_share, get_or_create,
                                       refresh_company_totals)
from fundscope.operators.stats import global_rank
from fundscope.schemas import STARTUPS
from fundscope.session import staged

ROUND_TYPES = ["pre_seed", "seed", "series_a", "series_b", "series_c", "series_d_plus", "grant",
               "debt", "angel", "other"]
DEFAULT_ROUND_TYPE = "seed"


def _empty(text: Column) -> Column:
    """NULL or only white space."""
    return is_blank(strip_ws(text))


def rejection(deals: DataFrame) -> DataFrame:
    """The deals with a ``reason`` for those that can't be loaded, else NULL."""
    known = F.coalesce("round_type", F.lit(DEFAULT_ROUND_TYPE)).isin(ROUND_TYPES)
    return deals.withColumn("reason", F.when(_empty(F.col("company_name")), "no company name")
                            .when(~known, "unknown round type"))


def _largest(table: DataFrame, column: str) -> Column:
    return F.coalesce(table.select(F.max(column)).scalar(), F.lit(0))


def _with_ids(rows: DataFrame, name: str, ids: DataFrame, id_col: str) -> DataFrame:
    """Attach ``id_col`` and ``created`` of the equal name to each row."""
    known = ids.select(F.collate("name", NAME_EQUALITY).alias("_key"), id_col,
                       F.col("created").alias(f"{id_col}_new"))
    return rows.withColumn("_key", F.collate(name, NAME_EQUALITY)).join(known, "_key").drop("_key")


def _participants(deals: DataFrame) -> DataFrame:
    """One row per deal and investor name, numbered over all deals in the order of arrival.

    Equal names in a deal count once, as first spelled; blank ones don't count.
    """
    listed = deals.select("deal_no", "amount_raised_usd",
                          F.posexplode("investors").alias("place", "investor"))
    once = (listed.where(~_empty(F.col("investor.name")))
            .groupBy("deal_no", F.collate("investor.name", NAME_EQUALITY).alias("key"))
            .agg(F.min("place").alias("place"), F.min_by("investor", "place").alias("investor"),
                 F.any_value("amount_raised_usd").alias("amount")))
    deal = Window.partitionBy("deal_no")
    shared = once.select("deal_no", "place", "investor", "amount", F.count("*").over(deal).alias("n"),
                         (F.min("place").over(deal) == F.col("place")).alias("is_lead_investor"))
    return staged(global_rank(shared, [F.asc("deal_no"), F.asc("place")]).select(
        "deal_no", F.col("investor.name").alias("investor_name"), "investor.investor_type",
        "investor.country", "is_lead_investor", F.col("rank").alias("arrival"),
        equal_share(F.col("amount"), F.col("n")).alias("investment_amount_usd")), "deal-investors")


def load_deals(deals: DataFrame, startups: DataFrame, investors: DataFrame, rounds: DataFrame,
               links: DataFrame) -> dict[str, DataFrame]:
    """What a load of ``deals`` adds to the four related tables.

    Each accepted deal creates a round. Its company and investors are those stored
    with an equal name (ignoring case, accents and trailing spaces), or new ones,
    created once per name. New ids lie above every stored id of their table and
    follow the order of arrival. Returns ``startups`` (all companies, those with a
    new round with refreshed totals), the new rows of ``investors``,
    ``funding_rounds`` and ``startup_investors``, ``rejected`` deals with a reason,
    and ``decisions``: one row per deal and investor with the ids already stored.
    """
    checked = rejection(deals)
    accepted = staged(global_rank(checked.where("reason IS NULL"), [F.asc("deal_id")]).drop("reason")
                      .withColumnRenamed("rank", "deal_no")
                      .withColumn("round_type", F.coalesce("round_type", F.lit(DEFAULT_ROUND_TYPE))),
                      "accepted-deals")
    now = F.current_timestamp()
    companies = get_or_create(accepted.select(F.col("company_name").alias("name"), "deal_no"),
                              startups, "startup_id", "deal_no")
    placed = staged(_with_ids(accepted, "company_name", companies, "startup_id"), "placed-deals")
    people = _participants(accepted)
    named = get_or_create(people.select(F.col("investor_name").alias("name"), "arrival"), investors,
                          "investor_id", "arrival")
    backers = staged(_with_ids(people, "investor_name", named, "investor_id"), "deal-backers")

    new_rounds = placed.select(
        (_largest(rounds, "round_id") + F.col("deal_no")).alias("round_id"), "startup_id",
        "round_type", "amount_raised_usd", "pre_money_valuation_usd", "post_money_valuation_usd",
        "funding_date", "source_url", now.alias("created_at"), now.alias("updated_at"))
    firsts = companies.where("created").select(F.col("_first").alias("deal_no"), "name")
    values = {"industry": F.when(_empty(F.col("industry")), "Unknown").otherwise(F.col("industry")),
              "operating_status": F.lit("operating"), "is_active": F.lit(True),
              "total_funding_usd": F.lit(0), "funding_rounds_count": F.lit(0), "created_at": now,
              "updated_at": now, **{c: F.col(c) for c in ("startup_id", "name", "country")}}
    fields = [(f.split()[0], f.split()[1]) for f in STARTUPS.split(", ")]
    created = placed.join(firsts, "deal_no").select(*[
        values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields])
    everyone = startups.unionByName(created)
    touched = placed.select("startup_id").distinct()
    all_rounds = rounds.select("startup_id", "amount_raised_usd").unionByName(
        new_rounds.select("startup_id", "amount_raised_usd"))
    refreshed = refresh_company_totals(everyone.join(touched, "startup_id", "left_semi"),
                                       all_rounds.join(touched, "startup_id", "left_semi"))
    new_links = backers.join(placed.select("deal_no", "startup_id"), "deal_no").select(
        (_largest(links, "startup_investor_id") + F.col("arrival")).alias("startup_investor_id"),
        "startup_id", "investor_id", (_largest(rounds, "round_id") + F.col("deal_no")).alias("round_id"),
        "is_lead_investor", "investment_amount_usd", now.alias("created_at"))
    new_investors = backers.join(named.where("created").select(F.col("_first").alias("arrival")),
                                 "arrival").select(
        "investor_id", F.col("investor_name").alias("name"),
        F.coalesce("investor_type", F.lit("vc")).alias("investor_type"), "country",
        F.lit(0).alias("total_investments_count"), now.alias("created_at"), now.alias("updated_at"))
    decisions = placed.select("deal_no", "deal_id", "round_type", F.when(
        ~F.col("startup_id_new"), F.col("startup_id")).alias("startup_id")).join(
        backers.select("deal_no", "investor_name", F.when(~F.col("investor_id_new"), F.col("investor_id"))
                       .alias("investor_id"), "is_lead_investor", "investment_amount_usd"),
        "deal_no", "left").drop("deal_no")
    return {"startups": refreshed.unionByName(everyone.join(touched, "startup_id", "left_anti")),
            "investors": new_investors, "funding_rounds": new_rounds, "startup_investors": new_links,
            "rejected": checked.where("reason IS NOT NULL"), "decisions": decisions}
