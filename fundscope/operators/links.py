"""Investment links and stored totals: allocation, last-write-wins upserts,
get-or-create of named entities and refreshed company totals.

Every step is a join or an aggregate keyed on entity ids.  New ids are derived
arithmetically (largest stored id plus an ordering key), so no step needs a
global sequence or a pass through one task.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DecimalType

from fundscope.functions.text import is_blank, strip_ws
from fundscope.operators.prepare import clean_records

NAME_EQUALITY = "UNICODE_CI_AI_RTRIM"


@pandas_udf(DecimalType(18, 2))
def equal_share(amount: pd.Series, parts: pd.Series) -> pd.Series:
    """The double nearest to amount / parts, rounded to cents by its exact binary value.

    Ties go to even.  Python's exact rational and binary arithmetic states
    this rule directly; the JVM's double-to-decimal conversions round through
    the shortest decimal text instead.
    """
    out = []
    for a, k in zip(amount, parts):
        if a is None or pd.isna(a):
            out.append(None)
            continue
        q = float(Fraction(Decimal(a)) / int(k))
        out.append(Decimal(round(q, 2)).quantize(Decimal("0.01")))
    return pd.Series(out, dtype=object)


def allocate_round(rounds: DataFrame, writes: DataFrame) -> DataFrame:
    """Split each round's amount equally among its investors; the first is lead."""
    participants = (writes.filter(F.col("round_id").isNotNull())
                    .groupBy("round_id", "investor_id")
                    .agg(F.min("write_id").alias("first_write")))
    per_round = Window.partitionBy("round_id")
    ordered = per_round.orderBy("first_write", "investor_id")
    p = participants.select("round_id", "investor_id",
                            F.count(F.lit(1)).over(per_round).alias("n"),
                            (F.row_number().over(ordered) == 1).alias("is_lead_investor"))
    j = p.join(rounds.select("round_id", "startup_id", "amount_raised_usd"), "round_id")
    return j.select("round_id", "investor_id", "startup_id", "is_lead_investor",
                    equal_share(F.col("amount_raised_usd"), F.col("n"))
                    .alias("investment_amount_usd"))


def refresh_company_totals(startups: DataFrame, rounds: DataFrame) -> DataFrame:
    """Every company row with funding total and round count recomputed from its rounds."""
    totals = rounds.groupBy("startup_id").agg(
        F.sum("amount_raised_usd").alias("_total"), F.count(F.lit(1)).alias("_count"))
    j = startups.join(totals, "startup_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)")
    count = F.coalesce(F.col("_count"), F.lit(0)).cast("int")
    cols = [total.alias(c) if c == "total_funding_usd" else
            count.alias(c) if c == "funding_rounds_count" else F.col(c)
            for c in startups.columns]
    return j.select(*cols)


REFRESH_COMPANY_TOTALS_SQL = """
SELECT s.startup_id, coalesce(sum(r.amount_raised_usd), 0)::DECIMAL(18,2) AS total_funding_usd,
       count(r.round_id)::INTEGER AS funding_rounds_count
FROM startups s LEFT JOIN funding_rounds r USING (startup_id)
GROUP BY s.startup_id
"""


def join_known(rows: DataFrame, other: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join on a key that is often NULL; such rows match nothing and are spread by their id."""
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(row_id), F.lit(1000))).otherwise(0)
    return (rows.withColumn("_salt", salt)
            .join(other.withColumn("_salt", F.pmod(F.col(key), F.lit(1))), [key, "_salt"], "left")
            .drop("_salt"))


def valid_link_writes(writes: DataFrame, startups: DataFrame, investors: DataFrame,
                      rounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted writes, rejected writes with the missing parent column)."""
    sid = startups.select("startup_id").distinct()
    iid = investors.select("investor_id").distinct()
    rid = rounds.select("round_id").distinct()
    flagged = join_known(writes.join(sid.withColumn("_s", F.lit(True)), "startup_id", "left")
                         .join(iid.withColumn("_i", F.lit(True)), "investor_id", "left"),
                         rid.withColumn("_r", F.lit(True)), "round_id", "write_id")
    missing = F.array_compact(F.array(
        F.when(F.col("_s").isNull(), F.lit("startup_id")),
        F.when(F.col("_i").isNull(), F.lit("investor_id")),
        F.when(F.col("round_id").isNotNull() & F.col("_r").isNull(), F.lit("round_id"))))
    flagged = flagged.withColumn("missing_parent", missing).drop("_s", "_i", "_r")
    ok = flagged.filter(F.size("missing_parent") == 0).drop("missing_parent")
    bad = flagged.filter(F.size("missing_parent") > 0)
    return ok.select(*writes.columns), bad


def decisive_writes(writes: DataFrame) -> DataFrame:
    """The first and the last write of each link, which give the same table as all writes."""
    keyed = (writes.filter(F.col("round_id").isNotNull())
             .groupBy("startup_id", "investor_id", "round_id")
             .agg(*[pick(F.struct(*writes.columns), "write_id").alias(name)
                    for name, pick in (("first", F.min_by), ("last", F.max_by))])
             .select(F.inline(F.array_distinct(F.array("first", "last")))))
    return keyed.unionByName(writes.filter(F.col("round_id").isNull()))


def upsert_links(links: DataFrame, writes: DataFrame, startups: DataFrame,
                 investors: DataFrame, rounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply link writes in write_id order: last write wins per (company, investor, round).

    Returns (final link table, rejected writes).  Writes are aggregated per key
    before any join, so a key written many times costs one row downstream.
    Inserted links get ids above every stored id (largest stored id plus the
    id of the inserting write).
    """
    ok, rejected = valid_link_writes(writes, startups, investors, rounds)
    key = ["startup_id", "investor_id", "round_id"]
    last = F.max_by(F.struct("is_lead_investor", "investment_amount_usd"), "write_id")
    keyed = (ok.filter(F.col("round_id").isNotNull()).groupBy(*key)
             .agg(last.alias("w"), F.min("write_id").alias("first_write"),
                  F.min_by("written_at", "write_id").alias("first_written_at")))
    max_id = links.select(F.max("startup_investor_id")).scalar()
    base = F.coalesce(max_id, F.lit(0))
    stored = links.withColumn("_stored", F.lit(True))
    merged = stored.join(keyed, key, "full_outer")
    written = F.col("w").isNotNull()
    lead = F.coalesce(F.col("w.is_lead_investor"), F.lit(False))
    merged = merged.select(
        F.when(F.col("_stored").isNull(), base + F.col("first_write"))
        .otherwise(F.col("startup_investor_id")).alias("startup_investor_id"),
        *key,
        F.when(written, lead).otherwise(F.col("is_lead_investor")).alias("is_lead_investor"),
        F.when(written, F.col("w.investment_amount_usd")).otherwise(F.col("investment_amount_usd"))
        .alias("investment_amount_usd"),
        F.when(F.col("_stored").isNull(), F.col("first_written_at"))
        .otherwise(F.col("created_at")).alias("created_at"))
    direct = ok.filter(F.col("round_id").isNull()).select(
        (base + F.col("write_id")).alias("startup_investor_id"), *key,
        F.coalesce(F.col("is_lead_investor"), F.lit(False)).alias("is_lead_investor"),
        "investment_amount_usd", F.col("written_at").alias("created_at"))
    return merged.unionByName(direct), rejected


def get_or_create(incoming: DataFrame, stored: DataFrame, id_col: str,
                  order_col: str) -> DataFrame:
    """One row per incoming name class: the stored id of an equal name, or a new id.

    Names are equal ignoring case, accents and trailing spaces.  The first
    incoming row by ``order_col`` represents its class.  New ids are the
    largest stored id plus the representative's ``order_col`` value, so they
    are unique, above every stored id and increasing with the order.
    """
    key = F.collate(F.col("name"), NAME_EQUALITY)
    reps = (incoming.filter(F.col("name").isNotNull()).groupBy(key.alias("_k"))
            .agg(F.min_by("name", order_col).alias("name"), F.min(order_col).alias("_first")))
    known = stored.filter(F.col("name").isNotNull()).groupBy(key.alias("_k")) \
        .agg(F.min(id_col).alias("_id"))
    max_id = F.coalesce(stored.select(F.max(id_col)).scalar(), F.lit(0))
    j = reps.join(known, "_k", "left")
    return j.select("name",
                    F.coalesce(F.col("_id"), max_id + F.col("_first")).cast("bigint").alias(id_col),
                    F.col("_id").isNull().alias("created"), "_first")


def get_or_create_companies(landed: DataFrame, startups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(name -> startup_id map, new company rows to append) for landed records.

    A created company keeps the values of the first record with its name. Blank
    fields get defaults: industry Unknown, status operating, totals 0, active.
    """
    cleaned = clean_records(landed.withColumns({"landed_industry": F.col("industry"),
                                                "landed_active": F.col("is_active")}),
                            keep=("landed_industry", "landed_active"))
    ids = get_or_create(cleaned, startups, "startup_id", "seq")
    firsts = cleaned.join(ids.filter("created").select(F.col("_first").alias("seq"), "startup_id"),
                          "seq").dropDuplicates(["seq"])
    now = F.current_timestamp()
    new_rows = firsts.select(
        "startup_id", "name", "legal_name", "domain",
        F.when(is_blank(strip_ws(F.col("landed_industry"))), "Unknown")
        .otherwise(F.col("industry")).alias("industry"),
        "sub_industry", "country", "state", "city", "founding_year", "operating_status",
        "short_description", "long_description", "employee_count_range",
        F.coalesce(F.col("total_funding_usd").try_cast("decimal(18,2)"), F.lit(0))
        .cast("decimal(18,2)").alias("total_funding_usd"),
        F.coalesce("funding_rounds_count", F.lit(0)).alias("funding_rounds_count"),
        F.coalesce("landed_active", F.lit(True)).alias("is_active"),
        now.alias("created_at"), now.alias("updated_at"))
    return ids.drop("_first"), new_rows


def get_or_create_investors(incoming: DataFrame, investors: DataFrame,
                            order_col: str = "investor_id") -> tuple[DataFrame, DataFrame]:
    """(name -> investor_id map, new investor rows) for incoming investor names."""
    ids = get_or_create(incoming, investors, "investor_id", order_col)
    now = F.current_timestamp()
    new_rows = ids.filter("created").select(
        "investor_id", "name", F.lit("vc").alias("investor_type"),
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("investment_stage_preference"),
        F.lit(0).alias("total_investments_count"), now.alias("created_at"),
        now.alias("updated_at"))
    return ids.drop("_first"), new_rows
