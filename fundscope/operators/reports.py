"""Portfolio reports: scorecards, per-group summaries, shares and top lists.

Each report is one lazy DataFrame: scan, partial aggregate, one shuffle on the
group key, final aggregate and a sort of the (small) result.  Shares divide by
a window sum over the already-aggregated rows, so the full table is scanned
once.  Money is summed as exact decimals and only converted to double at the
end.  The ``*_SQL`` constants state the same reports for DuckDB over tables
registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.labels import money_label, stage_label
from fundscope.functions.numbers import ratio_half_even

STATUSES = ["operating", "acquired", "closed", "ipo"]

# Groups whose values are equal ignoring case, accents and trailing spaces.
CI_AI_RTRIM = "UNICODE_CI_AI_RTRIM"
# Groups whose values are equal ignoring case and trailing spaces.
LCASE_RTRIM = "UTF8_LCASE_RTRIM"


def _status_is(word: str) -> Column:
    """operating_status equals ``word`` ignoring case and trailing spaces."""
    return F.lower(F.rtrim(F.col("operating_status"))) == F.lit(word)


def _mean(total: Column, count: Column) -> Column:
    """Exact sum divided by a count, as a double; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count)


# ---------------------------------------------------------------------------
# executive_kpis


def executive_kpis(startups: DataFrame, rounds: DataFrame, investors: DataFrame) -> DataFrame:
    """One-row scorecard over the three tables; every figure is 0, never NULL."""
    s = startups.agg(
        F.count(F.lit(1)).alias("total_startups"),
        *[F.count_if(_status_is(w)).alias(f"{w}_startups") for w in STATUSES],
        F.sum("total_funding_usd").alias("_funding"),
    )
    r = rounds.agg(
        F.count(F.lit(1)).alias("total_rounds"),
        F.sum("amount_raised_usd").alias("_amount"),
        F.count("amount_raised_usd").alias("_amount_n"),
    )
    total_rounds = r.select("total_rounds").scalar()
    amount = r.select("_amount").scalar()
    amount_n = r.select("_amount_n").scalar()
    total_investors = investors.select(F.count(F.lit(1))).scalar()
    total = F.col("total_startups")
    return s.select(
        total,
        *[F.col(f"{w}_startups") for w in STATUSES],
        ratio_half_even(F.col("closed_startups"), total, 100, 2).alias("failure_rate_percent"),
        ratio_half_even(F.col("acquired_startups") + F.col("ipo_startups"), total, 100, 2)
        .alias("success_rate_percent"),
        F.coalesce(F.col("_funding").cast("double"), F.lit(0.0)).alias("grand_total_funding_usd"),
        F.coalesce(_mean(F.col("_funding"), total), F.lit(0.0)).alias("avg_funding_per_startup_usd"),
        total_rounds.alias("total_rounds"),
        F.coalesce(_mean(amount, amount_n), F.lit(0.0)).alias("avg_round_amount_usd"),
        total_investors.alias("total_investors"),
    )


EXECUTIVE_KPIS_SQL = """
WITH s AS (
  SELECT count(*)::BIGINT AS total,
         count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'operating')::BIGINT AS op,
         count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'acquired')::BIGINT AS acq,
         count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'closed')::BIGINT AS clo,
         count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'ipo')::BIGINT AS ipo,
         sum(total_funding_usd) AS funding
  FROM startups),
r AS (SELECT count(*)::BIGINT AS n, sum(amount_raised_usd) AS amt, count(amount_raised_usd) AS amt_n
      FROM funding_rounds),
i AS (SELECT count(*)::BIGINT AS n FROM investors),
rates AS (
  SELECT *, (10000 * clo)::HUGEINT AS fn, (10000 * (acq + ipo))::HUGEINT AS sn FROM s)
SELECT total AS total_startups, op AS operating_startups, acq AS acquired_startups,
       clo AS closed_startups, ipo AS ipo_startups,
       CASE WHEN total = 0 THEN 0.0 ELSE
         ((fn // total) + CASE WHEN 2 * (fn % total) > total THEN 1
                               WHEN 2 * (fn % total) = total AND (fn // total) % 2 = 1 THEN 1
                               ELSE 0 END)::DOUBLE / 100 END AS failure_rate_percent,
       CASE WHEN total = 0 THEN 0.0 ELSE
         ((sn // total) + CASE WHEN 2 * (sn % total) > total THEN 1
                               WHEN 2 * (sn % total) = total AND (sn // total) % 2 = 1 THEN 1
                               ELSE 0 END)::DOUBLE / 100 END AS success_rate_percent,
       coalesce(funding::DOUBLE, 0.0) AS grand_total_funding_usd,
       CASE WHEN total = 0 THEN 0.0 ELSE funding::DOUBLE / total END AS avg_funding_per_startup_usd,
       r.n AS total_rounds,
       CASE WHEN r.amt_n = 0 THEN 0.0 ELSE r.amt::DOUBLE / r.amt_n END AS avg_round_amount_usd,
       i.n AS total_investors
FROM rates, r, i
"""


# ---------------------------------------------------------------------------
# industry_summary, sector_concentration


def _industry_groups(startups: DataFrame) -> DataFrame:
    """Per industry group (case, accent and trailing-space blind) sums."""
    # Companies are first counted by the exact spelling: a hash aggregate over the
    # whole table, which leaves few rows to be merged by the collated key.
    spelled = startups.groupBy("industry").agg(
        F.count(F.lit(1)).alias("startup_count"),
        F.sum("total_funding_usd").alias("_funding"),
        F.count_if(_status_is("closed")).alias("closed_count"),
        F.count_if(_status_is("acquired")).alias("acquired_count"))
    return (spelled.groupBy(F.collate(F.col("industry"), CI_AI_RTRIM).alias("_key"))
            .agg(F.min("industry").alias("industry"),
                 *[F.sum(c).alias(c) for c in ("startup_count", "_funding", "closed_count",
                                               "acquired_count")]))


def industry_summary(startups: DataFrame) -> DataFrame:
    """Companies, total and mean funding, closures and acquisitions per industry."""
    g = _industry_groups(startups)
    return (g.select(
        "industry", "startup_count",
        F.col("_funding").cast("double").alias("total_funding_usd"),
        _mean(F.col("_funding"), F.col("startup_count")).alias("avg_funding_usd"),
        "closed_count", "acquired_count")
        .orderBy(F.desc_nulls_last("total_funding_usd"), F.asc("industry")))


INDUSTRY_SUMMARY_SQL = """
SELECT min(industry) AS industry, count(*)::BIGINT AS startup_count,
       sum(total_funding_usd)::DOUBLE AS total_funding_usd,
       sum(total_funding_usd)::DOUBLE / count(*) AS avg_funding_usd,
       count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'closed')::BIGINT AS closed_count,
       count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'acquired')::BIGINT AS acquired_count
FROM startups
GROUP BY lower(strip_accents(rtrim(industry)))
ORDER BY total_funding_usd DESC NULLS LAST, industry
"""


def sector_concentration(startups: DataFrame) -> DataFrame:
    """Share of all stored funding per industry group, with the running share."""
    g = _industry_groups(startups).select(
        "industry", F.col("_funding").cast("double").alias("total_funding_usd"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc_nulls_last("total_funding_usd"),
                            F.asc_nulls_last(F.col("industry").cast("binary")))
    total = F.sum("total_funding_usd").over(everything)
    share = F.when(total != 0, F.lit(100.0) * F.col("total_funding_usd") / total)
    return (g.withColumn("share_percent", share)
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .withColumn("cumulative_share_percent",
                        F.sum("share_percent").over(ranked.rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)))
            .select("rank", "industry", "total_funding_usd", "share_percent",
                    "cumulative_share_percent")
            .orderBy("rank"))


# ---------------------------------------------------------------------------
# stage_summary, stage_share, stage_report_labels


def _stage_groups(rounds: DataFrame) -> DataFrame:
    spelled = rounds.groupBy("round_type").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.sum("amount_raised_usd").alias("_amount"),
        F.count("amount_raised_usd").alias("_amount_n"),
        F.sum("post_money_valuation_usd").alias("_valuation"),
        F.count("post_money_valuation_usd").alias("_valuation_n"))
    return (spelled.groupBy(F.collate(F.col("round_type"), LCASE_RTRIM).alias("_key"))
            .agg(F.min("round_type").alias("round_type"),
                 *[F.sum(c).alias(c) for c in ("round_count", "_amount", "_amount_n",
                                               "_valuation", "_valuation_n")]))


def stage_summary(rounds: DataFrame) -> DataFrame:
    """Rounds, total and mean raised, and mean post-money valuation per round type."""
    g = _stage_groups(rounds)
    return (g.select(
        "round_type", "round_count",
        F.col("_amount").cast("double").alias("total_amount_raised"),
        _mean(F.col("_amount"), F.col("_amount_n")).alias("avg_amount_raised"),
        F.coalesce(_mean(F.col("_valuation"), F.col("_valuation_n")), F.lit(0.0))
        .alias("avg_valuation"))
        .orderBy(F.desc_nulls_last("total_amount_raised"), F.asc("round_type")))


STAGE_SUMMARY_SQL = """
SELECT min(round_type) AS round_type, count(*)::BIGINT AS round_count,
       sum(amount_raised_usd)::DOUBLE AS total_amount_raised,
       sum(amount_raised_usd)::DOUBLE / nullif(count(amount_raised_usd), 0) AS avg_amount_raised,
       coalesce(sum(post_money_valuation_usd)::DOUBLE / nullif(count(post_money_valuation_usd), 0), 0.0)
         AS avg_valuation
FROM funding_rounds
GROUP BY lower(rtrim(round_type))
ORDER BY total_amount_raised DESC NULLS LAST, round_type
"""


def stage_share(rounds: DataFrame) -> DataFrame:
    """Each round type's total raised and its percentage of all amounts raised."""
    s = stage_summary(rounds).select("round_type", "total_amount_raised")
    total = F.sum("total_amount_raised").over(Window.partitionBy())
    return (s.withColumn("share_percent",
                         F.when(F.col("total_amount_raised").isNotNull() & (total != 0),
                                F.lit(100.0) * F.col("total_amount_raised") / total))
            .orderBy(F.desc_nulls_last("total_amount_raised"), F.asc("round_type")))


STAGE_SHARE_SQL = """
WITH g AS (SELECT min(round_type) AS round_type, sum(amount_raised_usd)::DOUBLE AS total_amount_raised
           FROM funding_rounds GROUP BY lower(rtrim(round_type)))
SELECT round_type, total_amount_raised,
       CASE WHEN total_amount_raised IS NULL OR sum(total_amount_raised) OVER () = 0 THEN NULL
            ELSE 100.0 * total_amount_raised / sum(total_amount_raised) OVER () END AS share_percent
FROM g ORDER BY total_amount_raised DESC NULLS LAST, round_type
"""


def stage_report_labels(rounds: DataFrame) -> DataFrame:
    """Stage summary rows with an upper-case stage name and compact money text."""
    s = stage_summary(rounds)
    return s.select(
        "round_type", "total_amount_raised",
        stage_label(F.col("round_type")).alias("stage_label"),
        money_label(F.col("total_amount_raised")).alias("total_label"),
        money_label(F.col("avg_amount_raised")).alias("avg_label"))


# ---------------------------------------------------------------------------
# investor_leaderboard


def investor_leaderboard(investors: DataFrame, links: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` investors by distinct portfolio companies, then capital deployed.

    The distinct count is planned as a two-level aggregate keyed first on
    (investor, company), so one very large fund does not land in one task.
    """
    per_investor = (links.groupBy("investor_id")
                    .agg(F.count_distinct("startup_id").alias("portfolio_startups_count"),
                         F.sum("investment_amount_usd").alias("_capital")))
    joined = (investors.select("investor_id", F.col("name").alias("investor_name"),
                               "investor_type", "country")
              .join(per_investor, "investor_id", "left"))
    top = (joined
           .select("investor_id", "investor_name", "investor_type", "country",
                   F.coalesce(F.col("portfolio_startups_count"), F.lit(0)).cast("bigint")
                   .alias("portfolio_startups_count"),
                   F.col("_capital"))
           .orderBy(F.desc("portfolio_startups_count"), F.desc_nulls_last("_capital"),
                    F.asc("investor_id"))
           .limit(k))
    return top.select("investor_id", "investor_name", "investor_type", "country",
                      "portfolio_startups_count",
                      F.coalesce(F.col("_capital").cast("double"), F.lit(0.0))
                      .alias("total_capital_deployed"))


INVESTOR_LEADERBOARD_SQL = """
WITH l AS (SELECT investor_id, count(DISTINCT startup_id)::BIGINT AS n, sum(investment_amount_usd) AS cap
           FROM startup_investors GROUP BY investor_id)
SELECT i.investor_id, i.name AS investor_name, i.investor_type, i.country,
       coalesce(l.n, 0)::BIGINT AS portfolio_startups_count,
       coalesce(l.cap::DOUBLE, 0.0) AS total_capital_deployed
FROM investors i LEFT JOIN l USING (investor_id)
ORDER BY coalesce(l.n, 0) DESC, l.cap DESC NULLS LAST, i.investor_id
LIMIT 15
"""


# ---------------------------------------------------------------------------
# country_distribution, country_share


def country_distribution(startups: DataFrame) -> DataFrame:
    """Companies per exact country value; NULL is its own group; largest first."""
    return (startups.groupBy("country").agg(F.count(F.lit(1)).alias("startup_count"))
            .orderBy(F.desc("startup_count"), F.asc_nulls_first("country")))


COUNTRY_DISTRIBUTION_SQL = """
SELECT country, count(*)::BIGINT AS startup_count FROM startups
GROUP BY country ORDER BY startup_count DESC, country NULLS FIRST
"""


def country_share(startups: DataFrame) -> DataFrame:
    """Companies per country with their percentage of all companies."""
    d = country_distribution(startups)
    total = F.sum("startup_count").over(Window.partitionBy())
    return (d.withColumn("share_percent", F.lit(100.0) * F.col("startup_count") / total)
            .orderBy(F.desc("startup_count"), F.asc_nulls_first("country")))


COUNTRY_SHARE_SQL = """
SELECT country, count(*)::BIGINT AS startup_count,
       100.0 * count(*) / sum(count(*)) OVER () AS share_percent
FROM startups GROUP BY country ORDER BY startup_count DESC, country NULLS FIRST
"""


# ---------------------------------------------------------------------------
# status_distribution, status_share


def status_distribution(startups: DataFrame) -> DataFrame:
    """Exactly four rows: operating, acquired, closed and ipo, zeros included."""
    counts = startups.agg(*[F.count_if(_status_is(w)).alias(w) for w in STATUSES])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(w).alias("operating_status"),
                 F.col(w).alias("startup_count"))
        for i, w in enumerate(STATUSES)])).alias("s")).select("s.*")
    return stacked.orderBy("pos").select("operating_status", "startup_count")


STATUS_DISTRIBUTION_SQL = """
WITH c AS (SELECT
  count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'operating')::BIGINT AS operating,
  count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'acquired')::BIGINT AS acquired,
  count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'closed')::BIGINT AS closed,
  count(*) FILTER (WHERE lower(rtrim(operating_status)) = 'ipo')::BIGINT AS ipo
  FROM startups)
SELECT 'operating' AS operating_status, operating AS startup_count FROM c UNION ALL
SELECT 'acquired', acquired FROM c UNION ALL
SELECT 'closed', closed FROM c UNION ALL
SELECT 'ipo', ipo FROM c
"""


def status_share(startups: DataFrame) -> DataFrame:
    """Percentage of each of the four listed statuses among those four."""
    d = status_distribution(startups)
    total = F.sum("startup_count").over(Window.partitionBy())
    return d.withColumn("share_percent",
                        F.when(total != 0, F.lit(100.0) * F.col("startup_count") / total))


STATUS_SHARE_SQL = f"""
WITH d AS ({STATUS_DISTRIBUTION_SQL})
SELECT operating_status, startup_count,
       CASE WHEN sum(startup_count) OVER () = 0 THEN NULL
            ELSE 100.0 * startup_count / sum(startup_count) OVER () END AS share_percent
FROM d
"""


# ---------------------------------------------------------------------------
# funding_by_status


def funding_by_status(startups: DataFrame) -> DataFrame:
    """Companies and exact total stored funding per exact operating_status."""
    g = startups.groupBy("operating_status").agg(
        F.count(F.lit(1)).alias("startup_count"),
        F.sum("total_funding_usd").alias("_funding"))
    return (g.select("operating_status", "startup_count",
                     F.col("_funding").cast("decimal(28,2)").alias("total_funding_usd"),
                     _mean(F.col("_funding"), F.col("startup_count")).alias("avg_funding_usd"))
            .orderBy(F.desc_nulls_last("total_funding_usd"), F.asc_nulls_first("operating_status")))


FUNDING_BY_STATUS_SQL = """
SELECT operating_status, count(*)::BIGINT AS startup_count,
       sum(total_funding_usd)::DECIMAL(28,2) AS total_funding_usd,
       sum(total_funding_usd)::DOUBLE / count(*) AS avg_funding_usd
FROM startups GROUP BY operating_status
ORDER BY total_funding_usd DESC NULLS LAST, operating_status NULLS FIRST
"""


# ---------------------------------------------------------------------------
# top_funded_companies


def top_funded_companies(startups: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the largest stored funding (a top-k report)."""
    order = [F.desc_nulls_last("total_funding_usd"), F.asc("startup_id")]
    top = (startups.select("startup_id", "name", "industry", "country", "operating_status",
                           "total_funding_usd")
           .orderBy(*order).limit(k))
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "startup_id", "name", "industry", "country", "operating_status",
                    F.col("total_funding_usd").cast("double").alias("total_funding_usd"))
            .orderBy("rank"))


TOP_FUNDED_COMPANIES_SQL = """
SELECT (row_number() OVER (ORDER BY total_funding_usd DESC NULLS LAST, startup_id))::INTEGER AS rank,
       startup_id, name, industry, country, operating_status,
       total_funding_usd::DOUBLE AS total_funding_usd
FROM startups ORDER BY rank LIMIT 20
"""


# ---------------------------------------------------------------------------
# etl_run_history, last_successful_run


def latest_run_rows(runs: DataFrame) -> DataFrame:
    """One row per run: its final row once it has ended, else the row of its start."""
    row = F.struct(*runs.columns)
    ended = F.struct(F.col("completed_at").isNotNull(), F.col("completed_at"))
    return runs.groupBy("run_id").agg(F.max_by(row, ended).alias("row")).select("row.*")


def etl_run_history(runs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recent runs by run_id, with readable UTC start and end times."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    top = latest_run_rows(runs).orderBy(F.desc("run_id")).limit(k)
    return (top.select(
        "run_id",
        F.date_format("started_at", fmt).alias("started_at"),
        F.date_format("completed_at", fmt).alias("completed_at"),
        "records_extracted", "records_transformed", "records_inserted", "records_updated",
        "duplicates_skipped", "failed_records", "execution_time", "status", "source",
        "error_message")
        .orderBy(F.desc("run_id")))


ETL_RUN_HISTORY_SQL = """
SELECT run_id, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS started_at,
       strftime(completed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS completed_at,
       records_extracted, records_transformed, records_inserted, records_updated,
       duplicates_skipped, failed_records, execution_time, status, source, error_message
FROM etl_runs ORDER BY run_id DESC LIMIT 50
"""


def last_successful_run(runs: DataFrame, k: int = 50) -> DataFrame:
    """The newest successful run among the ``k`` most recent, or no row."""
    recent = runs.orderBy(F.desc("run_id")).limit(k)
    return (recent.filter(F.col("status") == "success")
            .orderBy(F.desc("run_id")).limit(1)
            .select("run_id", "records_extracted", "records_transformed", "records_inserted",
                    "records_updated", "duplicates_skipped", "failed_records", "execution_time"))


LAST_SUCCESSFUL_RUN_SQL = """
WITH recent AS (SELECT * FROM etl_runs ORDER BY run_id DESC LIMIT 50)
SELECT run_id, records_extracted, records_transformed, records_inserted, records_updated,
       duplicates_skipped, failed_records, execution_time
FROM recent WHERE status = 'success' ORDER BY run_id DESC LIMIT 1
"""
