"""Reports over time: quarterly funding, valuation steps and collection health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive log ids whose attempts are put in order together.
ATTEMPTS_PER_BLOCK = 100_000


def funding_trends(rounds: DataFrame) -> DataFrame:
    """Rounds and money raised per calendar quarter, quarters without rounds included.

    The windows run over one row per quarter, never over the rounds.
    """
    dated = rounds.filter(F.col("funding_date").isNotNull()).select(
        F.trunc("funding_date", "quarter").alias("quarter_start"), "startup_id",
        "amount_raised_usd")
    per_quarter = dated.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.count_distinct("startup_id").alias("company_count"),
        F.sum("amount_raised_usd").alias("total"))
    calendar = (per_quarter.agg(F.min("quarter_start").alias("a"), F.max("quarter_start").alias("b"))
                .filter(F.col("a").isNotNull())
                .select(F.explode(F.expr("sequence(a, b, interval 3 months)"))
                        .alias("quarter_start")))
    filled = calendar.join(per_quarter, "quarter_start", "left").na.fill(
        0, ["round_count", "company_count"]).withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)))
    in_order = Window.orderBy("quarter_start")
    earlier = F.lag("total", 4).over(in_order)
    return (filled.select(
        "quarter_start", "round_count", "company_count",
        F.col("total").cast("double").alias("total_raised_usd"),
        F.sum("total").over(in_order.rowsBetween(-3, 0)).cast("double").alias("trailing_year_usd"),
        F.when(earlier != 0, F.lit(100.0) * (F.col("total") - earlier).cast("double")
               / earlier.cast("double")).alias("change_percent"))
        .orderBy("quarter_start"))


FUNDING_TRENDS_SQL = """
WITH d AS (SELECT date_trunc('quarter', funding_date)::DATE AS q, * FROM funding_rounds
           WHERE funding_date IS NOT NULL),
c AS (SELECT unnest(generate_series(min(q)::TIMESTAMP, max(q)::TIMESTAMP, INTERVAL 3 MONTH))::DATE AS q
      FROM d),
t AS (SELECT c.q, count(d.round_id)::BIGINT AS n, count(DISTINCT d.startup_id)::BIGINT AS companies,
             coalesce(sum(d.amount_raised_usd), 0) AS total
      FROM c LEFT JOIN d USING (q) GROUP BY c.q)
SELECT q AS quarter_start, n AS round_count, companies AS company_count,
       total::DOUBLE AS total_raised_usd,
       sum(total) OVER (ORDER BY q ROWS 3 PRECEDING)::DOUBLE AS trailing_year_usd,
       CASE WHEN lag(total, 4) OVER (ORDER BY q) <> 0
            THEN 100.0 * (total - lag(total, 4) OVER (ORDER BY q))::DOUBLE
                 / (lag(total, 4) OVER (ORDER BY q))::DOUBLE END AS change_percent
FROM t ORDER BY q
"""


def valuation_step_ups(rounds: DataFrame) -> DataFrame:
    """Each priced round against the company's priced round before it.

    Rounds written twice, alike in all but their id, count once.
    """
    facts = ["startup_id", "round_type", "funding_date", "amount_raised_usd",
             "pre_money_valuation_usd", "post_money_valuation_usd"]
    priced = (rounds.filter(F.col("funding_date").isNotNull()
                            & (F.col("pre_money_valuation_usd") > 0)
                            & (F.col("post_money_valuation_usd") > 0))
              .groupBy(*facts).agg(F.min("round_id").alias("round_id")))
    before = Window.partitionBy("startup_id").orderBy("funding_date", "round_id")
    paired = (priced.withColumn("previous_round_id", F.lag("round_id").over(before))
              .withColumn("_post", F.lag("post_money_valuation_usd").over(before))
              .withColumn("_date", F.lag("funding_date").over(before))
              .filter(F.col("previous_round_id").isNotNull()))
    pre = F.col("pre_money_valuation_usd")
    return paired.select(
        "round_id", "startup_id", "previous_round_id",
        (pre.cast("double") / F.col("_post").cast("double")).alias("step_up"),
        (pre < F.col("_post")).alias("is_down_round"),
        F.date_diff("funding_date", "_date").alias("days_between"))


VALUATION_STEP_UPS_SQL = """
WITH p AS (
  SELECT min(round_id) AS round_id, startup_id, funding_date, pre_money_valuation_usd AS pre,
         post_money_valuation_usd AS post
  FROM funding_rounds
  WHERE funding_date IS NOT NULL AND pre_money_valuation_usd > 0 AND post_money_valuation_usd > 0
  GROUP BY startup_id, round_type, funding_date, amount_raised_usd, pre, post),
l AS (SELECT *, lag(round_id) OVER w AS previous_round_id, lag(post) OVER w AS was,
             lag(funding_date) OVER w AS since
      FROM p WINDOW w AS (PARTITION BY startup_id ORDER BY funding_date, round_id))
SELECT round_id, startup_id, previous_round_id, pre::DOUBLE / was::DOUBLE AS step_up,
       pre < was AS is_down_round, (funding_date - since)::INTEGER AS days_between
FROM l WHERE previous_round_id IS NOT NULL
"""


def _longest_failure_runs(finished: DataFrame, block_size: int) -> DataFrame:
    """Per source, the most failures between two successes in log order.

    Failures that follow the same number of successes form one run.  That number
    is counted inside blocks of log ids, to which the successes of earlier blocks
    are added, so that a busy source is spread over many tasks.
    """
    blocks = finished.withColumn("block", F.floor(F.col("log_id") / block_size))
    here = (Window.partitionBy("source_name", "block").orderBy("log_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (blocks.withColumn("seen", F.count_if("ok").over(here))
            .filter(~F.col("ok")).groupBy("source_name", "block", "seen")
            .agg(F.count(F.lit(1)).alias("failures")))
    earlier = Window.partitionBy("source_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("source_name", "block").agg(F.count_if("ok").alias("n"))
              .select("source_name", "block",
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (runs.join(starts, ["source_name", "block"])
            .groupBy("source_name", (F.col("before") + F.col("seen")).alias("run"))
            .agg(F.sum("failures").alias("failures"))
            .groupBy("source_name").agg(F.max("failures").alias("longest_failure_run")))


def source_reliability(logs: DataFrame, block_size: int = ATTEMPTS_PER_BLOCK) -> DataFrame:
    """Attempts, success rate, records, longest failure run and top error per source."""
    ok, failed = F.col("status") == "success", F.col("status") == "failed"
    wins, losses = F.count_if(ok), F.count_if(failed)
    totals = logs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.when(wins + losses > 0, F.lit(100.0) * wins / (wins + losses)).alias("success_percent"),
        F.coalesce(F.sum(F.when(ok, F.col("records_scraped"))), F.lit(0)).alias("records_scraped"),
        F.max(F.when(ok, F.col("scraped_at"))).alias("last_success_at"))
    runs = _longest_failure_runs(
        logs.filter(ok | failed).select("source_name", "log_id", ok.alias("ok")), block_size)
    # The last line that is not blank, without the white space around it.
    trimmed = F.regexp_replace("error_message", r"(?U)\s+\z", "")
    last_line = F.substring_index(F.translate(trimmed, "\r", "\n"), "\n", -1)
    errors = (logs.filter(failed)
              .select("source_name", F.regexp_replace(last_line, r"(?U)\A\s+", "").alias("error"))
              .filter(F.col("error") != "")
              .groupBy("source_name", "error").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("source_name")
              .agg(F.min(F.struct(-F.col("n"), F.col("error")))["error"].alias("top_error")))
    return (totals.join(runs, "source_name", "left").join(errors, "source_name", "left")
            .select("source_name", "attempts", "success_percent", "records_scraped",
                    "last_success_at",
                    F.coalesce("longest_failure_run", F.lit(0)).alias("longest_failure_run"),
                    "top_error"))
