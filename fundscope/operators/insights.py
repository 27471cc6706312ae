"""Analyses the insight pages describe: correlations, encodings, distributions,
follow-on and stage-progression signals, sector concentration and velocity flags.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.prepare import processed_companies
from fundscope.operators.stats import exact_median

# Correlation features: output name -> processed_companies column.
CORRELATION_FEATURES = {
    "total_funding": "total_funding_usd",
    "years_active": "years_active",
    "rounds_count": "funding_rounds_count",
    "funding_per_round": "funding_per_round",
    "annual_velocity": "annual_funding_velocity",
    "log_funding": "log_total_funding",
}


def correlation_matrix(processed: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of six features, in one pass."""
    names = list(CORRELATION_FEATURES)
    cols = {n: F.col(c).cast("double") for n, c in CORRELATION_FEATURES.items()}
    aggs = [F.stddev_pop(cols[n]).alias(f"sd_{n}") for n in names]
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            aggs.append(F.corr(cols[a], cols[b]).alias(f"c_{a}__{b}"))
    one = processed.agg(*aggs)
    entries = []
    for a, b in product(names, names):
        if a == b:
            value = F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
        else:
            x, y = sorted([a, b], key=names.index)
            value = F.when((F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0),
                           F.least(F.greatest(F.col(f"c_{x}__{y}"), F.lit(-1.0)), F.lit(1.0)))
        entries.append(F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                                value.cast("double").alias("correlation")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def label_encode(startups: DataFrame, investors: DataFrame, rounds: DataFrame) -> DataFrame:
    """0-based codes for the distinct values of three category columns, by code point."""
    values = (startups.select(F.lit("operating_status").alias("column_name"),
                              F.col("operating_status").alias("value"))
              .unionByName(investors.select(F.lit("investor_type").alias("column_name"),
                                            F.col("investor_type").alias("value")))
              .unionByName(rounds.select(F.lit("round_type").alias("column_name"),
                                         F.col("round_type").alias("value")))
              .filter(F.col("value").isNotNull())
              .distinct())
    order = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


LABEL_ENCODE_SQL = """
WITH v AS (
  SELECT DISTINCT 'operating_status' AS column_name, operating_status AS value FROM startups
  WHERE operating_status IS NOT NULL
  UNION
  SELECT DISTINCT 'investor_type', investor_type FROM investors WHERE investor_type IS NOT NULL
  UNION
  SELECT DISTINCT 'round_type', round_type FROM funding_rounds WHERE round_type IS NOT NULL)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value::BLOB) - 1)::INTEGER AS code
FROM v
"""


def clip_outliers(startups: DataFrame, lower: float = 0.01, upper: float = 0.99,
                  accuracy: int = 10000) -> DataFrame:
    """Funding clipped to approximate percentile bounds, then log-transformed.

    The bounds come from one ``percentile_approx`` pass (relative rank error
    1/accuracy) evaluated once as a scalar subquery.
    """
    funding = F.col("total_funding_usd").cast("double")
    bounds = startups.select(F.percentile_approx(funding, [lower, upper], accuracy)
                             .alias("b")).scalar()
    lo = F.element_at(bounds, 1)
    hi = F.element_at(bounds, 2)
    clipped = F.least(F.greatest(funding, lo), hi)
    return startups.select(
        "startup_id", funding.alias("total_funding_usd"),
        lo.alias("lower_bound"), hi.alias("upper_bound"),
        clipped.alias("clipped_funding_usd"),
        F.log1p(clipped).alias("log_clipped_funding"))


def median_by_stage(rounds: DataFrame) -> DataFrame:
    """Exact median and mean of amount raised per exact round type."""
    kinds = rounds.select("round_type").distinct()
    means = rounds.groupBy("round_type").agg(
        F.sum("amount_raised_usd").alias("_s"), F.count("amount_raised_usd").alias("_n"))
    med = exact_median(rounds, "round_type", "amount_raised_usd")
    out = (kinds.join(means, kinds["round_type"].eqNullSafe(means["round_type"]), "left")
           .drop(means["round_type"]))
    out = (out.join(med, out["round_type"].eqNullSafe(med["round_type"]), "left")
           .drop(med["round_type"]))
    return (out.select(
        "round_type",
        F.col("_n").cast("bigint").alias("amount_count"),
        F.col("median").alias("median_amount"),
        F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("mean_amount"))
        .orderBy(F.desc_nulls_last("median_amount"), F.asc_nulls_first("round_type")))


MEDIAN_BY_STAGE_SQL = """
SELECT round_type, count(amount_raised_usd)::BIGINT AS amount_count,
       median(amount_raised_usd::DOUBLE) AS median_amount,
       sum(amount_raised_usd)::DOUBLE / nullif(count(amount_raised_usd), 0) AS mean_amount
FROM funding_rounds GROUP BY round_type
ORDER BY median_amount DESC NULLS LAST, round_type NULLS FIRST
"""


def _dated_company_rounds(startups: DataFrame, rounds: DataFrame) -> DataFrame:
    """Dated rounds of existing companies with the next round of the same company."""
    dated = (rounds.filter(F.col("funding_date").isNotNull())
             .join(startups.select("startup_id"), "startup_id", "left_semi"))
    w = Window.partitionBy("startup_id").orderBy("funding_date", "round_id")
    return dated.select("startup_id", "round_id", "round_type", "funding_date",
                        F.lead("funding_date").over(w).alias("next_date"),
                        F.lead("round_type").over(w).alias("next_type"))


def follow_on_signal(startups: DataFrame, rounds: DataFrame, months: int = 18) -> DataFrame:
    """Acquisition rate of companies with a follow-on within ``months`` against the rest."""
    seq = _dated_company_rounds(startups, rounds)
    per_company = seq.groupBy("startup_id").agg(F.max(F.coalesce(
        F.col("next_date") <= F.add_months(F.col("funding_date"), months), F.lit(False)))
        .alias("has_follow_on"))
    joined = per_company.join(startups.select("startup_id", "operating_status"), "startup_id")
    acquired = F.col("operating_status") == "acquired"
    one = joined.agg(
        F.count_if(F.col("has_follow_on")).alias("n_t"),
        F.count_if(F.col("has_follow_on") & acquired).alias("a_t"),
        F.count_if(~F.col("has_follow_on")).alias("n_f"),
        F.count_if(~F.col("has_follow_on") & acquired).alias("a_f"))
    rate_t = F.when(F.col("n_t") > 0, F.col("a_t") / F.col("n_t"))
    rate_f = F.when(F.col("n_f") > 0, F.col("a_f") / F.col("n_f"))
    rows = F.array(
        F.struct(F.lit(True).alias("has_follow_on"), F.col("n_t").alias("startup_count"),
                 F.col("a_t").alias("acquired_count"), rate_t.alias("acquisition_rate"),
                 F.when(rate_f != 0, rate_t / rate_f).alias("lift_vs_other")),
        F.struct(F.lit(False).alias("has_follow_on"), F.col("n_f").alias("startup_count"),
                 F.col("a_f").alias("acquired_count"), rate_f.alias("acquisition_rate"),
                 F.lit(None).cast("double").alias("lift_vs_other")))
    return one.select(F.explode(rows).alias("r")).select("r.*")


FOLLOW_ON_SIGNAL_SQL = """
WITH dated AS (
  SELECT r.startup_id, r.funding_date,
         lead(r.funding_date) OVER (PARTITION BY r.startup_id ORDER BY r.funding_date, r.round_id) AS nxt
  FROM funding_rounds r WHERE r.funding_date IS NOT NULL
    AND r.startup_id IN (SELECT startup_id FROM startups)),
c AS (SELECT startup_id, bool_or(coalesce(nxt <= (funding_date + INTERVAL 18 MONTH)::DATE, false)) AS f
      FROM dated GROUP BY startup_id),
j AS (SELECT c.f, s.operating_status = 'acquired' AS acq FROM c JOIN startups s USING (startup_id)),
a AS (SELECT count(*) FILTER (WHERE f)::BIGINT AS n_t, count(*) FILTER (WHERE f AND acq)::BIGINT AS a_t,
             count(*) FILTER (WHERE NOT f)::BIGINT AS n_f,
             count(*) FILTER (WHERE NOT f AND acq)::BIGINT AS a_f FROM j)
SELECT true AS has_follow_on, n_t AS startup_count, a_t AS acquired_count,
       CASE WHEN n_t > 0 THEN a_t / n_t END AS acquisition_rate,
       CASE WHEN n_t > 0 AND n_f > 0 AND a_f > 0 THEN (a_t / n_t) / (a_f / n_f) END AS lift_vs_other
FROM a
UNION ALL
SELECT false, n_f, a_f, CASE WHEN n_f > 0 THEN a_f / n_f END, NULL FROM a
"""


def stage_progression(startups: DataFrame, rounds: DataFrame) -> DataFrame:
    """For each round type, how often the company's next round is of each type, or none."""
    seq = _dated_company_rounds(startups, rounds)
    g = (seq.groupBy(F.col("round_type").alias("from_stage"), F.col("next_type").alias("to_stage"))
         .agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_stage"))
    return g.withColumn("share_percent", F.lit(100.0) * F.col("transitions") / total)


STAGE_PROGRESSION_SQL = """
WITH dated AS (
  SELECT r.round_type AS from_stage,
         lead(r.round_type) OVER (PARTITION BY r.startup_id ORDER BY r.funding_date, r.round_id) AS to_stage
  FROM funding_rounds r WHERE r.funding_date IS NOT NULL
    AND r.startup_id IN (SELECT startup_id FROM startups))
SELECT from_stage, to_stage, count(*)::BIGINT AS transitions,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share_percent
FROM dated GROUP BY from_stage, to_stage
"""


def low_velocity_flag(startups: DataFrame, threshold: float = 100000.0,
                      as_of_year: int | None = None) -> DataFrame:
    """Companies whose annual funding velocity is strictly below ``threshold``."""
    p = processed_companies(startups, as_of_year)
    return p.select("startup_id", "annual_funding_velocity",
                    (F.col("annual_funding_velocity") < threshold).alias("low_velocity"))


SECTOR_CONCENTRATION_SQL = """
WITH g AS (SELECT min(industry) AS industry, sum(total_funding_usd)::DOUBLE AS total_funding_usd
           FROM startups GROUP BY lower(strip_accents(rtrim(industry)))),
s AS (SELECT *, CASE WHEN sum(total_funding_usd) OVER () = 0 THEN NULL
                     ELSE 100.0 * total_funding_usd / sum(total_funding_usd) OVER () END AS share_percent,
             (row_number() OVER (ORDER BY total_funding_usd DESC NULLS LAST, industry::BLOB NULLS LAST))::INTEGER AS rank
      FROM g)
SELECT rank, industry, total_funding_usd, share_percent,
       sum(share_percent) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_share_percent
FROM s ORDER BY rank
"""
