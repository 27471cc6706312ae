"""Rounds, companies, investors and money by every subset of the reported dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["industry", "country", "round_type", "funding_year"]
MEASURES = ["round_count", "company_count", "investor_count", "total"]


def funding_cube(startups: DataFrame, rounds: DataFrame, links: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of values; NULL is a value.

    ``grouped_by`` names the subset, '' being the grand total. A round counts once,
    however many investors it has. Rounds of one company and links of one investor are
    first combined within a combination of values, so no frequent company or investor
    is multiplied by the number of subsets row by row.
    """
    located = (rounds.select("round_id", "startup_id", "round_type", "amount_raised_usd",
                             F.year("funding_date").alias("funding_year"))
               .join(startups.select("startup_id", "industry", "country"), "startup_id"))
    per_company = located.groupBy(*DIMENSIONS, "startup_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_raised_usd").alias("raised"))
    money = per_company.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("round_count"),
        F.count_distinct("startup_id").alias("company_count"), F.sum("raised").alias("total"))
    backers = (located.select("round_id", *DIMENSIONS)
               .join(links.select("round_id", "investor_id"), "round_id")
               .select(*DIMENSIONS, "investor_id").distinct()
               .cube(*DIMENSIONS).agg(F.grouping_id().alias("left_out"),
                                      F.count_distinct("investor_id").alias("investor_count")))
    # Added up rather than joined, as NULL values of a dimension must meet each other.
    both = (money.unionByName(backers, allowMissingColumns=True)
            .groupBy("left_out", *DIMENSIONS)
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]))
    last = len(DIMENSIONS) - 1
    names = [F.when(F.col("left_out").bitwiseAND(1 << (last - i)) == 0, F.lit(d))
             for i, d in enumerate(DIMENSIONS)]
    return both.select(F.concat_ws(",", *names).alias("grouped_by"), *DIMENSIONS, *MEASURES[:3],
                       F.col("total").cast("double").alias("total_raised_usd"))


FUNDING_CUBE_SQL = """
WITH r AS (
  SELECT round_id, startup_id, amount_raised_usd, industry, country, round_type,
         year(funding_date)::INTEGER AS funding_year
  FROM funding_rounds JOIN startups USING (startup_id)),
m AS (
  SELECT grouping(industry, country, round_type, funding_year) AS g, industry, country, round_type,
         funding_year, count(*)::BIGINT AS round_count,
         count(DISTINCT startup_id)::BIGINT AS company_count,
         coalesce(sum(amount_raised_usd), 0)::DOUBLE AS total_raised_usd
  FROM r GROUP BY CUBE (industry, country, round_type, funding_year)),
i AS (
  SELECT grouping(industry, country, round_type, funding_year) AS g, industry, country, round_type,
         funding_year, count(DISTINCT investor_id)::BIGINT AS investor_count
  FROM r LEFT JOIN startup_investors l ON l.round_id = r.round_id
  GROUP BY CUBE (industry, country, round_type, funding_year))
SELECT concat_ws(',', CASE WHEN m.g & 8 = 0 THEN 'industry' END,
                 CASE WHEN m.g & 4 = 0 THEN 'country' END,
                 CASE WHEN m.g & 2 = 0 THEN 'round_type' END,
                 CASE WHEN m.g & 1 = 0 THEN 'funding_year' END) AS grouped_by,
       m.industry, m.country, m.round_type, m.funding_year, round_count, company_count,
       investor_count, total_raised_usd
FROM m JOIN i ON m.g = i.g AND m.industry IS NOT DISTINCT FROM i.industry
  AND m.country IS NOT DISTINCT FROM i.country AND m.round_type IS NOT DISTINCT FROM i.round_type
  AND m.funding_year IS NOT DISTINCT FROM i.funding_year
WHERE round_count > 0
"""
