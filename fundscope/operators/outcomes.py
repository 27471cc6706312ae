"""A model of which companies fail, learned from those whose end is known."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.session import staged

#: One company in so many is kept for the test.
TEST_PARTS = 5

#: Probabilities are sorted into this many bins to measure the model.
BINS = 10_000


def company_features(startups: DataFrame, rounds: DataFrame, links: DataFrame) -> DataFrame:
    """Numbers about each company, its rounds and its investors; none depends on its status."""
    def amount(column: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)))

    raised = rounds.groupBy("startup_id").agg(
        F.count("*").alias("rounds"), F.sum("amount_raised_usd").alias("raised"),
        F.max("amount_raised_usd").alias("largest"), F.min("funding_date").alias("first"),
        F.max("funding_date").alias("last"), F.max("post_money_valuation_usd").alias("valuation"),
        *[F.max((F.col("round_type") == t).cast("int")).alias(t)
          for t in ("seed", "series_a", "series_b", "series_c", "series_d_plus")])
    backed = links.groupBy("startup_id").agg(F.count("*").alias("links"),
                                             F.sum("investment_amount_usd").alias("invested"))
    known = (startups.select("startup_id", "founding_year", "total_funding_usd", "funding_rounds_count")
             .join(raised, "startup_id", "left").join(backed, "startup_id", "left"))
    numbers = {
        **{f"log_{c}": amount(c) for c in ("raised", "largest", "valuation", "invested",
                                           "total_funding_usd", "links", "rounds")},
        **{c: F.col(c) for c in ("rounds", "founding_year", "funding_rounds_count", "seed",
                                 "series_a", "series_b", "series_c", "series_d_plus")},
        "span": F.datediff("last", "first"), "last_round": F.datediff("last", F.lit("2000-01-01")),
        "no_rounds": F.col("rounds").isNull(), "no_year": F.col("founding_year").isNull()}
    return known.select("startup_id", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"x_{name}")
                                        for name, v in numbers.items()])


def outcome_split(startups: DataFrame) -> DataFrame:
    """``outcome`` (1 failed, 0 sold or listed, else NULL) and the fixed ``split`` of each company."""
    status = F.col("operating_status")
    outcome = F.when(status == "closed", 1).when(status.isin("acquired", "ipo"), 0)
    test = F.pmod(F.xxhash64("startup_id"), F.lit(TEST_PARTS)) == 0
    return startups.select("startup_id", outcome.alias("outcome"),
                           F.when(outcome.isNull(), "score").when(test, "test").otherwise("train")
                           .alias("split"))


def train_outcome_model(startups: DataFrame, rounds: DataFrame, links: DataFrame) -> DataFrame:
    """Failure probability of every company, from a logistic model of the train rows.

    Returns ``startup_id``, ``split``, ``outcome`` and ``failure_probability``. If the
    train rows lack either outcome, every company gets their share of failures, or
    0.5 without any.
    """
    features = company_features(startups, rounds, links)
    columns = [c for c in features.columns if c.startswith("x_")]
    rows = staged(VectorAssembler(inputCols=columns, outputCol="features").transform(
        outcome_split(startups).join(features, "startup_id")).drop(*columns), "outcome-rows")
    train = rows.where("split = 'train'")
    share, kinds = train.agg(F.avg("outcome"), F.count_distinct("outcome")).first()
    if kinds < 2:
        return rows.select("startup_id", "split", "outcome",
                           F.lit(0.5 if share is None else float(share)).alias("failure_probability"))
    model = LogisticRegression(featuresCol="features", labelCol="outcome", regParam=0.01,
                               maxIter=200).fit(train)
    return model.transform(rows).select(
        "startup_id", "split", "outcome",
        # The last digits depend on the order in which tasks finish.
        F.round(vector_to_array("probability")[1], 6).alias("failure_probability"))


def ordered_share(scored: DataFrame, split: str = "test") -> float | None:
    """Share of pairs of a failed and a successful company that the model puts in order.

    Ties count half. Companies are counted in bins of probability, so no pairs are
    formed. None if the split lacks either outcome.
    """
    bins = (scored.where(F.col("split") == split)
            .groupBy(F.floor(F.col("failure_probability") * BINS).alias("bin"))
            .agg(F.count_if(F.col("outcome") == 1).alias("failed"),
                 F.count_if(F.col("outcome") == 0).alias("fine")).orderBy("bin").collect())
    below = ordered = 0
    for row in bins:  # at most BINS + 1 rows
        ordered += row.failed * (below + row.fine / 2)
        below += row.fine
    pairs = below * sum(row.failed for row in bins)
    return ordered / pairs if pairs else None
