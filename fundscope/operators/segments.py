"""Company segmentation (k-means), heuristic failure risk and the risk reports.

Segmentation standardises four features with population statistics computed
in one aggregate, then fits MLlib k-means several times from different seeds
on a cached feature table and keeps the fit with the lowest within-cluster
cost.  Only the k centres ever reach the Spark driver.  Failure risk is a
rule, not a model: fixed ranges for closed and acquired companies, otherwise
one minus funding relative to the largest funding.
"""

from __future__ import annotations

from random import Random

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.prepare import processed_companies
from fundscope.operators.stats import global_rank

# Segment names by cluster number.
CLUSTER_LABELS = {0: "Early-Stage Seed Venture", 1: "High-Growth Scaleup",
                  2: "Capital-Intensive Unicorn", 3: "Mature Steady Performer"}
MODEL_NAME = "KMeans_RiskProfiler"
MODEL_VERSION = "v1.0"

Z_COLUMNS = ["z_log_funding", "z_rounds", "z_years_active", "z_log_velocity"]

# Ranges of the random-looking draws for closed and acquired companies, and the
# clip range of the funding formula.
CLOSED_RANGE = (0.80, 0.95)
ACQUIRED_RANGE = (0.05, 0.15)
FORMULA_RANGE = (0.10, 0.70)


def standardize_features(startups: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Four features per company, z-scored with the population deviation."""
    p = processed_companies(startups, as_of_year)
    raw = p.select(
        "startup_id",
        F.log1p(F.col("total_funding_usd").cast("double")).alias("f0"),
        F.col("funding_rounds_count").cast("double").alias("f1"),
        F.col("years_active").cast("double").alias("f2"),
        F.log1p(F.col("annual_funding_velocity")).alias("f3"))
    stats = raw.select(F.struct(*[F.avg(f"f{i}").alias(f"m{i}") for i in range(4)],
                                *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(4)])
                       .alias("st")).scalar()
    cols = []
    for i, name in enumerate(Z_COLUMNS):
        mean, sd = stats.getField(f"m{i}"), stats.getField(f"s{i}")
        z = F.when(sd > 0, (F.col(f"f{i}") - mean) / sd).otherwise(F.lit(0.0))
        cols.append(F.coalesce(z, F.lit(0.0)).alias(name))
    return raw.select("startup_id", *cols)


def _canonical_order(centers: list[list[float]]) -> dict[int, int]:
    """Number fitted clusters stably: by funding, then the older of the middle two.

    With four clusters the lowest-funding centre becomes 0, the highest 2,
    the older of the remaining two 3 and the other 1.  With fewer clusters
    they are numbered by funding.
    """
    by_funding = sorted(range(len(centers)), key=lambda c: (centers[c][0], centers[c][2]))
    if len(centers) != 4:
        return {c: i for i, c in enumerate(by_funding)}
    low, mid_a, mid_b, high = by_funding
    older, other = sorted([mid_a, mid_b], key=lambda c: centers[c][2], reverse=True)
    return {low: 0, other: 1, high: 2, older: 3}


def _distances(centers: list[list[float]]) -> Column:
    """Squared distances of a company's ``x`` to all centres."""
    return F.array(*[sum(((F.col("x")[i] - F.lit(v)) ** 2 for i, v in enumerate(c)), F.lit(0.0))
                     for c in centers])


def _nearest(centers: list[list[float]]) -> Column:
    """Number of the nearest centre, from 0."""
    d = _distances(centers)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _settled(points: DataFrame, centers: list[list[float]]) -> tuple[float, list[list[float]]]:
    """Go on with k-means steps until no company is nearer to another cluster's mean.

    Returns the cost and the centres that assign the companies. Distances that
    differ by rounding only count as equal, so the steps come to an end.
    """
    before = None
    while True:
        d = _distances(centers)
        own = d[_nearest(before or centers)]
        found = points.groupBy(_nearest(centers).alias("c")).agg(
            F.array(*[F.avg(F.col("x")[i]) for i in range(len(centers[0]))]).alias("mean"),
            F.count_if(own > F.array_min(d) + 1e-10).alias("moved"), F.sum(own).alias("cost")).collect()
        if before and not any(r.moved for r in found):
            return sum(r.cost for r in found), before
        means = {r.c: list(r["mean"]) for r in found}
        before, centers = centers, [means.get(i, c) for i, c in enumerate(centers)]


def segment_companies(startups: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42,
                      max_iter: int = 100, as_of_year: int | None = None) -> DataFrame:
    """k-means segments on the standardized features: best of ``n_init`` starts.

    A fit that has not converged after ``max_iter`` steps goes on until it has. With at
    most ``k`` different companies, each of them is a segment.
    """
    z = standardize_features(startups, as_of_year)
    vectors = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(z) \
        .select("startup_id", "features", vector_to_array("features").alias("x")).persist()
    try:
        # MLlib can't start from few different points; here these are starts themselves.
        few = [list(r.x) for r in vectors.select("x").distinct().limit(10 * k + 1).collect()]
        if len(few) <= k:
            best = 0.0, few or [[0.0] * len(Z_COLUMNS)]
        elif len(few) <= 10 * k:
            best = min(_settled(vectors, Random(seed + i).sample(sorted(few), k))
                       for i in range(n_init))
        else:
            best = None
        for i in range(n_init if best is None else 0):
            model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0,
                           featuresCol="features", predictionCol="fitted").fit(vectors)
            cost = model.summary.trainingCost
            centers = [list(map(float, c)) for c in model.clusterCenters()]
            if model.summary.numIter >= max_iter:
                cost, centers = _settled(vectors, centers)
            if best is None or cost < best[0]:
                best = (cost, centers)
        centers = best[1]
        mapping = _canonical_order(centers)
        renumber = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        labels = F.create_map(*[F.lit(x) for kv in CLUSTER_LABELS.items() for x in kv])
        out = vectors.select(
            "startup_id", F.element_at(renumber, _nearest(centers)).cast("int").alias("cluster_id"))
        return out.select(
            "startup_id", "cluster_id",
            F.coalesce(F.element_at(labels, F.col("cluster_id")),
                       F.concat(F.lit("Segment "), F.col("cluster_id").cast("string")))
            .alias("cluster_label"))
    finally:
        vectors.unpersist()


def _unit_draw(seed: int) -> Column:
    """A reproducible draw in [0, 1) from an MD5 of the seed and the company id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("startup_id").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def failure_probability(startups: DataFrame, seed: int = 42) -> Column:
    """Heuristic failure probability (4 places); needs the largest funding of all rows."""
    largest = startups.select(F.max("total_funding_usd")).scalar()
    status = F.col("operating_status")
    u = _unit_draw(seed)
    formula = F.lit(1.0) - F.col("total_funding_usd").cast("double") / (largest + 1).cast("double")
    formula = F.least(F.greatest(formula, F.lit(FORMULA_RANGE[0])), F.lit(FORMULA_RANGE[1]))
    value = (F.when(status == "closed", F.lit(CLOSED_RANGE[0])
                    + u * (CLOSED_RANGE[1] - CLOSED_RANGE[0]))
             .when(status == "acquired", F.lit(ACQUIRED_RANGE[0])
                   + u * (ACQUIRED_RANGE[1] - ACQUIRED_RANGE[0]))
             .otherwise(formula))
    return F.bround(value, 4)


def failure_risk(startups: DataFrame, seed: int = 42) -> DataFrame:
    return startups.select("startup_id", "operating_status", "total_funding_usd",
                           failure_probability(startups, seed).alias("failure_probability"))


FAILURE_RISK_SQL = """
WITH m AS (SELECT max(total_funding_usd)::DOUBLE AS m FROM startups)
SELECT startup_id, operating_status, total_funding_usd,
       CASE WHEN operating_status = 'closed' THEN NULL
            WHEN operating_status = 'acquired' THEN NULL
            ELSE round(least(greatest(1 - total_funding_usd::DOUBLE / (m.m + 1), 0.10), 0.70), 4) END
         AS failure_probability
FROM startups, m
"""


def risk_tier_column(p: Column) -> Column:
    p = F.coalesce(p, F.lit(0.0))
    return (F.when(p > 0.6, F.lit("HIGH RISK")).when(p > 0.3, F.lit("MEDIUM RISK"))
            .otherwise(F.lit("LOW RISK")))


def risk_tier(startups: DataFrame, seed: int = 42) -> DataFrame:
    r = failure_risk(startups, seed)
    return r.select("startup_id", "failure_probability",
                    risk_tier_column(F.col("failure_probability")).alias("risk_tier"))


def risk_tier_counts(startups: DataFrame, seed: int = 42) -> DataFrame:
    t = risk_tier(startups, seed)
    return t.agg(F.count_if(F.col("risk_tier") == "HIGH RISK").alias("high_count"),
                 F.count_if(F.col("risk_tier") == "MEDIUM RISK").alias("medium_count"),
                 F.count_if(F.col("risk_tier") == "LOW RISK").alias("low_count"),
                 F.count(F.lit(1)).alias("total_count"))


def risk_histogram(startups: DataFrame, bins: int = 20, seed: int = 42) -> DataFrame:
    """Counts of failure probabilities in ``bins`` equal bins on [0, 1], zeros included."""
    p = F.coalesce(failure_probability(startups, seed), F.lit(0.0))
    b = F.least(F.floor(p * bins) + 1, F.lit(bins))
    one = startups.select(b.alias("b")).agg(
        *[F.count_if(F.col("b") == i).alias(f"n{i}") for i in range(1, bins + 1)])
    rows = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit((i - 1) / bins).alias("bin_lower"),
                              F.lit(i / bins).alias("bin_upper"),
                              F.col(f"n{i}").alias("startup_count"))
                     for i in range(1, bins + 1)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def build_predictions(startups: DataFrame, seed: int = 42,
                      as_of_year: int | None = None) -> DataFrame:
    """Per company: model, predicted status, failure probability and segment."""
    segments = segment_companies(startups, as_of_year=as_of_year)
    status = F.col("operating_status")
    base = startups.select(
        "startup_id",
        F.when(status.isin("operating", "closed", "acquired"), status)
        .otherwise(F.lit("operating")).alias("predicted_status"),
        failure_probability(startups, seed).cast("decimal(5,4)").alias("failure_probability"))
    return (base.join(segments, "startup_id", "left")
            .select((F.monotonically_increasing_id() + 1).alias("prediction_id"), "startup_id",
                    F.lit(MODEL_NAME).alias("model_name"),
                    F.lit(MODEL_VERSION).alias("model_version"),
                    "predicted_status", "failure_probability", "cluster_id", "cluster_label",
                    F.current_timestamp().alias("prediction_timestamp")))


def cluster_profiles(startups: DataFrame, predictions: DataFrame) -> DataFrame:
    """Size, mean risk, mean funding and mean rounds per stored segment."""
    j = predictions.select("startup_id", "cluster_id", "cluster_label",
                           "failure_probability").join(
        startups.select("startup_id", "total_funding_usd", "funding_rounds_count"), "startup_id")
    return (j.groupBy("cluster_id", "cluster_label")
            .agg(F.count(F.lit(1)).alias("startup_count"),
                 F.avg(F.col("failure_probability").cast("double")).alias("avg_failure_risk"),
                 F.avg(F.col("total_funding_usd").cast("double")).alias("avg_funding_usd"),
                 F.avg(F.col("funding_rounds_count").cast("double")).alias("avg_rounds"))
            .orderBy("cluster_id"))


def cluster_summary(startups: DataFrame, segments: DataFrame,
                    as_of_year: int | None = None) -> DataFrame:
    """Size and mean funding, rounds and years active per segment label."""
    p = processed_companies(startups, as_of_year)
    j = p.join(segments.select("startup_id", "cluster_label"), "startup_id")
    return (j.groupBy("cluster_label")
            .agg(F.count(F.lit(1)).alias("startup_count"),
                 F.avg(F.col("total_funding_usd").cast("double")).alias("avg_funding_usd"),
                 F.avg(F.col("funding_rounds_count").cast("double")).alias("avg_rounds"),
                 F.avg(F.col("years_active").cast("double")).alias("avg_years_active"))
            .orderBy("cluster_label"))


def risk_ranking(startups: DataFrame, predictions: DataFrame, seed: int = 42) -> DataFrame:
    """All companies by descending failure probability, with tier and segment."""
    base = startups.select("startup_id", "name", "industry", "country", "operating_status",
                           "total_funding_usd",
                           failure_probability(startups, seed).alias("failure_probability"))
    j = base.join(predictions.select("startup_id", "cluster_label"), "startup_id", "left")
    ranked = global_rank(j, [F.desc_nulls_last("failure_probability"),
                             F.desc_nulls_last("total_funding_usd"), F.asc("startup_id")])
    return ranked.select(F.col("rank").alias("risk_rank"), "startup_id", "name", "industry",
                         "country", "operating_status", "cluster_label",
                         F.col("failure_probability").cast("double").alias("failure_probability"),
                         risk_tier_column(F.col("failure_probability")).alias("risk_tier"))


def company_explorer(startups: DataFrame, text_analysis: DataFrame,
                     predictions: DataFrame) -> DataFrame:
    """Every company with profile, funding, sentiment, segment and risk; largest first."""
    ta = text_analysis.select("startup_id", "sentiment_label",
                              F.col("sentiment_score").cast("double").alias("sentiment_score"))
    pr = predictions.select("startup_id", "cluster_label",
                            F.col("failure_probability").cast("double")
                            .alias("failure_probability"))
    j = (startups.select("startup_id", "name", "industry", "sub_industry", "country", "city",
                         "founding_year", "operating_status",
                         F.col("total_funding_usd").cast("double").alias("total_funding_usd"),
                         "funding_rounds_count")
         .join(ta, "startup_id", "left").join(pr, "startup_id", "left"))
    return (j.select("startup_id", "name", "industry", "sub_industry", "country", "city",
                     "founding_year", "operating_status", "total_funding_usd",
                     "funding_rounds_count",
                     F.coalesce(F.col("sentiment_label"), F.lit("neutral")).alias("sentiment_label"),
                     F.coalesce(F.col("sentiment_score"), F.lit(0.0)).alias("sentiment_score"),
                     F.coalesce(F.col("cluster_label"), F.lit("Unclustered")).alias("cluster_label"),
                     F.coalesce(F.col("failure_probability"), F.lit(0.0))
                     .alias("failure_probability"))
            .orderBy(F.desc_nulls_last("total_funding_usd"), F.asc("startup_id")))
