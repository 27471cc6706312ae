"""The companies nearest to each company within its industry.

Companies with the same features are one point, which keeps its smallest ids. Points
are sorted along a curve that fills the space and cut into blocks. The nearest ones in
a point's own block bound how far its peers can be, so only blocks that reach into this
distance are searched. They are found through boxes around blocks of blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.links import NAME_EQUALITY
from fundscope.operators.segments import Z_COLUMNS, standardize_features
from fundscope.operators.stats import global_rank
from fundscope.session import staged

#: Points in a block, and blocks in a block of blocks.
BLOCK = 64

#: Distances are compared after rounding to this many decimals.
DECIMALS = 6

POINT = ["sector", *Z_COLUMNS]


def _sectors(startups: DataFrame) -> DataFrame:
    """The smallest company id of each company's industry, which stands for the industry."""
    named = startups.select("startup_id", F.col("industry").isNull().alias("_none"),
                            F.collate(F.coalesce("industry", F.lit("")), NAME_EQUALITY).alias("_key"))
    first = named.groupBy("_none", "_key").agg(F.min("startup_id").alias("sector"))
    return named.join(first, ["_none", "_key"]).select("startup_id", "sector")


def _curve() -> Column:
    """Place on a curve that keeps near points together: the bits of all features in turn."""
    steps = [F.floor(F.least(F.greatest((F.col(z) + 4) / 8, F.lit(0.0)), F.lit(1.0)) * 1023)
             for z in Z_COLUMNS]
    bits = [F.shiftleft(F.shiftright(q, b).bitwiseAND(F.lit(1)), len(steps) * b + i)
            for i, q in enumerate(steps) for b in range(10)]
    return reduce(Column.bitwiseOR, bits)


def _box(rows: DataFrame, *by: str) -> DataFrame:
    """The range of each feature over the rows of a block."""
    low, high = (("low_", "high_") if f"low_{Z_COLUMNS[0]}" in rows.columns else ("", ""))
    return rows.groupBy(*by).agg(*[f(p + z).alias(q + z) for z in Z_COLUMNS
                                   for f, p, q in ((F.min, low, "low_"), (F.max, high, "high_"))])


def _within_reach() -> Column:
    """Whether a box may hold a point as near as the farthest peer known so far."""
    gaps = [F.greatest(F.col(f"low_{z}") - F.col(z), F.col(z) - F.col(f"high_{z}"), F.lit(0.0))
            for z in Z_COLUMNS]
    return F.sqrt(sum((g * g for g in gaps), F.lit(0.0))) <= F.col("reach") + 2 * 10 ** -DECIMALS


def _nearest(members: Column, count: int) -> Column:
    """The ``count`` nearest companies among a block's points, as (distance, id)."""
    def listed(point: Column) -> Column:
        distance = F.round(F.sqrt(sum(((point[z] - F.col(z)) ** 2 for z in Z_COLUMNS), F.lit(0.0))),
                           DECIMALS)
        return F.transform(point["ids"], lambda i: F.struct(distance.alias("distance"), i.alias("id")))

    return F.slice(F.array_sort(F.flatten(F.transform(members, listed))), 1, count)


def peer_companies(startups: DataFrame, peers: int = 5, as_of_year: int | None = None) -> DataFrame:
    """Up to ``peers`` nearest other companies of the same industry, by standardized features.

    Equal distances go to the smaller id. Industries are equal regardless of case,
    accents and trailing spaces; companies without one form an industry of their own.
    """
    companies = staged(standardize_features(startups, as_of_year).join(_sectors(startups), "startup_id"),
                       "company-features")
    wanted = peers + 1  # a company is its own nearest one
    same = Window.partitionBy(*POINT).orderBy("startup_id")
    points = (companies.withColumn("n", F.row_number().over(same)).where(F.col("n") <= wanted)
              .groupBy(*POINT).agg(F.collect_list("startup_id").alias("ids")))
    ranked = global_rank(points.withColumn("curve", _curve()), [F.asc("sector"), F.asc("curve")])
    points = staged(ranked.withColumn("block", F.floor(F.col("rank") / BLOCK))
                    .withColumn("region", F.floor(F.col("block") / BLOCK)), "company-points")

    place = ["sector", "region", "block"]
    members = staged(points.groupBy(*place).agg(
        F.collect_list(F.struct(*Z_COLUMNS, "ids")).alias("members")), "point-blocks")
    own = points.join(members, place).withColumn("near", _nearest(F.col("members"), wanted)).select(
        "rank", *POINT, F.col("block").alias("home"), "near",
        F.when(F.size("near") == wanted, F.element_at("near", -1)["distance"])
        .otherwise(float("inf")).alias("reach"))
    own = staged(own, "nearest-in-block")
    blocks = _box(points, *place)
    visits = (own.drop("near").join(_box(blocks, "sector", "region"), "sector").where(_within_reach())
              .select("rank", *POINT, "home", "reach", "region")
              .join(blocks, ["sector", "region"]).where(_within_reach() & (F.col("block") != F.col("home")))
              .select("rank", *POINT, "region", "block"))
    others = visits.join(members, place).select("rank", _nearest(F.col("members"), wanted).alias("near"))
    near = (own.select("rank", "near").unionByName(others).groupBy("rank")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, wanted).alias("near")))
    listed = companies.join(points.select("rank", *POINT), POINT).join(near, "rank")
    found = listed.select("startup_id", F.posexplode(F.slice(
        F.filter("near", lambda p: p["id"] != F.col("startup_id")), 1, peers)).alias("i", "peer"))
    return found.select("startup_id", (F.col("i") + 1).alias("peer_rank"),
                        F.col("peer.id").alias("peer_id"), "peer.distance")
