"""Graphs of companies and investors: connected groups and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.session import staged

#: Chance that influence moves on to a partner instead of starting anew.
DAMPING = 0.85

#: Iterations stop once no value changes by more than this part of it.
TOLERANCE = 1e-5


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with the smallest vertex that it can reach.

    ``links`` has columns ``a`` and ``b`` in any direction. Returns ``vertex`` and
    ``component``. Each round hangs all larger neighbours of a vertex on its
    smallest neighbour, then all smaller ones, so a chain shrinks by a factor a
    round and stars remain at the end. Rounds are staged in shared storage.
    """
    edges = staged(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _fingerprint(edges)
    while True:
        lowest = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .groupBy("a").agg(F.min("b").alias("low"))
                  .select(F.col("a").alias("b"), F.least("a", "low").alias("low")))
        large = edges.join(lowest, "b").select("a", F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), "low")
                 .unionByName(lowest))
        edges = staged(small.select("a", F.col("low").alias("b")).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
                         .distinct()))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())


def investor_influence(links: DataFrame) -> DataFrame:
    """Influence of each investor among those who back the same rounds.

    Two investors are partners if both are linked to a round; their weight is the
    number of such rounds. Influence starts evenly, and each investor passes 85 %
    of it on to its partners in proportion to their weights. Returns, per investor
    with a partner, ``partner_count``, ``top_partner_id`` (largest weight, then
    smallest id) and ``influence``; all influences sum to 1.

    A round collects what its investors pass on and hands each of them the sum less
    its own part, so an iteration reads each link once, whatever a round's size.
    Chebyshev steps need about a third of the iterations that plain ones do.
    """
    seats = links.where("round_id IS NOT NULL AND investor_id IS NOT NULL").select(
        "investor_id", "round_id").distinct()
    teams = staged(seats.groupBy("round_id").agg(F.array_sort(F.collect_set("investor_id"))
                                                 .alias("team"))
                   .where(F.size("team") > 1).groupBy("team").agg(F.count("*").alias("rounds"))
                   .withColumn("team_id", F.monotonically_increasing_id()), "teams")
    members = staged(teams.select("team_id", "rounds", (F.size("team") - 1).alias("others"),
                                  F.explode("team").alias("investor_id")), "team-members")
    weights = staged(members.groupBy("investor_id").agg(
        F.sum("rounds").alias("seats"), F.sum(F.col("rounds") * F.col("others")).alias("weight")),
        "investor-weights")
    count, total = weights.agg(F.count("*"), F.sum("weight")).first()
    start = (1 - DAMPING) / max(count, 1)
    state = weights.select("*", (F.col("weight") / (total or 1)).alias("now"),
                           F.lit(0.0).alias("before"))
    factor = 1.0
    while True:
        passed = (members.join(state.select("investor_id", (F.col("now") / F.col("weight"))
                                            .alias("part")), "investor_id")
                  .groupBy("team_id").agg(F.sum("part").alias("pool")))
        received = (members.join(passed, "team_id").groupBy("investor_id")
                    .agg(F.sum(F.col("rounds") * F.col("pool")).alias("received")))
        step = start + DAMPING * (F.col("received") - F.col("seats") * F.col("now") / F.col("weight"))
        state = staged(state.join(received, "investor_id").select(
            "investor_id", "seats", "weight",
            (F.lit(factor) * (step - F.col("before")) + F.col("before")).alias("now"),
            F.col("now").alias("before")), "influence")
        change = state.agg(F.max(F.abs(F.col("now") - F.col("before")) / F.col("now"))).first()[0]
        if not change or change < TOLERANCE:
            break
        factor = 1 / (1 - DAMPING ** 2 * factor / (2 if factor == 1 else 4))
    pairs = (teams.select("rounds", F.explode("team").alias("investor_id"), "team")
             .select("investor_id", F.explode("team").alias("partner"), "rounds")
             .where("investor_id != partner")
             .groupBy("investor_id", "partner").agg(F.sum("rounds").alias("shared")))
    partners = pairs.groupBy("investor_id").agg(
        F.count("*").alias("partner_count"),
        F.min(F.struct((-F.col("shared")).alias("order"), "partner")).getField("partner")
        .alias("top_partner_id"))
    return partners.join(state, "investor_id").select(
        "investor_id", "partner_count", "top_partner_id", F.col("now").alias("influence"))
