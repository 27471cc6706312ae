"""Text mining, segmentation, risk and pattern-mining jobs over a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import graph, outcomes, patterns, peers, segments, text
from fundscope.session import staged
from fundscope.sources.sinks import replace_table
from fundscope.sources.tables import read_table

log = logging.getLogger(__name__)


def _startups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "startups")


def sentiment(spark: SparkSession, root: str) -> DataFrame:
    return text.sentiment(_startups(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return text.sentiment_distribution(_startups(spark, root))


def sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return text.sentiment_share(_startups(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return text.tfidf_weights(_startups(spark, root))


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return text.top_keywords(_startups(spark, root))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return text.word_frequencies(_startups(spark, root))


def build_text_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the derived table; ``out`` is replaced in full."""
    built = text.build_text_analysis(_startups(spark, root))
    return replace_table(built, out) if out else built


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.standardize_features(_startups(spark, root))


def segment_companies(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_companies(_startups(spark, root))


def build_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the derived table; ``out`` is replaced in full."""
    built = segments.build_predictions(_startups(spark, root))
    return replace_table(built, out) if out else built


def failure_risk(spark: SparkSession, root: str) -> DataFrame:
    return segments.failure_risk(_startups(spark, root))


def risk_tier(spark: SparkSession, root: str) -> DataFrame:
    return segments.risk_tier(_startups(spark, root))


def risk_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return segments.risk_tier_counts(_startups(spark, root))


def risk_histogram(spark: SparkSession, root: str) -> DataFrame:
    return segments.risk_histogram(_startups(spark, root))


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    s = _startups(spark, root)
    return segments.cluster_profiles(s, segments.build_predictions(s))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _startups(spark, root)
    return segments.cluster_summary(s, segments.segment_companies(s))


def risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    s = _startups(spark, root)
    return segments.risk_ranking(s, segments.build_predictions(s))


def company_explorer(spark: SparkSession, root: str) -> DataFrame:
    s = _startups(spark, root)
    return segments.company_explorer(s, text.build_text_analysis(s),
                                     segments.build_predictions(s))


def _market(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _startups(spark, root), read_table(spark, root, "funding_rounds")


def market_transactions(spark: SparkSession, root: str) -> DataFrame:
    return patterns.market_transactions(*_market(spark, root))


def market_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return patterns.market_itemsets(*_market(spark, root))


def market_rules(spark: SparkSession, root: str) -> DataFrame:
    return patterns.market_rules(*_market(spark, root))


def rule_summary(spark: SparkSession, root: str) -> DataFrame:
    return patterns.rule_summary(patterns.market_rules(*_market(spark, root)))


def top_market_rules(spark: SparkSession, root: str) -> DataFrame:
    return patterns.top_rules(patterns.market_rules(*_market(spark, root)))


def investor_baskets(spark: SparkSession, root: str) -> DataFrame:
    return patterns.investor_baskets(read_table(spark, root, "startup_investors"),
                                     read_table(spark, root, "investors"))


def syndicate_rules(spark: SparkSession, root: str) -> DataFrame:
    return patterns.syndicate_rules(read_table(spark, root, "startup_investors"),
                                    read_table(spark, root, "investors"))


def syndicates_by_type(spark: SparkSession, root: str) -> DataFrame:
    return patterns.syndicates_by_type(read_table(spark, root, "startup_investors"),
                                       read_table(spark, root, "investors"),
                                       read_table(spark, root, "funding_rounds"))


def investor_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of each investor in the network of those who back the same rounds."""
    return graph.investor_influence(read_table(spark, root, "startup_investors"))


def train_outcome_model(spark: SparkSession, root: str,
                        quality_path: str | None = None) -> DataFrame:
    """Failure probability of every company, learned from those whose end is known.

    The share of test pairs in order is logged, and written to ``quality_path`` if given.
    """
    scored = staged(outcomes.train_outcome_model(
        _startups(spark, root), read_table(spark, root, "funding_rounds"),
        read_table(spark, root, "startup_investors")), "outcomes")
    quality = outcomes.ordered_share(scored)
    log.info("share of test pairs in order: %s", quality)
    if quality_path:
        replace_table(spark.createDataFrame([(quality,)], "ordered_share double"), quality_path)
    return scored


def peer_companies(spark: SparkSession, root: str) -> DataFrame:
    return peers.peer_companies(_startups(spark, root))
