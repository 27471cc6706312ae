"""Prepares a document collection for language-model training, stage by stage.

Every stage works on all documents that its predecessor kept. Their result is
written to the shared checkpoint folder and read again, so a lost executor costs
at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from fundscope.llm.common import read_documents
from fundscope.session import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model of this collection doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.corpus_model(spark, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index_path(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_documents(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    return bpe.round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
