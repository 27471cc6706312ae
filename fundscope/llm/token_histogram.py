"""Token counts of a corpus from one exact histogram of encoded lengths.

Documents are reduced to one row per encoded length. Suffix sums over that small
table answer, for every context limit, how many documents fit, how many tokens
there are in all, and how many remain when longer documents are cut.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.bpe import WORD_PATTERN
from fundscope.llm.common import read_documents, text_ids, tokenizer_file
from fundscope.session import staged

RANKS = "byte_bpe_50k.tiktoken"

#: Lengths are summed within blocks of this many values first, so no task sorts them all.
BLOCK = 256


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """One encoder for each rank file's content and Python process."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def encoded_length(docs: DataFrame, ranks: str, text_col: str = "text",
                   output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have 0.

    ``ranks`` is the path of a rank file of the tiktoken library. Control strings
    in a text count as ordinary text.
    """
    with open(ranks, encoding="ascii") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoding(shared.value)
        for texts in batches:
            yield texts.map(lambda t: len(text_ids(own, t)))

    return docs.withColumn(output, length(F.coalesce(F.col(text_col), F.lit(""))))


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per encoded length with the sums from that length on.

    Columns: ``length``, ``docs``, ``tokens``; ``docs_from`` and ``tokens_from``
    (documents of at least this length, and their tokens); ``share_within``
    (documents of at most this length, as a share); ``total_docs``,
    ``total_tokens``; ``tokens_cut`` (all tokens that remain if every document is
    cut to this length). Lengths must not be null. No documents give no rows.
    """
    counts = staged(lengths.groupBy(F.col(length_col).alias("length"))
                    .agg(F.count("*").alias("docs"))
                    .withColumns({"tokens": F.col("length") * F.col("docs"),
                                  "block": F.floor(F.col("length") / BLOCK)}), "lengths")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_later"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_later")))
    totals = counts.agg(F.sum("docs").alias("total_docs"), F.sum("tokens").alias("total_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    docs_from = F.sum("docs").over(within) + F.col("docs_later")
    tokens_from = F.sum("tokens").over(within) + F.col("tokens_later")
    return (counts.join(blocks, "block").join(F.broadcast(totals))
            .select("length", "docs", "tokens", docs_from.alias("docs_from"),
                    tokens_from.alias("tokens_from"), "total_docs", "total_tokens")
            .withColumn("share_within", 1 - (F.col("docs_from") - F.col("docs"))
                        / F.col("total_docs"))
            .withColumn("tokens_cut", F.col("total_tokens") - F.col("tokens_from")
                        + F.col("length") * F.col("docs_from")))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Answers for any context limits, also those that no document has as its length.

    Returns ``limit``, ``docs_cut`` (longer documents) and ``tokens_kept``.
    """
    asked = F.explode(F.array(*map(F.lit, sorted(set(limits)))).cast("array<bigint>")).alias("limit")
    longer = F.col("length") > F.col("limit")
    return (histogram.select("length", "docs", "tokens", asked).groupBy("limit")
            .agg(F.sum(F.when(longer, F.col("docs")).otherwise(0)).alias("docs_cut"),
                 F.sum(F.when(longer, F.col("limit") * F.col("docs")).otherwise(F.col("tokens")))
                 .alias("tokens_kept")))


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents does not exceed."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("length")).first()[0]


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of all documents."""
    docs = read_documents(spark, root).select("text")
    return length_histogram(encoded_length(docs, tokenizer_file(RANKS)).select("n_tokens"))
