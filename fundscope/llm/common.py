"""Joins and staging that the text operators share."""

from __future__ import annotations

import os

import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A join side of at most this many slim rows (a key and a few numbers) is broadcast.
MAX_BROADCAST_ROWS = 500_000

#: A group is hot when it holds over this share of all rows, so hot groups stay below 1 / share.
HOT_SHARE = 0.001


#: Runs of white space that the pattern of the tiktoken library can't take.
LONG_BLANKS = regex.compile(r"\s{100000,}")


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Scan one text table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text, control strings being ordinary text, for white space of any length.

    The library's pattern makes one word of a run of white space, but for a last
    character that something follows. Very long runs are cut off that way here.
    """
    ids, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start:run.start()])
        ids += encoding._encode_single_piece(text[run.start():stop])
        start = stop
    return ids + encoding.encode_ordinary(text[start:])


def text_sample(labelled: DataFrame, text_col: str, label_col: str, texts: int,
                hash_col: str | None = None) -> DataFrame:
    """About ``texts`` distinct texts with their labels, chosen by hash, or all if there are fewer.

    Copies of a text count once, so a text that is copied often doesn't fill the sample.
    If the rows come from a join, ``hash_col`` should name the ``xxhash64`` of the text,
    taken before it; then only texts of the sample pass through the join.
    """
    digest = F.col(hash_col) if hash_col else F.xxhash64(text_col)
    distinct = labelled.agg(F.approx_count_distinct(digest)).first()[0]
    if distinct > texts:
        labelled = labelled.where(digest < int(texts / distinct * 2 ** 64) - 2 ** 63)
    return labelled.select(text_col, label_col).distinct()


def bounded(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it was counted to be small, else as it is.

    Larger sides then take part in an ordinary shuffled join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Attach each group's columns to its rows, whatever share of the rows one group holds.

    ``groups`` has one row per value of ``key`` with its number of rows in
    ``size``. Groups above ``HOT_SHARE`` of all rows number fewer than
    ``1 / HOT_SHARE``, so they are broadcast and their rows never move; all
    others meet in a shuffled join. Both inputs are read twice and should be
    staged tables. Keys must not be null.
    """
    least = rows.count() * HOT_SHARE
    hot = groups.where(F.col(size) > least)
    usual = groups.where(F.col(size) <= least)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti")
                         .join(usual.hint("merge"), key)))


def anti_join(docs: DataFrame, dropped: DataFrame, **keys: Column) -> DataFrame:
    """The rows of ``docs`` whose keys are not in ``dropped``; null keys are equal.

    ``keys`` maps column names of ``dropped`` to expressions over ``docs``.
    """
    renamed = dropped.select(*[F.col(k).alias(f"__drop_{k}") for k in keys])
    match = F.lit(True)
    for name, value in keys.items():
        match = match & value.eqNullSafe(F.col(f"__drop_{name}"))
    return docs.join(bounded(renamed), match, "left_anti")


def single_rows(docs: DataFrame, repeated: DataFrame, **keys: Column) -> DataFrame:
    """Keep one of the rows that agree in all ``keys``; ``repeated`` lists such key values.

    Only rows listed there are shuffled; usually there are none.
    """
    if repeated.isEmpty():
        return docs
    names = [f"__key_{k}" for k in keys]
    keyed = docs.withColumns({f"__key_{k}": v for k, v in keys.items()})
    listed = repeated.select(*[F.col(k).alias(f"__drop_{k}") for k in keys])
    match = F.lit(True)
    for k in keys:
        match = match & F.col(f"__key_{k}").eqNullSafe(F.col(f"__drop_{k}"))
    side = bounded(listed)
    return (keyed.join(side, match, "left_anti")
            .unionByName(keyed.join(side, match, "left_semi").dropDuplicates(names))
            .drop(*names))


def survivors(docs: DataFrame, decisions: DataFrame, **keys: Column) -> DataFrame:
    """The documents whose decision is ``kept``, one row where several agree in all keys.

    ``decisions`` holds a row per document with the key columns and ``kept``; it
    is read more than once and should be a staged table.
    """
    again = decisions.where("kept").groupBy(*keys).count().where("count > 1")
    return single_rows(anti_join(docs, decisions.where("not kept"), **keys), again, **keys)
