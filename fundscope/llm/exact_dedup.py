"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch of
documents is reduced to one row per digest, a sort-merge anti-join finds the
digests that the index does not hold yet, and only those are appended. Reading
the index never shuffles it, so a new batch costs in proportion to the batch.
"""

from __future__ import annotations

import math
import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import join_groups, read_documents, survivors
from fundscope.session import checkpoint_dir, staged

#: Digests that one bucket of a new index is sized for.
ROWS_PER_BUCKET = 2_000_000


def text_digest(text: str) -> Column:
    """SHA-256 of the UTF-8 text in 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def open_index(spark: SparkSession, path: str, id_type: str, rows: int) -> tuple[str, int]:
    """Register the index at ``path`` in the catalog, creating it if there is none.

    Returns the table name and its number of buckets. That number is fixed when
    the index is created, for ``rows`` digests, and kept beside the table.
    """
    try:
        buckets = spark.read.parquet(f"{path}/settings").first().buckets
    except AnalysisException:
        buckets = max(16, math.ceil(rows / ROWS_PER_BUCKET))
        (spark.range(1).select(F.lit(buckets).alias("buckets"))
         .write.parquet(f"{path}/settings"))
    name = f"digest_index_{zlib.crc32(path.encode()):08x}"
    location = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    return name, buckets


def find_copies(docs: DataFrame, index_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Decide for each document whether it stays, and add new texts to the index.

    Returns one row per input row: the id, ``digest``, ``keep_id`` (the id of the
    row that stays), ``group_size`` (rows of this batch with that text) and
    ``kept``. Of equal texts in a batch the largest id stays; a text that the
    index already holds keeps the id it was stored with, so running a batch again
    gives the same decisions. Null and empty texts are equal. A null id stays
    only if no row with that text has an id. Rows that repeat both id and text
    carry the same decision. An empty input gives no rows.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(F.col(id_col), text_digest(text_col).alias("digest")), "digests")
    batch = rows.groupBy("digest").agg(F.max(id_col).alias("keep_id"),
                                       F.count("*").alias("group_size"))
    index, buckets = open_index(spark, index_path, docs.schema[id_col].dataType.simpleString(),
                                rows.count())
    stored = spark.table(index)
    fresh = batch.join(stored.hint("merge"), "digest", "left_anti")
    (fresh.select("digest", "keep_id").repartition(buckets, "digest")
     .write.insertInto(index))
    groups = staged(batch.drop("keep_id").join(spark.table(index).hint("merge"), "digest"),
                    "digest-groups")
    return (join_groups(rows, groups, "digest", "group_size")
            .select(id_col, "digest", "keep_id", "group_size",
                    F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept")))


def new_index_path(spark: SparkSession) -> str:
    """A folder for an index that serves one run."""
    return f"{checkpoint_dir(spark)}/digest-index-{uuid.uuid4().hex}"


def drop_copies(docs: DataFrame, index_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns, one row per distinct text."""
    found = staged(find_copies(docs, index_path, id_col, text_col), "copies")
    return survivors(docs, found, **{id_col: F.col(id_col), "digest": text_digest(text_col)})


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents: which row stays for each text, and its digest."""
    found = find_copies(read_documents(spark, root), new_index_path(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
