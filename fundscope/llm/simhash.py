"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits agree in at least five
of their eight bytes. Fingerprints are posted in an inverted index under the
values of four byte positions at a time. The fourteen position sets are chosen
so that any three positions are avoided by one of them, so every such pair meets
in some posting. There the shared bytes of each pair are tallied, pairs below
five are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import bounded, join_groups, read_documents, survivors
from fundscope.operators.graph import connected_components
from fundscope.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
MIN_SHARED_BYTES = 8 - MAX_BITS
SEED = 42

#: Any three of the eight positions lie in exactly one of these sets, and the
#: complement of a set is a set.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]

#: Postings with more fingerprints are split by a fifth shared byte. Then at most
#: three bytes are free, which bounds a posting by 2**24 fingerprints for any input.
LARGE_POSTING = 4096


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text, as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is 1 if
    it is set in over half of the shingles' hashes. A text with fewer words than
    a shingle has one shingle of all its words; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8",
                         len(words) - n + 1)
    ones = np.zeros(64, "i8")
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def near(one: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` are within the bit distance of ``one``."""
    differing = others ^ one
    shared = (differing.view("u1").reshape(-1, 8) == 0).sum(axis=1)
    found = shared >= MIN_SHARED_BYTES
    found[found] = np.bitwise_count(differing[found]) <= MAX_BITS
    return found


def posting_links(fingerprints: np.ndarray) -> list[dict]:
    """Links that connect what is connected within one posting: a star for each group.

    A fingerprint is compared with those not reached yet, so a dense group costs
    little more than its size, and the links never outnumber the fingerprints.
    """
    links = []
    rest = np.unique(np.asarray(fingerprints, "i8")).view("u8")
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ = [root]
        while open_ and len(rest):
            found = near(open_.pop(), rest)
            if found.any():
                open_.extend(rest[found])
                links.extend({"a": int(x), "b": int(root.view("i8"))}
                             for x in rest[found].view("i8"))
                rest = rest[~found]
    return links


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within the bit distance.

    ``fingerprints`` is a staged table with one row per ``fingerprint``.
    """
    def masked(positions):
        mask = sum(0xFF << 8 * p for p in positions)
        return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    def post(rows, sets):
        return rows.select("fingerprint", F.inline(F.array(*[
            F.struct(F.lit(sum(1 << p for p in s)).alias("positions"), masked(s).alias("bytes"))
            for s in sets])))

    key = ["positions", "bytes"]
    postings = post(fingerprints, POSITION_SETS)
    sizes = staged(postings.groupBy(*key).count().where("count > 1"), "postings")
    shared = postings.join(bounded(sizes), key)
    usual = shared.where(F.col("count") <= LARGE_POSTING).select("fingerprint", *key)
    large = shared.where(F.col("count") > LARGE_POSTING).select("fingerprint").distinct()
    split = post(large, combinations(range(8), MIN_SHARED_BYTES))

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return groups.map(posting_links)

    return (usual.unionByName(split).groupBy(*key)
            .agg(F.collect_list("fingerprint").alias("group"))
            .where(F.size("group") > 1)
            .select(F.inline(links("group"))))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to.

    Returns one row per input row: the id, ``text_hash`` (which tells rows with a
    repeated id apart), ``fingerprint`` and ``component_id``, the smallest id that
    links of at most three differing bits reach. Null and empty texts have
    fingerprint 0 and are linked like any other. Null ids count as larger than
    all others; a group without any id has a null ``component_id``. An empty input
    gives no rows.
    """
    fingerprint = F.pandas_udf(lambda texts: texts.map(simhash), "bigint")
    rows = staged(docs.select(
        F.col(id_col), F.xxhash64(text_col).alias("text_hash"),
        fingerprint(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("fingerprint")),
        "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"),
                                                      F.count("*").alias("rows")), "distinct")
    labels = staged(connected_components(fingerprint_links(distinct))
                    .withColumnRenamed("vertex", "fingerprint"), "components")
    lowest = (distinct.join(labels, "fingerprint").groupBy("component")
              .agg(F.min("first_id").alias("lowest")))
    groups = staged(distinct.join(labels.join(lowest, "component"), "fingerprint", "left")
                    .select("fingerprint", "rows",
                            F.coalesce("lowest", "first_id").alias("component_id")), "groups")
    return (join_groups(rows, groups, "fingerprint", "rows")
            .select(id_col, "text_hash", "fingerprint", "component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows that share the id and the text count as one; rows that share only the id
    all stay if that id does.
    """
    found = staged(near_copies(docs, id_col, text_col).select(
        id_col, "text_hash", F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept")), "near")
    return survivors(docs, found, **{id_col: F.col(id_col), "text_hash": F.xxhash64(text_col)})


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
