"""Finding benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and each window
is a set of short word shingles. Shingles are ordered by how often the documents
hold them. A document that contains a window contains all its shingles, so one
necessary shingle, the rarest, is enough to find the places to look at. Bounds
on position and length drop places where the window would not fit, and the words
themselves confirm the rest.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import MAX_BROADCAST_ROWS, anti_join, bounded, read_documents
from fundscope.session import staged

WINDOW_WORDS = 10

#: Words of a text whose shingles are looked up together.
SEGMENT_WORDS = 250
SHINGLE_WORDS = 5

#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a text with their case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def shingle_hash(start: str, size: int) -> str:
    """SQL for the hash of ``size`` words from the 0-based ``start``, A-Z and a-z being equal."""
    return "xxhash64(" + ", ".join(f"get(folded, {start} + {k})" for k in range(size)) + ")"


def item_windows(items: DataFrame, window_words: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words), ``n`` and ``items``.

    An item with fewer words than a window, but not none, is one window.
    """
    words = items.select(F.col(item_col).alias("item"),
                         words_of(ascii_lower(F.col(text_col))).alias("words"))
    return (words.where("size(words) > 0")
            .select("item", F.expr("explode(transform(sequence(0, greatest(size(words) - "
                                   f"{window_words}, 0)), i -> slice(words, i + 1, "
                                   f"{window_words})))").alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .withColumn("n", F.size("window")))


def find_leaks(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    Returns one row per input row: the id, ``text_hash`` (which tells rows with a
    repeated id apart), ``n_words``, ``n_hit`` (words inside any occurrence of any
    window) and ``items`` (ids of the items with an occurring window, sorted as
    strings). Null and empty texts have no words. Items without words, or an empty
    benchmark, match nothing. Repeated documents and items are all reported.
    """
    windows = staged(item_windows(items, window_words, item_col, item_text_col)
                     .withColumn("window_id", F.monotonically_increasing_id()), "windows")
    sizes = sorted({min(r.n, SHINGLE_WORDS) for r in windows.select("n").distinct().collect()})
    texts = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         words_of(F.col(text_col)).alias("words"))
             .withColumn("row", F.monotonically_increasing_id()))
    found, counts = None, None
    for size in sizes or [SHINGLE_WORDS]:
        own = windows.where(F.least("n", F.lit(SHINGLE_WORDS)) == size)
        places = _places(texts, own, size, window_words)
        counts = counts if counts is not None else places.where("counted")
        hits = _verified(places.where("known"), own, size, window_words)
        found = hits if found is None else found.unionByName(hits)
    covered = found.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n_hit = F.expr("aggregate(spans, struct(0 AS hit, 0 AS upto), (s, x) -> struct("
                   "s.hit + greatest(x.stop - greatest(x.start, s.upto), 0) AS hit, "
                   "greatest(s.upto, x.stop) AS upto), s -> s.hit)")
    return (counts.join(covered, "row", "left")
            .select(F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("bigint"),
                    F.coalesce(n_hit, F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _places(texts: DataFrame, windows: DataFrame, size: int, window_words: int) -> DataFrame:
    """Places of documents where a benchmark shingle starts, and one ``counted`` row per document.

    One scan of the documents serves the counts of all shingles, the search and
    the number of words. The benchmark's shingles are broadcast in blocks of
    bounded size; a benchmark beyond one block takes more scans.
    """
    vocabulary = staged(_window_shingles(windows, size).select("shingle").distinct(), "shingles")
    blocks = max(1, math.ceil(vocabulary.count() / MAX_BROADCAST_ROWS))
    before = window_words - size
    # Every shingle row carries words for its context, so long texts are cut first. A
    # segment has the words around its places, from ``first`` on.
    last = f"greatest(size(words) - {size}, 0)"
    segments = texts.select("row", "id", "text_hash", F.size("words").alias("n_words"), F.expr(
        f"inline(transform(sequence(0, {last}, {SEGMENT_WORDS}), s -> struct(s AS start, "
        f"least({SEGMENT_WORDS - 1}, {last} - s) AS upto, greatest(s - {before}, 0) AS first, "
        f"slice(words, greatest(s - {before}, 0) + 1, {SEGMENT_WORDS + before + window_words}) "
        "AS words)))"))
    shingled = (segments.withColumns({"folded": F.transform("words", F.lower),
                                       "skip": F.col("start") - F.col("first")})
                .select("row", "id", "text_hash", "words", "n_words", "start", "first", F.posexplode(
                    F.expr("transform(sequence(0, upto), i -> "
                           f"{shingle_hash('i + skip', size)})")).alias("step", "shingle"))
                .withColumn("place", F.col("start") + F.col("step")))
    out = None
    for block in range(blocks):
        part = vocabulary.where(F.pmod("shingle", F.lit(blocks)) == block)
        rows = (shingled.join(F.broadcast(part.withColumn("known", F.lit(True))), "shingle", "left")
                .where("known" if block else "known or place = 0")
                .select("row", "id", "text_hash", "n_words", "place", "shingle",
                        F.coalesce("known", F.lit(False)).alias("known"),
                        ((F.col("place") == 0) & F.lit(block == 0)).alias("counted"),
                        F.when(F.col("known"), F.slice(
                            "words", F.greatest(F.col("place") - before, F.lit(0)) - F.col("first") + 1,
                            before + window_words)).alias("context")))
        out = rows if out is None else out.unionByName(rows)
    return staged(out, "places")


def _window_shingles(windows: DataFrame, size: int) -> DataFrame:
    """Every shingle of every window, with its offset."""
    return (windows.withColumn("folded", F.transform("window", F.lower))
            .select("window_id", F.posexplode(F.expr(
                f"transform(sequence(0, n - {size}), i -> {shingle_hash('i', size)})"))
                .alias("offset", "shingle")))


def _verified(places: DataFrame, windows: DataFrame, size: int, window_words: int) -> DataFrame:
    """Spans of documents (``row``, ``start``, ``stop``) that equal a window, with its items."""
    frequency = places.groupBy("shingle").count()
    rarest = (_window_shingles(windows, size).join(frequency, "shingle")
              .groupBy("window_id").agg(F.count("*").alias("present"),
                                        F.min(F.struct("count", "shingle", "offset")).alias("first")))
    # A window with a shingle that no document holds occurs nowhere.
    prefixes = (windows.join(rarest, "window_id").where(f"present = n - {size} + 1")
                .select("first.shingle", "first.offset", "n", "window",
                        F.transform("items", lambda x: x.cast("string")).alias("items"))
                .groupBy("shingle").agg(F.collect_list(F.struct("offset", "n", "window", "items"))
                                        .alias("windows")))
    before = window_words - size
    matches = (places.withColumn("context", F.transform("context", ascii_lower))
               .withColumn("context_start", F.greatest(F.col("place") - before, F.lit(0)))
               .join(bounded(staged(prefixes, "prefixes")), "shingle")
               .select("row", "place", F.expr(
                   "filter(windows, w -> place >= w.offset AND place - w.offset + w.n <= n_words AND "
                   "slice(context, place - w.offset - context_start + 1, w.n) = w.window)")
                   .alias("windows"))
               .where("size(windows) > 0")
               .select("row", "place", F.inline("windows")))
    return matches.select("row", (F.col("place") - F.col("offset")).alias("start"),
                          (F.col("place") - F.col("offset") + F.col("n")).alias("stop"), "items")


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents without a passage of the benchmark, with all their columns."""
    found = staged(find_leaks(docs, items, id_col=id_col, text_col=text_col)
                   .where("n_hit > 0").select(id_col, "text_hash"), "leaks")
    return anti_join(docs, found, **{id_col: F.col(id_col), "text_hash": F.xxhash64(text_col)})


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_leaks(read_documents(spark, root), read_documents(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
