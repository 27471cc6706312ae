"""Near copies among embedding vectors, by a range join in subspaces.

Two unit vectors of cosine c lie at the squared distance 2 - 2c. After a rotation
the dimensions are cut into blocks, and each block gets a share of that distance in
proportion to its width. Vectors within the whole distance are within the share in
at least one block, so a range join of every block finds all pairs, and each pair is
verified in full where it is first found. Tasks return counts and connecting links,
never all pairs.

For the range join, the first axes of a block are cut in two halves each, which
gives cells. A vector also visits the cells that its range reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import bounded, join_groups, read_documents
from fundscope.operators.graph import connected_components
from fundscope.session import staged

MIN_COSINE = 0.98
BLOCKS = 4

#: Rows of a cell that one task compares with as many others; larger cells are split.
TILE = 4096

#: Rounding of squared distances, as a part of the allowed one.
SLACK = 1e-9

#: Rows of a tile that are compared with all others at a time.
SLICE = 256

CELL = ["label", "dimensions", "block", "cell"]


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads any difference over all blocks."""
    normal = np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
    return np.linalg.qr(normal)[0]


def blocks(dimensions: int, distance: float) -> list[tuple[slice, float]]:
    """The dimensions of each block and its share of the squared ``distance``."""
    parts = np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))
    return [(slice(p[0], p[-1] + 1), distance * (1 + SLACK) * len(p) / dimensions) for p in parts]


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, without overflow for very large or small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def reached_cells(points: np.ndarray, axes: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every visit; the first ``len(points)`` are the rows' own cells."""
    axes = min(axes, points.shape[1])
    row = np.arange(len(points))
    cell = ((points[:, :axes] > 0) << np.arange(axes)).sum(axis=1)
    left = np.full(len(points), share * (1 + SLACK))
    for axis in range(axes):
        rest = left - points[row, axis] ** 2
        over = rest >= 0
        row, cell, left = (np.r_[row, row[over]], np.r_[cell, cell[over] ^ (1 << axis)],
                           np.r_[left, rest[over]])
    return row, cell


def visits(distinct: DataFrame, distance: float, axes: int, with_vector: bool) -> DataFrame:
    """A row for each cell that a vector lives in (``home``) or reaches, in every block."""
    columns = ["rep", "copies", "label"] + ["vector"] * with_vector

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                points = units(numbers(part.column("vector"), size)) @ rotation(size)
                for block, (span, share) in enumerate(blocks(size, distance)):
                    row, cell = reached_cells(points[:, span], axes, share)
                    for start in range(0, len(row), TILE):
                        r = row[start:start + TILE]
                        yield pa.RecordBatch.from_arrays(
                            [*part.select(columns).take(pa.array(r)).columns,
                             pa.array(np.full(len(r), size), pa.int32()),
                             pa.array(np.full(len(r), block), pa.int32()),
                             pa.array(cell[start:start + TILE], pa.int32()),
                             pa.array(np.arange(start, start + len(r)) < part.num_rows)],
                            [*columns, "dimensions", "block", "cell", "home"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    return distinct.select("rep", "copies", "label", "vector").mapInArrow(
        run, schema + ", dimensions int, block int, cell int, home boolean")


def numbers(column: pa.Array, dimensions: int) -> np.ndarray:
    return (column.flatten().to_numpy(zero_copy_only=False).astype("f8")
            .reshape(-1, dimensions))


def merged(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` after joining the groups of each pair; a group is named by its least row."""
    while True:
        one, other = groups[a], groups[b]
        if (one == other).all():
            return groups
        target = np.arange(len(groups))
        np.minimum.at(target, np.maximum(one, other), np.minimum(one, other))
        groups = target[groups]


def tile_links(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links of the tile's own rows: their number, and a root that connects what is linked."""
    size, block = rows["dimensions"][0].as_py(), rows["block"][0].as_py()
    vectors = units(numbers(rows["vector"].combine_chunks(), size))
    points = vectors @ rotation(size)
    copies = rows["copies"].to_numpy()
    own, others = (np.flatnonzero(rows[c].to_numpy()) for c in ("seeks", "found"))
    groups, links = np.arange(len(points)), np.zeros(len(points), "i8")
    for start in range(0, len(own), SLICE):
        mine = own[start:start + SLICE]
        near = mine[:, None] != others
        for number, (span, share) in enumerate(blocks(size, 2 - 2 * min_cosine)[:block + 1]):
            a, b = points[mine, span], points[others, span]
            within = ((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T) <= share
            # A pair that an earlier block finds was counted there.
            near &= within if number == block else ~within
        i, j = np.nonzero(near)
        for at in range(0, len(i), TILE * 4):
            a, b = mine[i[at:at + TILE * 4]], others[j[at:at + TILE * 4]]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            groups = merged(groups, a, b)
    rep = rows["rep"].to_numpy()
    some = (links > 0) | (groups != np.arange(len(groups)))
    return pa.table({"rep": rep[some], "links": links[some], "root": rep[groups[some]]})


def range_join(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``rep``, ``links`` and ``root`` as found in each tile of each block.

    ``distinct`` is a staged table of distinct vectors. Cells become smaller as
    the largest label grows; a cell that is crowded all the same is compared in
    tiles of a bounded number of rows.
    """
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    axes = min(16, max(2, ceil(log2(largest / TILE + 1))))
    distance = 2 - 2 * min_cosine
    crowded = staged(visits(distinct, distance, axes, False).groupBy(*CELL).count()
                     .where(F.col("count") > TILE)
                     .select(*CELL, F.ceil(F.col("count") / TILE).alias("parts")), "crowded")
    part = F.pmod(F.xxhash64("rep"), F.col("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    seeking = F.transform(every, lambda k: F.struct(part.alias("mine"), k.alias("other")))
    found = F.transform(every, lambda k: F.struct(k.alias("mine"), part.alias("other")))
    tiles = (visits(distinct, distance, axes, True).join(bounded(crowded), CELL, "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("*", F.explode(F.when(F.col("home"), F.array_union(found, seeking))
                                    .otherwise(found)).alias("tile"))
             .select("rep", "copies", "vector", *CELL, "tile",
                     (F.col("home") & (F.col("tile.mine") == part)).alias("seeks"),
                     (F.col("tile.other") == part).alias("found")))
    return tiles.groupBy(*CELL, "tile").applyInArrow(
        lambda rows: tile_links(rows, min_cosine), "rep bigint, links bigint, root bigint")


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Number of near copies of every vector, and the group that links connect.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``min_cosine``. Returns one row per input row: the id, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that links reach) and
    ``kept``, true for the row with that id. Rows with a null label, and vectors
    that are null, empty, all zero or hold null, NaN or infinity, have no links.
    Vectors of unequal length aren't linked. Equal vectors are compared once and
    counted as often as they occur, so rows that repeat an id are linked.
    Null ids name a group only if it has no other. Other columns are ignored, and
    an empty input gives no rows.
    """
    vector, label = F.col(vector_col), F.col(label_col)
    usable = (label.isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x.cast("double")) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    key = F.when(usable, F.concat_ws(":", label.cast("string"), F.xxhash64(vector),
                                     F.xxhash64(F.lit(1), vector)))
    keyed = staged(rows.select(F.col(id_col).alias("id"), key.alias("key")), "vector-keys")
    distinct = staged(
        rows.select(F.col(id_col).alias("id"), key.alias("key"), label.alias("label"),
                    vector.alias("vector")).where("key is not null")
        .groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"),
                            F.any_value("label").alias("label"),
                            F.any_value("vector").alias("vector"))
        .withColumn("rep", F.monotonically_increasing_id()), "distinct-vectors")
    found = staged(range_join(distinct, min_cosine), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = staged(connected_components(found.select(F.col("rep").alias("a"),
                                                     F.col("root").alias("b")))
                   .select(F.col("vertex").alias("rep"), "component"), "vector-components")
    members = distinct.select("rep", "key", "copies", "first_id")
    lowest = (members.join(parts, "rep").groupBy("component")
              .agg(F.min("first_id").alias("lowest")))
    groups = staged(members.join(links, "rep", "left")
                    .join(parts.join(lowest, "component"), "rep", "left")
                    .select("key", "copies",
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("lowest", "first_id").alias("component_id")),
                    "vector-groups")
    linked = join_groups(keyed.where("key is not null"), groups, "key", "copies").select(
        "id", "n_links", "component_id")
    alone = keyed.where("key is null").select("id", F.lit(0).cast("bigint").alias("n_links"),
                                              F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings, label by label."""
    return similar_vectors(read_documents(spark, root, "embeddings"))
