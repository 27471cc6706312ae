"""Clusters of vectors around integer centroids, found with a vantage-point tree.

A tree over the centroids is built anew in each round and sent to the tasks. Each
vector searches it best-first and leaves out the branches that can't hold a centroid
as near as the best one so far. Tasks return one sum per cluster, so a round moves
little more than the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.common import read_documents
from fundscope.session import staged

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64

#: Centroids that a leaf of the tree compares one by one.
LEAF = 4

#: Vectors times tree nodes that a search keeps bounds for at a time.
SEARCH_CELLS = 2_000_000

#: Rounding of a distance relative to its size; bounds are loosened by more than it.
SLACK = 1e-12


class VantageTree:
    """Finds the nearest of some integer centroids; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[tuple] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        """Add the subtree of ``members``; returns its node number."""
        here = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append((members,))
            return here
        self.nodes.append(())
        points = self.centroids[members]
        vantage = members[np.argmax(squared(points, points.sum(axis=0) // len(points)))]
        reach = np.sqrt(squared(points, self.centroids[vantage]))
        order = np.argsort(reach, kind="stable")
        halves = np.array_split(order, 2)
        self.nodes[here] = (vantage, [(self._grow(np.sort(members[h])), reach[h].min(),
                                       reach[h].max()) for h in halves])
        return here

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and exact squared distance of the nearest centroid of each vector."""
        step = max(1, SEARCH_CELLS // len(self.nodes))
        found = [self._search(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo("i8").max)
        number = np.full(len(vectors), len(self.centroids))
        # The least distance that each node still to be visited may offer each vector.
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = least[rows].argmin(axis=1)
            bound = least[rows, node]
            # A branch at exactly the best distance may hold a tie, so it is visited.
            open_ = bound <= np.sqrt(best[rows])
            rows, node, bound = rows[open_], node[open_], bound[open_]
            least[rows, node] = np.inf
            for n in np.unique(node):
                at = node == n
                self._visit(self.nodes[n], vectors, rows[at], bound[at], best, number, least)
        return number, best

    def _visit(self, node, vectors, rows, bound, best, number, least) -> None:
        if len(node) == 1:
            for c in node[0]:
                distance = squared(vectors[rows], self.centroids[c])
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
                best[rows[nearer]], number[rows[nearer]] = distance[nearer], c
            return
        vantage, halves = node
        distance = np.sqrt(squared(vectors[rows], self.centroids[vantage]))
        for child, low, high in halves:
            gap = np.maximum(low - distance, distance - high) - SLACK * (distance + high)
            least[rows, child] = np.maximum(bound, gap)


def squared(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points from one point."""
    difference = points - point
    return np.einsum("ij,ij->i", difference, difference)


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int,
                    scale: int) -> DataFrame:
    """``id`` and ``vector`` (whole numbers, rounded down) of the rows that can be measured."""
    largest = isqrt((2 ** 63 - 1) // dimensions) // 2
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double") * scale) < largest))
    return (rows.where((F.size(vector_col) == dimensions) & usable)
            .select(F.col(id_col).alias("id"), vector.alias("vector")))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The vectors whose numbered ids have the smallest digests; null ids come last."""
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r.vector for r in chosen], "i8")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean, rounded down, of each centroid's vectors; centroids without any stay."""
    tree, dimensions = VantageTree(centroids), centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(tree.centroids), dimensions + 1), "i8")
        for batch in batches:
            points = matrix(batch.column("vector"), dimensions)
            if len(points):
                number, _ = tree.nearest(points)
                order = np.argsort(number, kind="stable")
                present, first = np.unique(number[order], return_index=True)
                total[present, :-1] += np.add.reduceat(points[order], first)
                total[:, -1] += np.bincount(number, minlength=len(total))
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.arange(len(total)), pa.int32()),
            "total": pa.array(total.tolist(), pa.list_(pa.int64()))})

    parts = vectors.select("vector").mapInArrow(sums, "cluster int, total array<bigint>")
    rows = (parts.select("cluster", F.posexplode("total").alias("axis", "part"))
            .groupBy("cluster", "axis").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum"))
            .collect())  # one row per centroid and axis
    total = {(r.cluster, r.axis): int(r["sum"]) for r in rows}
    return np.array([[total[c, a] // total[c, dimensions] for a in range(dimensions)]
                     if total.get((c, dimensions)) else old
                     for c, old in enumerate(centroids.tolist())], "i8")


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""
    tree, dimensions = VantageTree(centroids), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = tree.nearest(matrix(batch.column("vector"), dimensions))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(number, pa.int32()), pa.array(distance)],
                    ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id {kind}, cluster int, distance bigint")


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """Cluster all vectors of ``dimensions`` numbers by exact whole-number arithmetic.

    Components are multiplied by ``scale`` and rounded down. Returns, per vector,
    its id, ``cluster``, squared ``distance``, ``cluster_inertia`` and ``inertia``
    (squared distances summed over the cluster and over all vectors) and
    ``centroid``, the final centre. A vector is left out if it is null, has another
    length, holds null, NaN or infinity, or is so large that squared distances
    would not fit 64 bits. With fewer vectors than ``clusters``, each starts as a
    centroid. Repeated rows count as often as they occur, other columns are
    ignored, and an empty input gives no rows.
    """
    vectors = staged(integer_vectors(rows, id_col, vector_col, dimensions, scale), "vectors")
    centroids = first_centroids(vectors, clusters).reshape(-1, dimensions)
    spark = rows.sparkSession
    if not len(centroids):
        centroids = np.zeros((1, dimensions), "i8")
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    found = staged(assigned(vectors, centroids), "assigned")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    centres = spark.createDataFrame(
        [(c, centre, inertia.get(c, 0), sum(inertia.values()))
         for c, centre in enumerate(centroids.tolist())],
        "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
    return (found.join(F.broadcast(centres), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia",
                    "inertia", "centroid"))


def centre_digest(centroid: Column) -> Column:
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its final centroid."""
    return (cluster_vectors(read_documents(spark, root, "embeddings"))
            .withColumn("centroid_sha256", centre_digest(F.col("centroid"))).drop("centroid"))
