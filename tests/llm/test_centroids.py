"""Clusters against one-by-one arithmetic on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from fundscope.llm.centroids import VantageTree, cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string"


def plain_clusters(rows, clusters, rounds, dimensions):
    """Cluster and distance per id, with every centroid compared for every vector."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions
            and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in start[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(axis) // len(members) for axis in zip(*members)]
    return [(i, *reversed(nearest(v)), centres[nearest(v)[1]]) for i, v in kept]


@pytest.mark.parametrize("clusters", [3, 16])
def test_equals_plain_search(spark, clusters):
    rng = random.Random(clusters)
    rows = [(i, [rng.choice([-0.5, -0.25, 0.0, 0.1, 0.5]) for _ in range(4)]) for i in range(120)]
    rows += [(200, None), (201, [0.1]), (202, [0.1, None, 0.2, 0.3]), (203, []),
             (204, [0.1, float("nan"), 0.2, 0.3]), (205, [0.1, float("inf"), 0.2, 0.3]), rows[0]]
    table = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)
    got = cluster_vectors(table, clusters=clusters, dimensions=4).collect()
    want = plain_clusters(table.rdd.map(lambda r: (r.vec_id, r.embedding)).collect(),
                          clusters, 3, 4)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == sorted(want)
    assert {r.inertia for r in got} == {sum(w[2] for w in want)}
    for r in got:
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 0, ""), (None, [0.5, 0.5], 0, "")], SCHEMA)
    got = cluster_vectors(table, dimensions=2).collect()
    assert [(r.cluster, r.distance) for r in got] == [(0, 0), (0, 0)]
    assert cluster_vectors(table.limit(0), dimensions=2).collect() == []


def test_tree_finds_the_smallest_tied_centroid():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-3, 4, (300, 3))
    points = rng.integers(-5, 6, (2000, 3))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    number, distance = VantageTree(centroids).nearest(points)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
