"""Clustering of vectors against plain k-means in Python's integers, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlight.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, id string, vector string, cluster int"  # the last three clash with names used inside
RANDOM = np.random.default_rng(5)


def _brute_force(rows, clusters, rounds):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    centres = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in rows:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    inertia = Counter()
    for _, v in rows:
        inertia[nearest(v)[1]] += nearest(v)[0]
    return sorted((i, nearest(v)[1], nearest(v)[0], inertia[nearest(v)[1]], sum(inertia.values()), centres[nearest(v)[1]]) for i, v in rows)


@pytest.mark.parametrize("clusters", [1, 4, 50])
def test_clusters_equal_brute_force(spark, clusters):
    # A coarse grid gives many ties, and more centroids than different vectors leave some without rows.
    good = [(i, (RANDOM.integers(-2, 2, 3) / 2).tolist()) for i in range(40)]
    good += [(1000 + i, [0.5, -0.25, 1e-9]) for i in range(30)] + [(2000, [9000.5, -9000.5, 0.0])] * 2
    odd = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 2.0]), (5, [1.0, math.nan, 2.0]), (6, [math.inf, 0.0, 0.0]), (7, [1e300, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", "y", 7) for i, v in good + odd], SCHEMA).repartition(3)
    got = centroids.cluster_vectors(table, clusters=clusters, rounds=4, dimensions=3).collect()
    assert sorted(map(tuple, got)) == _brute_force(good, clusters, 4)


def test_planes_decide_like_distances():
    vectors, centres = RANDOM.integers(-50, 50, (500, 2)), RANDOM.integers(-50, 50, (9, 2))
    distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (centroids.nearest(vectors, *centroids.bisectors(centres)) == distances.argmin(axis=1)).all()


def test_no_vectors(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([(1, None, None, None, None)], SCHEMA))
    assert found.isEmpty() and found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
