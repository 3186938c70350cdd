"""Clusters against Lloyd's method in plain Python, on whole numbers."""

import math
import random
from hashlib import sha256

import pytest

from attainment.llm import centroids

COLUMNS = "vec_id long, embedding array<float>, cluster string, distance string"


def by_hand(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, m), n) for n, m in enumerate(middle))[::-1]
    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(nearest(v)[0], []).append(v)
        middle = [[sum(c) // len(c) for c in zip(*own[n])] if n in own else m for n, m in enumerate(middle)]
    return sorted((i, *nearest(v)) for i, v in kept), middle


@pytest.mark.parametrize("columns, dimensions", [(32, 5), (2, 5), (4, 8)])
def test_clusters(spark, monkeypatch, columns, dimensions):
    pick = random.Random(dimensions)
    whole = lambda: [pick.choice([-1, 0, 1]) + pick.randrange(-64, 64) / 256 for _ in range(dimensions)]
    rows = [(i, whole()) for i in range(150)] + [(3, [0.5] * dimensions)] * 2 + [(i, [1.0] * dimensions) for i in range(200, 240)]
    rows += [(900, None), (901, [1.0]), (902, [None] * dimensions), (903, [float("nan")] * dimensions), (904, [float("inf")] * dimensions)]
    monkeypatch.setattr(centroids, "SHARD_COLUMNS", columns)
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], COLUMNS).repartition(3)
    found = centroids.cluster_vectors(vectors, 6, 3, dimensions)
    members, middle = by_hand(rows, 6, 3, dimensions)
    assert found.centroids.tolist() == middle
    assert sorted(map(tuple, found.members.collect())) == members


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], "", ""), (2, [3e38, -3e38], "", "")], COLUMNS)
    assert sorted(map(tuple, centroids.cluster_vectors(two, 16, 2, 2).members.select("vec_id", "distance").collect())) == [(1, 0), (2, 0)]
    assert centroids.cluster_vectors(two, 16, 2, 3).members.count() == 0
