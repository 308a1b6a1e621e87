"""Centroid clustering against a plain version, on vectors made up for the tests."""

import hashlib
from math import inf, nan

import numpy as np
import pytest

from quarry.llm import clusters


def plain_clusters(rows, k, rounds, dims, scale=1024, seed=3):
    """Lloyd's method with every distance computed, in Python integers."""
    kept = [
        (i, [int(np.floor(scale * float(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for _, d, j in found if j == own) for own in range(len(centroids))]
    return sorted((i, j, d, inertia[j], sum(inertia), digests[j]) for i, d, j in found)


@pytest.mark.parametrize("spread", [0.02, 0.5, 3.0])
def test_clusters_match_a_plain_version(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * spread).astype(np.float32).tolist()) for i in range(600)]
    rows += [(600 + i, rows[3][1]) for i in range(50)] + [rows[7], rows[7]]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [nan] + [0.0] * 5, [inf] + [0.0] * 5, [None] + [0.0] * 5]
    rows += [(700 + i, v) for i, v in enumerate(odd)] + [(800, [0.0] * 6), (801, [-0.0004] * 6)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, cluster int, was string")
    found = clusters.cluster_vectors(table.repartition(5), k=6, rounds=8, dims=6)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 6, 8, 6)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [-1.0, 9.0])]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, schema), k=8, rounds=10, dims=2)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 8, 10, 2)
    empty = clusters.cluster_vectors(spark.createDataFrame([(1, None)], schema), dims=2)
    assert empty.count() == 0 and empty.columns == found.columns


def test_bound_on_approach_holds_and_is_tighter_than_the_drift():
    rng = np.random.default_rng(11)
    tighter = 0
    for _ in range(200):
        k, dims = 4, int(rng.integers(1, 6))
        old = rng.integers(-1000, 1000, (k, dims))
        new = old + rng.integers(-60, 60, (k, dims))
        radius = rng.uniform(0, 900, k)
        bound = clusters.approach(old, new, radius)
        drift = np.linalg.norm(new - old, axis=1)
        for own in range(k):
            ways = rng.normal(size=(300, dims))
            x = old[own] + ways / np.linalg.norm(ways, axis=1)[:, None] * radius[own] * rng.uniform(0, 1, (300, 1)) ** 0.2
            others = [j for j in range(k) if j != own]
            closer = [np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1) for j in others]
            assert np.max(closer) <= bound[own] + 1e-9
            tighter += bound[own] < drift[others].max() - 1e-9
    assert tighter > 200


def test_far_components_stay_in_range():
    whole = clusters.whole_numbers(np.array([[3e38, -3e38, 0.5, -0.0001]]), 1024)
    assert whole[0, 2:].tolist() == [512, -1]
    assert 0 < clusters.squared_distances(whole, -whole[0].astype(np.int64))[0] < 2**63
