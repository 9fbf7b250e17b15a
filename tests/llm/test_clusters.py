"""Clustering against a plain loop over all vectors and centroids, and bounds that hold."""

import hashlib

import numpy as np
import pytest

from bazaar.llm.clusters import cluster_vectors, loosening

ROWS = "label int, vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors, clusters, rounds, seed=3):
    """Assignments and centroids by comparing every vector with every centroid, in Python's whole numbers."""
    points = {key: [int(np.floor(1024 * float(np.float32(x)))) for x in vector] for key, vector in vectors.items()}
    order = sorted(points, key=lambda key: hashlib.sha256(f"{seed}:{key}".encode()).hexdigest())
    centroids = [points[key] for key in order[:clusters]]

    def assigned():
        return {key: min((sum((a - b) ** 2 for a, b in zip(point, centroid)), at)
                         for at, centroid in enumerate(centroids)) for key, point in points.items()}

    for _ in range(rounds):
        near = assigned()
        for at in range(len(centroids)):
            members = [points[key] for key, (_, cluster) in near.items() if cluster == at]
            if members:
                centroids[at] = [sum(column) // len(members) for column in zip(*members)]
    return assigned(), centroids


@pytest.mark.parametrize("spread", [0.05, 0.4])
def test_equals_plain_loop(spark, spread):
    random = np.random.default_rng(4)
    centres = random.normal(0, 0.3, (5, 6))
    vectors = {n: (centres[n % 5] + random.normal(0, spread, 6)).tolist() for n in range(400)}
    vectors |= {1000 + n: [0.25] * 6 for n in range(60)}  # copies
    rows = [(1, key, vector, "x") for key, vector in vectors.items()]
    rows += [(1, 5000, None, "x"), (1, 5001, [0.0] * 5, "x"), (1, 5002, [0.0] * 5 + [None], "x"),
             (1, 5003, [float("nan")] * 6, "x"), (1, 5004, [float("inf")] * 6, "x")]
    found = cluster_vectors(spark.createDataFrame(rows, ROWS), clusters=6, rounds=7, dimensions=6)
    expected, centroids = plain_clusters(vectors, 6, 7)
    members = found.members.collect()
    assert len(members) == len(vectors)
    assert {r.vec_id: (r.distance, r.cluster) for r in members} == expected
    assert found.centroids == centroids
    assert found.inertia == [sum(d for d, at in expected.values() if at == one) for one in range(6)]
    assert found.compared[0] == len(vectors)
    if spread < 0.1:
        assert sum(found.compared[2:]) < len(vectors) * (len(found.compared) - 2) / 2


def test_loosened_bounds_hold_and_beat_the_full_step():
    random = np.random.default_rng(9)
    tighter = 0
    for _ in range(300):
        old = random.normal(0, 10, (3, 4))
        new = old + random.normal(0, random.choice([0.1, 2, 15]), (3, 4))
        radius = random.uniform(0, 12, 3)
        loosened = loosening(old, new, radius)
        steps = np.linalg.norm(new - old, axis=1)
        for cluster in range(3):
            offsets = random.normal(0, 1, (200, 4))
            offsets *= radius[cluster] / np.linalg.norm(offsets, axis=1, keepdims=True)
            inside = old[cluster] + offsets
            others = [other for other in range(3) if other != cluster]
            nearer = max((np.linalg.norm(inside - old[o], axis=1) - np.linalg.norm(inside - new[o], axis=1)).max()
                         for o in others)
            assert nearer <= loosened[cluster] + 1e-9
            assert loosened[cluster] <= max(steps[others]) + 1e-9
            tighter += loosened[cluster] < 0.9 * max(steps[others])
    assert tighter > 200


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(1, 7, [1.0, 2.0], "x"), (1, 7, [1.0, 2.0], "x"), (1, 9, [3.0, 2.0], "x")], ROWS)
    found = cluster_vectors(rows, dimensions=2)
    assert len(found.centroids) == 3 and found.members.count() == 3
    assert {r.distance for r in found.members.collect()} == {0}
    empty = cluster_vectors(rows.limit(0), dimensions=2)
    assert empty.members.count() == 0 and empty.centroids == []
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, 1, [1e9, 0.0], "x")], ROWS), dimensions=2)
