"""Clusters against a plain search through all centroids."""

from __future__ import annotations

import hashlib

import numpy as np

from marketlake.llm import clusters


def _plain(vectors, count, rounds, scale, seed):
    """Every vector compared with every centroid, in whole numbers."""
    kept = {i: [int(np.floor(scale * float(v))) for v in x] for i, x in vectors.items()}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    points = [kept[i] for i in order[:count]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, p)), n) for n, p in enumerate(points))

    for _ in range(rounds):
        own = {i: nearest(x)[1] for i, x in kept.items()}
        for n in range(len(points)):
            members = [kept[i] for i in kept if own[i] == n]
            if members:
                points[n] = [sum(c) // len(members) for c in zip(*members)]
    final = {i: nearest(x) for i, x in kept.items()}
    return {i: (n, d, sum(e for e, m in final.values() if m == n), sum(e for e, _ in final.values()),
                hashlib.sha256(",".join(map(str, points[n])).encode()).hexdigest()) for i, (d, n) in final.items()}


def _got(df):
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in df.collect()}


def test_clusters_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    sound = {i: [float(v) for v in centres[i % 6] + rng.normal(size=5) * (0.1 if i % 2 else 1)] for i in range(400)}
    # A third of the rows are one vector, and many lie on a coarse grid, where distances tie.
    sound |= {i: [0.5, -0.25, 0.0, 1.0, 2.0] for i in range(400, 600)}
    sound |= {i: [float(v) / 4 for v in rng.integers(-2, 3, 5)] for i in range(600, 800)}
    odd = [(1000, None), (1001, []), (1002, [1.0] * 4), (1003, [1.0, None, 0.0, 0.0, 0.0]), (1004, [float("nan")] * 5),
           (1005, [float("inf"), 0.0, 0.0, 0.0, 0.0]), (1006, [1.0] * 6)]
    rows = spark.createDataFrame([(i, v, 7) for i, v in [*sound.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    for count, rounds in ((12, 4), (1, 2), (40, 3)):
        found = clusters.cluster(rows.repartition(5), count, rounds, length=5, scale=4 if count == 40 else 256, seed=2)
        assert _got(found) == _plain(sound, count, rounds, 4 if count == 40 else 256, 2)


def test_few_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0])], schema)
    assert {(r.vec_id, r.cluster, r.distance) for r in clusters.cluster(same, 40, 2, length=2).collect()} == {(3, 0, 0), (4, 0, 0)}
    assert clusters.cluster(same.limit(0), 40, 2, length=2).count() == 0
    assert clusters.cluster(same.where("vec_id = 4"), 40, 2, length=2).count() == 1
