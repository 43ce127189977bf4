"""Clusters of vectors against plain whole-number k-means."""

import hashlib

import numpy as np
import pytest

from aerolog.llm import centroids


def plain_clusters(rows, clusters, rounds, seed=3):
    """Cluster and squared distance by id, comparing every vector with every centroid."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    means = x[:clusters]
    for n in range(rounds + 1):
        away = ((x[:, None] - means) ** 2).sum(axis=2)
        own = away.argmin(axis=1)
        if n < rounds:
            means = np.array([x[own == k].sum(axis=0) // max(1, (own == k).sum())
                              if (own == k).any() else m for k, m in enumerate(means)])
    return [(r[0], int(k), int(d[k])) for r, k, d in zip(rows, own, away, strict=True)], means


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_clusters_equal_plain_ones(spark, spread):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, (5, 16))[rng.integers(0, 5, 600)] + rng.normal(0, spread, (600, 16))
    x[100:250] = x[100]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    # The same row twice, and the same id on another vector.
    rows += [rows[7], (9, rows[8][1])]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 15), (1003, [float("nan")] * 16), (1004, [None] * 16),
           (1005, [float("inf")] * 16), (1006, [3e38] * 16)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                    "vec_id long, embedding array<float>, cluster string")
    found = centroids.cluster(vectors, clusters=6, rounds=4, size=16).collect()
    expected, means = plain_clusters(rows, 6, 4)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(expected)
    assert {r["inertia"] for r in found} == {sum(d for *_, d in expected)}
    for row in found:
        assert row["centroid"] == means[row["cluster"]].tolist()
        assert row["cluster_inertia"] == sum(d for _, k, d in expected if k == row["cluster"])


def test_cells_decide_only_what_is_certain():
    rng = np.random.default_rng(1)
    x = rng.integers(-500, 500, (3000, 8))
    edges = np.quantile(x, np.arange(1, 64) / 64, axis=0, method="lower").T.astype(int)
    cells = centroids.Cells(np.column_stack([x.min(axis=0), edges]),
                            np.column_stack([edges - 1, x.max(axis=0)]))
    means = x[:7].copy()
    means[3] = means[2]
    nearest = centroids.Nearest(cells, means)
    likely, sure = nearest.decided(cells.of(x))
    plain = centroids.squared_distances(x, means).argmin(axis=1)
    assert 0.3 < sure.mean() < 1 and (likely[sure] == plain[sure]).all()
    assert (nearest.assign(cells.of(x), x) == plain).all()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.5])], "vec_id long, embedding array<double>")
    assert {(r["vec_id"], r["distance"]) for r in centroids.cluster(one, size=2).collect()} == {
        (None, 0), (4, 0)}
    assert centroids.cluster(one.limit(0), size=2).count() == 0
