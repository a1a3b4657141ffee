"""Clustering against a plain comparison of all vectors with all centroids."""

import hashlib
import math

import numpy as np

from leadfunnel.llm import centroids


def expected(rows, k, rounds):
    vectors = np.array([own for _, own in rows], np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centres = vectors[order[:k]]
    for left in reversed(range(rounds + 1)):
        gaps = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster = gaps.argmin(axis=1)
        if left:
            centres = np.array([vectors[cluster == i].sum(axis=0) // max(1, (cluster == i).sum()) if (cluster == i).any() else own for i, own in enumerate(centres)])
    distance = gaps[np.arange(len(rows)), cluster]
    return [(row[0], int(i), int(d), int(distance[cluster == i].sum()), int(distance.sum()), centres[i].tolist()) for row, i, d in zip(rows, cluster, distance, strict=True)]


def test_clusters_are_exact_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(8)
    whole = np.concatenate([random.normal(centre, 2, (150, 8)) for centre in range(0, 60, 10)]).round().astype(int)
    rows = [(i, own) for i, own in enumerate(whole.tolist())]
    rows += [(3, whole[3].tolist())] * 200 + [(None, whole[5].tolist()), (70_000, [0] * 8)]
    odd = [(1, None), (2, [1.0] * 7), (4, [math.nan] * 8), (5, [math.inf] * 8), (6, [None] * 8), (7, [])]
    table = spark.createDataFrame([(i, [x / 4 + 0.1 for x in own], "x", 1) for i, own in rows] + [(*row, None, None) for row in odd], "vec_id int, embedding array<double>, cluster string, measured int")
    got = centroids.cluster_vectors(table.repartition(4), k=12, rounds=3, width=8, scale=4.0)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows, 12, 3), key=str)


def test_few_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(table, width=2, scale=1.0).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0, 0, 0, [1, 2]), (2, 0, 0, 0, 0, [1, 2])]
    assert centroids.cluster_vectors(table).count() == 0


def test_bounds_hold_and_spare_comparisons():
    random = np.random.default_rng(2)
    centres = random.integers(-4000, 4000, (40, 16))
    vectors = np.repeat(centres, 50, axis=0) + random.integers(-300, 300, (2000, 16))
    pivots = centroids.Pivots.choose(centres, 12)
    bounds = pivots.bounds(pivots.measure(vectors), pivots.measure(centres))
    exact = centroids.squares(vectors[:, None], centres[None])
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1)[:, None]).mean() > 0.8
