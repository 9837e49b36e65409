"""Centroid clustering against a plain computation over all distances."""

import hashlib

import numpy as np
import pytest

from queuelens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, distance string"


def _plain(vectors, count, rounds):
    """Every distance, in Python integers' order: the reading that the job must equal."""
    ids = list(vectors)
    whole = np.floor(256 * np.array([vectors[k] for k in ids], float)).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())
    centres = whole[order[:count]]
    for left in range(rounds, -1, -1):
        distances = ((whole[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if left:
            centres = np.array([whole[cluster == c].sum(axis=0) // max((cluster == c).sum(), 1) if (cluster == c).any() else centres[c] for c in range(len(centres))])
    best = distances.min(axis=1)
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()
    return {(k, int(c), int(d), int(best[cluster == c].sum()), int(best.sum()), digest(c)) for k, c, d in zip(ids, cluster, best)}


@pytest.mark.parametrize("count, rounds", [(6, 5), (300, 1), (1, 2)])
def test_clusters_match_all_distances(spark, count, rounds):
    rng = np.random.default_rng(4)
    vectors = {int(k): (rng.integers(-3, 4, 64) / 8).tolist() for k in rng.permutation(200)}
    vectors |= {500 + k: vectors[k] for k in range(20)}  # equal vectors and, with many centroids, empty clusters
    odd = [(900, None), (901, [0.5] * 63), (902, [0.5] * 63 + [None]), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]
    rows = spark.createDataFrame([(*row, "x") for row in [*vectors.items(), *odd]], SCHEMA).repartition(3)
    found = centroids.cluster_vectors(rows, count, rounds)
    assert set(map(tuple, found.collect())) == _plain(vectors, count, rounds)


def test_nearest_breaks_ties_by_number():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 3, (3000, 64))
    centres = np.concatenate([vectors[:9], vectors[:9], np.zeros((1, 64), np.int64)])
    cluster, distance = centroids.nearest(centroids.coefficients(vectors), centroids.coefficients(centres))
    expected = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (cluster == expected.argmin(axis=1)).all() and (distance == expected.min(axis=1)).all()


def test_repeated_rows_null_ids_and_empty_tables(spark):
    vector = [0.25] * 64
    rows = spark.createDataFrame([(1, vector, ""), (1, vector, ""), (None, vector, "")], SCHEMA)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in centroids.cluster_vectors(rows, 2).collect()) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.cluster_vectors(rows.limit(0)).count() == 0


def test_too_large_components_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e6] * 64, "")], SCHEMA)
    with pytest.raises(Exception, match="smaller scale"):
        centroids.cluster_vectors(rows).count()
