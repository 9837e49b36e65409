"""Centroid clustering in whole numbers, with far centroids ruled out coarse to fine.

Vectors become integers (``floor(scale * x)``) and then their Walsh-Hadamard
coefficients, sums and differences of all components.  The transform keeps distances up
to a fixed factor, and its first coefficients, in order of sequency, tell the coarse shape.
A vector is compared with all centroids on a few coefficients first.  The squared
differences so far can only grow, so the best-looking centroid is finished, and each
centroid already strictly farther than that is left out before the next, finer
coefficients are added.  Those that stay to the end have all coefficients summed, so
assignments are exact, ties included (the smaller number wins).

The transform is also undone exactly: the coefficients of a cluster summed give back
the sums of its components, and tasks send only those sums, a fixed number of rows each.

Vectors that are null, of another length, or hold a null or non-finite component take no
part.  Repeated rows each count.  With fewer vectors than centroids, each vector starts
one; an empty table gives no rows.  Components must stay below ``LIMIT`` in size after
scaling; a larger one raises an error rather than a wrong distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.stored import stored

#: Components of a vector; the transform needs a power of two.
SIZE = 64

#: Size of a scaled component up to which squared distances fit 64 bits.
LIMIT = 1 << 21

#: Coefficients known after each step of a comparison.
STEPS = (4, 16, SIZE)

#: Vectors compared at once.
ROWS = 4096


def transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of the last axis; applied twice, it gives ``SIZE`` times the input."""
    shape, half = values.shape, 1
    while half < shape[-1]:
        pairs = values.reshape(*shape[:-1], shape[-1] // (2 * half), 2, half)
        values = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        half *= 2
    return values.reshape(shape)


def _by_sequency(size: int) -> np.ndarray:
    """Coefficient numbers from the one whose row of signs changes least to the one that changes most."""
    signs = transform(np.eye(size, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))


ORDER = _by_sequency(SIZE)


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """Ordered coefficients of integer vectors, coarse first."""
    return transform(vectors)[..., ORDER]


def components(ordered: np.ndarray) -> np.ndarray:
    """The integer vectors that have these coefficients."""
    values = np.empty_like(ordered)
    values[..., ORDER] = ordered
    return transform(values) // SIZE


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid, both sides given as coefficients."""
    n = np.arange(len(vectors))
    known = STEPS[0]
    far = np.square(vectors[:, None, :known] - centroids[None, :, :known]).sum(axis=2)
    enough = np.square(vectors - centroids[far.argmin(axis=1)]).sum(axis=1)
    row, centroid = np.nonzero(far <= enough[:, None])
    far = far[row, centroid]
    for upto in STEPS[1:]:
        far = far + np.square(vectors[row, known:upto] - centroids[centroid, known:upto]).sum(axis=1)
        stays = far <= enough[row]
        row, centroid, far, known = row[stays], centroid[stays], far[stays], upto
    begins = np.searchsorted(row, n)
    least = np.minimum.reduceat(far, begins)
    best = np.flatnonzero(far == least[row])
    first = best[np.searchsorted(row[best], n)]
    return centroid[first], least // SIZE


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == SIZE) & finite, F.lit(False))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their lists of numbers as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def transformed(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``coefficients`` of the usable rows of ``vectors`` (``vec_id``, ``embedding``)."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _rows(batches):
            values = np.floor(scale * values)
            if values.size and np.abs(values).max() >= LIMIT:
                raise ValueError(f"a component reaches {LIMIT} after scaling by {scale}; use a smaller scale")
            found = coefficients(values.astype(np.int64)).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.reshape(-1)), SIZE).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["vec_id", "coefficients"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    return rows.filter(_usable(F.col("embedding"))).mapInArrow(scaled, "vec_id long, coefficients array<int>")


def first_centroids(rows: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 digests with ``seed``, as coefficients; null ids come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.orderBy(digest.asc_nulls_last(), "coefficients").limit(count)
    return np.array([r.coefficients for r in chosen.select("coefficients").collect()], np.int64).reshape(-1, SIZE)


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), SIZE + 1), np.int64)
        for _, values in _rows(batches):
            cluster, _ = nearest(values.astype(np.int64), centroids)
            order = np.argsort(cluster, kind="stable")
            found, begins, count = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(found):
                total[found, :SIZE] += np.add.reduceat(values[order], begins, axis=0, dtype=np.int64)
                total[found, SIZE] += count
        cluster, place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": total.reshape(-1)})

    totals = rows.mapInArrow(sums, "cluster long, place long, total long")
    totals = totals.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((len(centroids), SIZE + 1), np.int64)
    for cluster, place, value in totals:
        total[cluster, place] = value
    filled = total[:, SIZE] > 0
    means = components(total[filled, :SIZE]) // total[filled, SIZE:]
    out = centroids.copy()
    out[filled] = coefficients(means)
    return out


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign each vector to one of ``count`` centroids moved ``rounds`` times.

    Gives ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``, the
    digest of the centroid's components as decimals joined by commas.
    """
    rows = stored(transformed(vectors, scale), "centroids")
    centroids = first_centroids(rows, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _rows(batches):
            cluster, distance = nearest(values.astype(np.int64), centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": part.column(0), "cluster": cluster.astype(np.int32), "distance": distance})

    assigned = stored(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "centroids")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in components(centroids).tolist()]
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # at most one row a centroid
    about = [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()]
    about = rows.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all stored vectors."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
