"""Group vectors around centroids in whole-number arithmetic, so that every run gives the same clusters.

Which of two centroids is nearer depends on the side of their bisecting plane
that a vector lies on.  The planes of all pairs are worked out once a round.
A vector then plays a knock-out tournament: each centroid in turn meets the
best one so far, and the sign of one scalar product drops the loser.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.frames import keep

CLUSTERS = 16
ROUNDS = 3
SIZE = 64
# Steps per unit to which components are rounded down.
SCALE = 64


@dataclass
class Clustering:
    """``members`` (id, cluster, distance) and the final centroids, one row each."""

    members: DataFrame
    centroids: np.ndarray


def usable(vector: str, size: int = SIZE, scale: int = SCALE) -> Column:
    """Whether a vector has ``size`` finite components whose squared distances fit 64 bits."""
    limit = math.isqrt(2**60 // size) / scale
    return (F.size(vector) == size) & F.forall(vector, lambda x: F.abs(x.cast("double")) < limit)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For centroids i and j: a vector v is nearer to j if normals[i, j] . v exceeds thresholds[i, j]."""
    norms = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None, :] - centroids[:, None]), norms[None, :] - norms[:, None]


def nearest(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of each vector's nearest centroid, the smaller one of equally near ones."""
    best = np.zeros(len(vectors), dtype=np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("ij,ij->i", vectors, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def _whole(column: pa.Array, size: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(-1, size)


def first_centroids(vectors: DataFrame, id_column: str, vector_column: str, k: int, seed: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the ``k`` smallest hashes with ``seed``."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(key, vector_column).limit(k).select(vector_column).collect()
    return np.array([[math.floor(scale * x) for x in row[0]] for row in rows], dtype=np.int64)


def _sums(vectors: DataFrame, vector_column: str, centroids: np.ndarray, scale: int) -> DataFrame:
    """Sum of each component over the vectors of each cluster, and at position -1 their number."""
    k, size = centroids.shape
    planes = bisectors(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), size, scale)
            cluster = nearest(whole, *planes)
            total[:, 0] += np.bincount(cluster, minlength=k)
            for number in np.unique(cluster):
                total[number, 1:] += whole[cluster == number].sum(axis=0)
        cells = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (cells[0], cells[1] - 1, total.ravel())],
                                         ["cluster", "position", "total"])

    partial = vectors.select(vector_column).mapInArrow(add, "cluster long, position long, total long")
    return partial.groupBy("cluster", "position").agg(F.sum("total").alias("total"))


def _moved(centroids: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    total = {(row.cluster, row.position): row.total for row in sums.collect()}
    count = [total.get((c, -1), 0) for c in range(len(centroids))]
    return np.array([[total[c, j] // count[c] for j in range(len(old))] if count[c] else old.tolist()
                     for c, old in enumerate(centroids)], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    k: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE,
                    seed: int = 1) -> Clustering:
    """Cluster, and squared distance to its centroid, of every usable vector.

    Components are rounded down to steps of 1 / ``scale``.  The centroids start
    at ``k`` vectors (all, if there are fewer), move ``rounds`` times, and each
    vector then joins the nearest one, of equally near ones that with the
    smaller number.  Vectors of another length, or with a null, non-finite or
    huge component, are left out.  Repeated rows and null ids each count as
    vectors; without vectors there are no clusters; other columns are ignored.
    Only sums per cluster and component meet in the driver.
    """
    vectors = vectors.select(id_column, vector_column).where(usable(vector_column, size, scale))
    centroids = first_centroids(vectors, id_column, vector_column, k, seed, scale).reshape(-1, size)
    schema = T.StructType([vectors.schema[id_column], T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    if not len(centroids):
        return Clustering(vectors.sparkSession.createDataFrame([], schema), centroids)
    for _ in range(rounds):
        centroids = _moved(centroids, _sums(vectors, vector_column, centroids, scale))
    planes = bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column(1), size, scale)
            cluster = nearest(whole, *planes)
            distance = ((whole - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], schema.fieldNames())

    return Clustering(keep(vectors.mapInArrow(assign, schema), "clusters"), centroids)
