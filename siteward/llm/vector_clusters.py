"""Cluster vectors around moving centroids, scanning only those whose centroid is in doubt.

A round assigns every vector to its nearest centroid and then moves each centroid to the mean of its vectors,
rounded down.  Each vector keeps a lower bound on its distance to all other centroids.  As long as its exact
distance to its own centroid is smaller, no other centroid is looked at.

When centroids move, the bounds must be loosened.  Plain bounds fall by the largest distance that any centroid has
moved.  Here they fall by less.  The vectors of a cluster lie in a sphere around its old centroid, and the distance
from a vector to a point that moves along a line is convex, so it never falls faster than at the start of the way:
by the cosine of the angle between the way and the view of the vector.  In the plane through the way and the
sphere's centre, the smallest such angle is that of the centre less half the angle that the sphere fills.  A centroid
that moves away from the sphere even tightens the bound.

Ties go to the centroid with the smaller number, and centroids without vectors stay.  Repeated rows each count and
each get a result.  Rows without a usable vector have no result (see ``integer_vectors``); without any vector the
result is empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import read_documents, settled
from siteward.llm.integer_vectors import DIMENSIONS, as_matrix, integer_vectors

SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
# Share of a distance by which bounds must differ, far above what rounding can change.
_MARGIN = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    return np.stack([((vectors - centroid) ** 2).sum(1) for centroid in centroids], 1)


def loosening(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which a vector's distance to any other centroid can have fallen.

    The cluster's vectors lie within its radius of its old centroid.  A negative result means that all
    those distances have grown.
    """
    way = (moved - centroids).astype(float)
    length = np.sqrt((way**2).sum(1))
    view = (centroids[:, None] - centroids[None]).astype(float)  # from each centroid (second axis) to each sphere
    far = np.sqrt((view**2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((view * way).sum(2) / (far * length), -1, 1))
        filled = np.arcsin(np.clip(radii[:, None] / far, 0, 1))
    fall = length * np.where(far > radii[:, None], np.cos(np.maximum(angle - filled, 0)), 1)
    fall = np.where(length > 0, fall, 0)  # a centroid that stays is as far as before
    np.fill_diagonal(fall, -np.inf)
    return fall.max(1) if len(fall) > 1 else np.zeros(1)


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray,
           bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroids, squared distances to them, new bounds on the others, and which vectors were scanned.

    ``bound`` is how far each vector is at least from all centroids but that of ``cluster``.
    """
    vectors, cluster, bound = vectors.astype(np.int64), cluster.copy(), bound.copy()
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    own = np.sqrt(distance)
    doubtful = ~(own + _MARGIN * (1 + own) < bound * (1 - _MARGIN))
    if doubtful.any():
        scanned = squared_distances(vectors[doubtful], centroids)
        cluster[doubtful] = nearest = scanned.argmin(1)
        distance[doubtful] = np.take_along_axis(scanned, nearest[:, None], 1)[:, 0]
        others = np.sqrt(scanned)
        np.put_along_axis(others, nearest[:, None], np.inf, 1)
        bound[doubtful] = others.min(1)
    return cluster, distance, bound, doubtful


def _assign_batch(batch: pa.RecordBatch, centroids: np.ndarray, falls: np.ndarray) -> pa.RecordBatch:
    cluster, bound = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
    vectors = as_matrix(batch.column(1), centroids.shape[1])
    cluster, distance, bound, scanned = assign(vectors, centroids, cluster, bound - falls[cluster])
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(bound), pa.array(distance),
         pa.array(scanned)],
        ["vec_id", "vector", "cluster", "bound", "distance", "scanned"],
    )


def _assigned(rows: DataFrame, centroids: np.ndarray, falls: np.ndarray) -> DataFrame:
    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "vector", "cluster", "bound").mapInArrow(
        lambda batches: (_assign_batch(batch, centroids, falls) for batch in batches),
        f"vec_id {id_type}, vector array<int>, cluster int, bound double, distance bigint, scanned boolean",
    )


def _moved(rows: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids after each has moved to the mean of its vectors, and how far these were from it."""
    sums = F.array(*(F.sum(F.col("vector")[i]) for i in range(centroids.shape[1])))
    means = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums"), F.max("distance").alias("far"))
    moved, radii = centroids.copy(), np.zeros(len(centroids))
    for row in means.collect():  # at most one row for each centroid
        moved[row.cluster] = np.array(row.sums) // row.n
        radii[row.cluster] = np.sqrt(row.far) * (1 + _MARGIN)
    return moved, radii


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these hashes."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    scale: int = SCALE, dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, vector, cluster, bound, distance, scanned) for every usable vector, and the final centroids.

    ``distance`` is squared.  ``scanned`` tells whether the last assignment had to look at all centroids.
    """
    rows = settled(
        integer_vectors(vectors, scale, dimensions)
        .select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound")),
        "integer-vectors",
    )
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.select("*", F.lit(0).cast("bigint").alias("distance"), F.lit(True).alias("scanned")), centroids
    rows = settled(_assigned(rows, centroids, np.zeros(len(centroids))), "assigned-vectors")
    for _ in range(rounds):
        moved, radii = _moved(rows, centroids)
        falls, centroids = loosening(centroids, moved, radii), moved
        rows = settled(_assigned(rows, centroids, falls), "assigned-vectors")
    return rows, centroids


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with its squared distance, their sums, and a digest of the centroid."""
    rows, centroids = cluster_vectors(read_documents(spark, root, "embeddings"))
    inertia = {row.cluster: row.inertia for row in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    sums = F.array(*(F.lit(inertia.get(i, 0)) for i in range(len(centroids))))
    return rows.select(
        "vec_id", "cluster", "distance",
        F.get(sums, "cluster").cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), "cluster").cast("string").alias("centroid_sha256"),
    )
