"""Clustering vectors around centroids, with most centroids ruled out by simplex projection.

Distances to a few fixed pivots are measured once per vector. The pivots span a simplex, and
the distances place the vector as the apex above it: a few coordinates, the last being the
height. From two apexes alone follow a lower and an upper bound for the distance of what they
stand for. So each round bounds the distances to all centroids on a few numbers per vector,
and only centroids that may be the nearest are compared component by component.

Components are whole numbers and so are all sums and distances, hence results don't depend on
how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.text import read, stored

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 12
LARGEST = 1 << 27  # of a scaled component, so that squared distances fit into 64 bits


@dataclass(frozen=True)
class Simplex:
    """Pivots and the simplex they span: ``base`` holds the corners but the first, which is the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @staticmethod
    def over(points: np.ndarray) -> Simplex:
        """The simplex over those of ``points`` that don't lie in the plane of earlier ones."""
        chosen, axes = [points[0]], np.zeros((0, points.shape[1]))
        for point in points[1:]:
            aside = (point - points[0]).astype(float)
            height = aside - axes.T @ (axes @ aside)
            if np.linalg.norm(height) > 1e-3 * max(np.linalg.norm(aside), 1):
                chosen.append(point)
                axes = np.vstack([axes, height / np.linalg.norm(height)])
        pivots = np.array(chosen)
        return Simplex(pivots, np.tril((pivots[1:] - pivots[0]) @ axes.T))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's coordinates over the simplex, from its distances to the pivots; the last is its height."""
        squares = np.stack([((vectors - p).astype(float) ** 2).sum(axis=1) for p in self.pivots])
        if not len(self.base):
            return np.sqrt(squares).T
        flat = (squares[0] - squares[1:] + (self.base ** 2).sum(axis=1)[:, None]) / 2
        for i, corner in enumerate(self.base):  # the base is triangular: one coordinate after the other
            flat[i] = (flat[i] - (corner[:i, None] * flat[:i]).sum(axis=0)) / corner[i]
        return np.vstack([flat, np.sqrt(np.maximum(squares[0] - (flat ** 2).sum(axis=0), 0))]).T


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid and squared distance, ties to the smaller number, and the
    number of centroids that were compared in full."""
    above = simplex.apexes(centroids)
    flat = ((apexes[:, None, :-1] - above[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - above[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + above[None, :, -1]) ** 2
    # Bounds are floating-point numbers, so they get some slack.
    slack = 1e-6 * (1 + (apexes ** 2).sum(axis=1) + (above ** 2).sum(axis=1).max())
    possible = low <= (high.min(axis=1) + slack)[:, None]
    cluster, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        exact = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        nearer = exact < distance[rows]
        cluster[rows[nearer]], distance[rows[nearer]] = number, exact[nearer]
    return cluster, distance, int(possible.sum())


def scaled_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``: components times 64, rounded down, of the vectors that take part.

    Left out are rows without an id, vectors of another length, and those with a component that
    is NULL, not finite or so large (2**21 or more) that squared distances would not fit 64 bits.
    """
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & fits)
    return kept.select(F.col("vec_id").cast("long"), numbers.alias("vector"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), simplex.pivots.shape[1]))
            bounds = pa.array(np.arange(0, apexes.size + 1, apexes.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(apexes.ravel()))], ["vec_id", "vector", "apex"])

    return vectors.mapInArrow(placed, "vec_id long, vector array<long>, apex array<double>")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column(1), centroids.shape[1])
    return vectors, *nearest(vectors, _matrix(batch.column(2), len(simplex.pivots)), centroids, simplex)[:2]


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: means of their vectors, rounded down; those without any stay."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors, cluster, _ = _assigned(batch, centroids, simplex)
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                sums[number] += np.append(own.sum(axis=0), len(own))
        number, place = np.divmod(np.arange(sums.size), sums.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(place, pa.int32()), pa.array(sums.ravel())], ["cluster", "place", "value"])

    # One number per centroid and component reaches the driver.
    totals = placed.mapInArrow(summed, "cluster int, place int, value long").groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    sums = {(r[0], r[1]): int(r[2]) for r in totals.collect()}
    width, moved = centroids.shape[1], centroids.copy()
    for number in range(len(centroids)):
        if count := sums.get((number, width)):
            moved[number] = [sums[number, place] // count for place in range(width)]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id``, its ``cluster`` and squared ``distance``, and sums and digests of the clustering.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the cluster and over all
    vectors; ``centroid_sha256`` is the digest of the centroid's components, written as decimal
    integers with commas between. The first centroids are vectors picked by the hash of their
    ids. With fewer vectors than ``clusters`` there are as many centroids as vectors. Rows that
    repeat an id each count. See ``scaled_vectors`` for those that take no part.
    """
    spark = vectors.sparkSession
    scaled = scaled_vectors(vectors, dimensions)
    picked = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = np.array([r[0] for r in scaled.orderBy(picked, "vector").limit(max(clusters, PIVOTS)).select("vector").collect()], dtype=np.int64)
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    simplex, centroids = Simplex.over(first[:PIVOTS]), first[:clusters]
    placed = stored(_with_apexes(scaled, simplex), "placed-vectors")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = stored(placed.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {r[0]: r[1] for r in result.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    figures = spark.createDataFrame(
        [(n, own, sum(inertia.values()), digests[n]) for n, own in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster."""
    return cluster_vectors(read(spark, folder, "embeddings"))
