"""k-means over integer vectors, with distances bounded by Ptolemy's inequality.

For any vector x, centroid c and pivots p and q, the distances satisfy
d(x, c) d(p, q) >= |d(x, p) d(c, q) - d(x, q) d(c, p)|. Distances to a few fixed pivots are
computed once and stored with each vector. In every round they bound its distance to each
centroid from below; bounds are rounded down, and only centroids that could still be nearest
are compared exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

PIVOTS = 8
#: More than the relative error that the bounds' arithmetic in doubles can add up to.
ERROR = 1e-12
#: Largest component, so that squared distances of 64 components fit 63 bits.
LARGEST = 2**27


@dataclass(frozen=True)
class Centroids:
    """Centroids, the fixed pivots, and the distances between them."""

    points: np.ndarray
    pivots: np.ndarray

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (ties: the smallest) and its squared distance, for every vector."""
        bounds = self._lower_bounds(to_pivots)
        cluster = bounds.argmin(1)
        best = ((vectors - self.points[cluster]) ** 2).sum(1)
        for number, centroid in enumerate(self.points):
            rows = np.flatnonzero((bounds[:, number] ** 2 * (1 - ERROR) <= best) & (cluster != number))
            found = ((vectors[rows] - centroid) ** 2).sum(1)
            closer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
            best[rows[closer]], cluster[rows[closer]] = found[closer], number
        return cluster, best

    def _lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        between, from_points = distances(self.pivots, self.pivots), distances(self.points, self.pivots)
        bounds = np.zeros((len(to_pivots), len(self.points)))
        for p, q in combinations(range(len(self.pivots)), 2):
            if between[p, q]:
                one = np.outer(to_pivots[:, p], from_points[:, q])
                other = np.outer(to_pivots[:, q], from_points[:, p])
                np.maximum(bounds, (np.abs(one - other) - ERROR * (one + other)) / between[p, q] * (1 - ERROR), out=bounds)
        return bounds


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between two sets of integer vectors."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(1)) for row in b], 1)


def far_apart(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """`count` of `points`, each as far as possible from those before it."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def integer_vectors(table: DataFrame, vector: str, vector_id: str, dimensions: int, scale: int) -> DataFrame:
    """vec_id and `point`, each component x of the vector as floor(scale * x), for the usable rows of `table`."""
    value = F.col(vector)
    usable = (F.size(value) == dimensions) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(vector_id).alias("vec_id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("point"))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _to_pivots(pivots: np.ndarray):
    @F.arrow_udf("array<double>")
    def measure(points: pa.Array) -> pa.Array:
        vectors = _matrix(points)
        if len(vectors) and np.abs(vectors).max() > LARGEST:
            raise ValueError(f"scaled components beyond {LARGEST} can't be compared exactly")
        return pa.array(list(distances(vectors, pivots)), pa.list_(pa.float64()))

    return measure


def _sums(centroids: Centroids):
    """Vectors and component sums per cluster, one row per cluster and partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids.points), np.int64)
        sums = np.zeros_like(centroids.points)
        for batch in batches:
            vectors = _matrix(batch["point"])
            cluster, _ = centroids.nearest(vectors, _matrix(batch["to_pivots"]))
            counts += np.bincount(cluster, minlength=len(counts))
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    return add


def _assign(centroids: Centroids):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = centroids.nearest(_matrix(batch["point"]), _matrix(batch["to_pivots"]))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(table: DataFrame, seed_order: Column, clusters: int = 40, rounds: int = 5, vector: str = "embedding",
                    vector_id: str = "vec_id", dimensions: int = 64, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """vec_id, `cluster` and `distance` (squared) for every usable vector of `table`, and the final centroids.

    Components x become floor(scale * x); vectors that are null, of another length, or hold null or
    non-finite components take no part. The first vectors in the order of `seed_order`, an expression
    over vec_id, start as centroids (nulls last, equal values by vector), fewer than `clusters` if there
    are fewer vectors. Each round moves every non-empty centroid to the floor of its vectors' mean.
    Repeated rows count as often as they occur.
    """
    usable = integer_vectors(table, vector, vector_id, dimensions, scale)
    seeds = usable.orderBy(seed_order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    if not seeds:
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64)
    points = np.array([row["point"] for row in seeds], np.int64)
    pivots = far_apart(points)
    stored = materialize(usable.select("vec_id", "point", _to_pivots(pivots)("point").alias("to_pivots")), "vectors")

    for _ in range(rounds):
        parts = stored.select("point", "to_pivots").mapInArrow(_sums(Centroids(points, pivots)), "cluster int, n long, sums array<long>")
        sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(dimensions)]).alias("sums"))
        points = points.copy()
        for cluster, n, total in sums.collect():  # one row per cluster
            points[cluster] = [component // n for component in total]
    return materialize(stored.mapInArrow(_assign(Centroids(points, pivots)), "vec_id long, cluster int, distance long"), "clusters"), points
