"""Approximate nearest neighbours by cosine, through an inverted multi-index.

Each half of a vector is quantised with its own codebook, so a pair of centroids names one of
many fine cells. A query visits cells in the order of its summed distance to both centroids,
with a heap, until they hold enough vectors; the last cell's distance is the query's radius.
Blocks of the index then rank the vectors in cells within the radius by their exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.rows import digest
from courtside.session import materialize

#: Vectors, at most, on which the codebooks are fitted.
SAMPLE_ROWS = 20_000
#: Centroids for each half, and the share of all vectors that a query looks through. Vectors with
#: little structure need a large share: 0.35 finds 95 of 100 true neighbours among random directions.
CENTROIDS, SHARE = 128, 0.35
#: Vectors that one task compares at a time.
BLOCK = 8_000


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # neither overflows nor vanishes when squared
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)[None]


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """At most `size` k-means centroids of `points`."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def search_radius(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> float:
    """The distance within which cells hold `wanted` vectors, visiting them in the order of `first[i] + second[j]`."""
    a, b = first.argsort(), second.argsort()
    near, far = first[a].tolist(), second[b].tolist()
    counts = sizes[np.ix_(a, b)].tolist()
    heap, held, radius = [(near[0] + far[0], 0, 0)], 0, 0.0
    while heap and held < wanted:
        radius, i, j = heapq.heappop(heap)
        held += counts[i][j]
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):  # each row of cells is entered once, at its start
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return radius


def _best(queries: pa.Table, vectors: pa.Table, books: tuple[np.ndarray, np.ndarray], k: int) -> pa.Table:
    """The k best vectors of one block for each query, among cells within its radius; ties to the smallest id."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and vectors.num_rows:
        left, right = _unit(_matrix(queries["embedding"].combine_chunks())), _unit(_matrix(vectors["embedding"].combine_chunks()))
        ids, first, second = (vectors[c].to_numpy() for c in ("number", "first", "second"))
        half = books[0].shape[1]
        near, far = _distances(left[:, :half], books[0]), _distances(left[:, half:], books[1])
        for i, (name, radius) in enumerate(zip(queries["query"].to_numpy(), queries["radius"].to_numpy(), strict=True)):
            inside = np.flatnonzero(near[i][first] + far[i][second] <= radius + 1e-9)
            scores = np.einsum("nd,d->n", right[inside], left[i])
            if len(inside) > k:
                best = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                inside, scores = inside[best], scores[best]
            order = np.lexsort((ids[inside], -scores))[:k]
            out.append((np.full(len(order), name), ids[inside[order]], scores[order]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.table(dict(zip(("query", "number", "score"), columns, strict=True)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, share: float = SHARE,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and cosine `score` of the `k` nearest rows found for every
    row where `is_query` holds, itself left out; ties go to the smaller id.

    A query looks through the nearest cells that hold `share` of all different vectors, and 1,000
    at least; with no more than that in all, the search is exact. Vectors that are null, zero, hold a null or
    non-finite component, or have another length than most take no part, nor do rows without an
    id. Repeated ids are one row. Equal vectors are compared once: only the k + 1 smallest ids
    of a vector can be among its k nearest.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    result = "query_id long, rank int, vec_id long, score double"
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    width = lengths["d"]
    hashed = digest(F.transform("embedding", lambda x: x + 0.0))  # -0.0 equals 0.0
    rows = rows.filter(F.size("embedding") == width).select("*", hashed.alias("same"))

    by_id = rows.groupBy("vec_id").agg(F.min_by(F.struct("same", "embedding", "asks"), "same").alias("row"))
    by_id = materialize(by_id.select("vec_id", "row.*"), "vectors")
    firsts = Window.partitionBy("same").orderBy("vec_id")
    distinct = (by_id.withColumn("n", F.row_number().over(firsts)).filter(F.col("n") <= k + 1).groupBy("same").agg(
        F.first("embedding").alias("embedding"), F.min("vec_id").alias("number"), F.collect_list("vec_id").alias("ids")))

    sample = by_id.select("embedding", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    points, half = _unit(_matrix(sample["embedding"].combine_chunks())), -(-width // 2)
    books = fit_codebook(points[:, :half], CENTROIDS), fit_codebook(points[:, half:], CENTROIDS)

    @F.arrow_udf("struct<first: int, second: int>")
    def cell_of(embedding: pa.Array) -> pa.Array:
        unit = _unit(_matrix(embedding))
        halves = [_distances(h, book).argmin(1).astype(np.int32) for h, book in zip((unit[:, :half], unit[:, half:]), books, strict=True)]
        return pa.StructArray.from_arrays([pa.array(h) for h in halves], names=["first", "second"])

    indexed = materialize(distinct.withColumn("cell", cell_of("embedding")).select("*", "cell.*").drop("cell"), "vector-index")
    sizes = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for row in indexed.groupBy("first", "second").count().collect():  # at most one row per pair of centroids
        sizes[row["first"], row["second"]] = row["count"]
    total = int(sizes.sum())
    wanted, blocks = max(1_000, int(total * share)), -(-total // BLOCK)

    @F.arrow_udf("double")
    def radius_of(embedding: pa.Array) -> pa.Array:
        unit = _unit(_matrix(embedding))
        near, far = _distances(unit[:, :half], books[0]), _distances(unit[:, half:], books[1])
        return pa.array([search_radius(a, b, sizes, wanted) for a, b in zip(near, far, strict=True)], pa.float64())

    asking = by_id.filter("asks").select(F.col("vec_id").alias("query_id"), "same")
    searched = materialize(indexed.join(asking.select("same").distinct(), "same", "left_semi").select(
        F.col("number").alias("query"), "embedding", radius_of("embedding").alias("radius")), "vector-queries")
    everywhere = searched.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    stored = indexed.select("number", "embedding", "first", "second",
                            F.pmod(F.xxhash64("number"), F.lit(max(blocks, 1))).cast("int").alias("block"))
    found = everywhere.groupBy("block").cogroup(stored.groupBy("block")).applyInArrow(
        lambda q, v: _best(q, v, books, k + 1), "query long, number long, score double")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "number")
    top = found.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)

    expanded = top.join(indexed.select("number", "ids"), "number").select("query", "score", F.explode("ids").alias("vec_id"))
    asked = asking.join(indexed.select("same", F.col("number").alias("query")), "same").select("query_id", "query")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(expanded, "query").filter(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
