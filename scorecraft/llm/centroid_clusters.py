"""Centroid clusters of embedding vectors, exact in whole numbers.

Most distances are never computed: for four points, Ptolemy's inequality bounds
the distance of a vector to a centroid from below by their distances to two
pivots, and the vectors' distances to all pivots are computed once and stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_embeddings
from scorecraft.session import fresh_path
from scorecraft.sources.files import write_parquet

PLACED = "vec_id long, cluster int, distance long"
# Components beyond this would let a squared distance leave a long.
LARGEST = 1 << 26
# Pivot distances are stored as 4-byte floats; this covers their rounding and that of the bound itself.
ROUNDING = 1e-6


def _matrix(column: pa.Array, width: int, dtype) -> np.ndarray:
    """A list column whose rows all have ``width`` values, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(dtype)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in points], axis=1).astype(np.float64))


class Pivots:
    """Fixed points, paired with their neighbours, that bound distances from below."""

    def __init__(self, points: np.ndarray):
        self.points = points
        apart = _distances(points, points)
        self.pairs = [(i, j, apart[i, j]) for i in range(len(points)) for j in (i + 1, i + 2)
                      if j < len(points) and apart[i, j] > 0]

    def bounds(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """A value never above the distance of each vector to each centroid, from the vectors' ``cached`` pivot
        distances: |xp cq - xq cp| / pq for the pivots p and q of every pair."""
        to_pivots = _distances(centroids, self.points)
        best = np.zeros((len(cached), len(centroids)))
        for p, q, apart in self.pairs:
            one = np.outer(cached[:, p], to_pivots[:, q])
            other = np.outer(cached[:, q], to_pivots[:, p])
            np.maximum(best, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=best)
        return best * (1 - ROUNDING)


def nearest(
    vectors: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, int]:
    """(cluster, squared distance, exact distances computed) for every vector; of equally near centroids the first.

    The centroid with the lowest bound is measured first; of the others, only
    those whose bound does not exceed that distance.
    """
    bound = pivots.bounds(cached, centroids)
    cluster = bound.argmin(axis=1)
    apart = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    measured = len(vectors)
    guess = cluster.copy()
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((guess != c) & (bound[:, c] ** 2 <= distance))
        measured += len(rows)
        own = _squared(vectors[rows], centroid)
        closer = (own < distance[rows]) | ((own == distance[rows]) & (c < cluster[rows]))
        cluster[rows[closer]] = c
        distance[rows[closer]] = own[closer]
    return cluster, distance, measured


def whole_vectors(embeddings: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, v) for vectors of exactly ``width`` finite components, each turned into floor(scale * x).

    Others are left out: null vectors, other lengths, null, NaN or infinite
    components, and any beyond 2^26 after scaling.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    )
    return embeddings.where(usable).select("vec_id", F.transform(scaled, lambda x: x.cast("int")).alias("v"))


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of k-means in whole numbers.

    The first centroids are the vectors with the smallest hash of ``seed`` and
    vec_id; they are the pivots too.  A round assigns every vector to its nearest
    centroid (of equally near ones the first) and moves each non-empty centroid to
    the floor of its vectors' mean.  Only sums for each cluster reach the Spark
    driver.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 of the
    cluster's last centroid.  Vectors that ``whole_vectors`` leaves out give no row;
    a table with fewer usable vectors has fewer clusters, an empty one no rows.
    Repeated rows are counted each.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    whole = whole_vectors(embeddings, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(order.alias("h"), "v").orderBy("h", "v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"{PLACED}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["v"] for r in first], np.int64)
    pivots = Pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cached = _distances(_matrix(batch.column("v"), width, np.int64), pivots.points).astype(np.float32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(cached.reshape(-1)), cached.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists.cast(pa.list_(pa.float32()))], names=["vec_id", "v", "to_pivots"]
            )

    vectors = write_parquet(
        whole.mapInArrow(measure, "vec_id long, v array<int>, to_pivots array<float>"), fresh_path(spark, "pivots")
    )

    def assigned(batch: pa.RecordBatch, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column("v"), width, np.int64)
        cached = _matrix(batch.column("to_pivots"), len(pivots.points), np.float64)
        return own, *nearest(own, cached, points, pivots)[:2]

    def sums(points: np.ndarray):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, cluster, _ = assigned(batch, points)
                counts = np.bincount(cluster, minlength=len(points))
                totals = np.zeros((len(points), width), np.int64)
                np.add.at(totals, cluster, own)
                held = np.flatnonzero(counts)
                places = np.tile(np.arange(-1, width, dtype=np.int32), len(held))  # -1 holds the count
                values = np.column_stack([counts[held], totals[held]]).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(held, width + 1).astype(np.int32)), pa.array(places), pa.array(values)],
                    names=["cluster", "place", "value"],
                )
        return task

    for _ in range(rounds):
        parts = vectors.mapInArrow(sums(centroids), "cluster int, place int, value long")
        moved: dict[int, dict[int, int]] = {}
        for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s")).collect():
            moved.setdefault(row["cluster"], {})[row["place"]] = int(row["s"])
        centroids = centroids.copy()
        for c, total in moved.items():
            centroids[c] = [total[i] // total[-1] for i in range(width)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    last = vectors.mapInArrow(place, PLACED)
    totals = {r["cluster"]: r["s"] for r in last.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    table = spark.createDataFrame(
        [(c, totals[c], sum(totals.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c in sorted(totals)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return last.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored embedding's cluster, with distances and the centroid's checksum."""
    return cluster_vectors(read_embeddings(spark, folder))
