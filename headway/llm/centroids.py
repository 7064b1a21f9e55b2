"""Groups vectors around centroids with exact integer distances, most of which a pivot table saves.

The distances from every vector to a few fixed pivots are stored once. By the triangle
inequality, a vector is at least as far from a centroid as their distances to any pivot
differ, so in each round only centroids that this bound cannot rule out are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.shared import stored

SCALE = 64
DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
ROWS = 4096
# Squared distances of whole vectors must fit in 64 bits.
LARGEST = 1 << 26
# Share by which bounds are loosened, far above the rounding of square roots.
SLACK = 1e-9


def whole_numbers(embedding: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null for vectors of another length or with missing numbers."""
    usable = (F.size(embedding) == dimensions) & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.when(usable, whole)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, vector) with the distance to each pivot."""
    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                own = _matrix(part.column("vector"), pivots.shape[1])
                apart = np.sqrt(np.stack([_squares(own, p) for p in pivots], 1).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * len(pivots),
                                                             apart.ravel())], [*part.schema.names, "to_pivots"])

    return vectors.mapInArrow(run, vectors.schema.simpleString()[7:-1] + ", to_pivots array<double>")


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its exact squared distance."""
    known = np.sqrt(np.stack([_squares(centroids, p) for p in pivots], 1).astype(float))
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - known[None, :, p]) - SLACK * (1 + known[None, :, p]), out=least)
    least = np.square(np.maximum(least * (1 - SLACK), 0))
    cluster = least.argmin(1)
    best = np.empty(len(vectors), np.int64)
    for c in range(len(centroids)):
        own = np.flatnonzero(cluster == c)
        best[own] = _squares(vectors[own], centroids[c])
    for c in range(len(centroids)):
        left = np.flatnonzero((least[:, c] <= best) & (cluster != c))
        found = _squares(vectors[left], centroids[c])
        nearer = (found < best[left]) | ((found == best[left]) & (c < cluster[left]))
        cluster[left[nearer]], best[left[nearer]] = c, found[nearer]
    return cluster, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
            own = _matrix(part.column("vector"), centroids.shape[1])
            yield part, own, *nearest(own, _matrix(part.column("to_pivots"), len(pivots)), centroids, pivots)


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of their vectors; those without vectors stay."""
    width = centroids.shape[1]

    def run(batches):
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, own, cluster, _ in _assigned(batches, centroids, pivots):
            np.add.at(sums, cluster, own)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": counts[used], "sums": list(sums[used])},
                                         pa.schema([("cluster", pa.int64()), ("n", pa.int64()),
                                                    ("sums", pa.list_(pa.int64()))]))

    totals = (table.select("vector", "to_pivots").mapInArrow(run, "cluster long, n long, sums array<long>")
              .groupBy("cluster").agg(F.sum("n").alias("n"),
                                      F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
    new = centroids.copy()
    for row in totals.collect():  # one row per centroid
        new[row.cluster] = np.array(row.sums, np.int64) // row.n
    return new


def clustered(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              scale: int = SCALE, seed: str = "1") -> DataFrame:
    """Clusters of ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    Centroids start as the vectors whose ``seed:vec_id`` has the smallest SHA-256, which are
    also the pivots; fewer vectors give fewer centroids. Vectors of another length, or with
    a null, infinite or undefined component, are left out, and so are null ones. Components
    beyond 2**26 after scaling count as 2**26. Repeated rows are clustered each time, other
    columns are ignored, no rows give no rows. A common vector needs no care, as rows are
    assigned where they lie and only sums are shuffled.
    """
    kept = (vectors.select("vec_id", whole_numbers(F.col("embedding"), dimensions, scale).alias("vector"))
            .where("vector is not null"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(rank, "vector").limit(centroids).collect()
    if not first:
        return kept.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"))])
    pivots = places = np.array([r.vector for r in first], np.int64)
    table = stored(with_pivot_distances(kept, pivots))
    for _ in range(rounds):
        places = moved(table, places, pivots)

    def run(batches):
        for part, _, cluster, distance in _assigned(batches, places, pivots):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(run, table.select("vec_id").schema.simpleString()[7:-1]
                                    + ", cluster int, distance long"))
    sums = {r.cluster: r.s for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), places[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def run_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` around 16 centroids; centroids appear as the SHA-256 of their numbers."""
    found = clustered(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
                            ).drop("centroid")
