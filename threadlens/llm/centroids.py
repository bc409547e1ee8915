"""Clusters of vectors around centroids, in whole numbers and JVM expressions alone.

Components become integers, so distances, means and ties are exact and runs agree. Every
round is one scan: the centroids stand in the plan as literal arrays, each row finds its
nearest one, and column sums per cluster are combined before the shuffle. Only these
sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import store

# Larger components would give squared distances beyond 64 bits.
LARGEST = 2**26


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """(id, vector array<bigint>) with every component x as floor(``scale`` * x).

    Vectors that are null, of another length, hold a null, NaN or infinite component or one
    of ``LARGEST`` or more after scaling are left out.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * F.lit(float(scale)))
    rows = table.select(F.col(id_col).alias("id"), scaled.alias("vector")).where(F.size("vector") == dims)
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.where(fits).select("id", F.transform("vector", lambda x: F.floor(x)).alias("vector"))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct (distance, cluster) of the nearest centroid by squared distance; ties go to the smaller number."""
    options = F.transform(F.lit(centroids), lambda centroid, i: F.struct(
        F.aggregate(
            F.zip_with(vector, centroid, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda s, d: s + d
        ).alias("distance"),
        i.alias("cluster")))
    return F.array_min(options)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 with ``seed``, in that order; equal ids go by vector."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    return [list(r["vector"]) for r in rows]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    rows = vectors.withColumn("cluster", nearest(F.col("vector"), centroids)["cluster"]).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *sums).collect()
    moved = list(centroids)
    for row in rows:
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(len(centroids[0]))]
    return moved


def cluster_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
    dims: int = 64, clusters: int = 16, scale: int = 64, rounds: int = 3, seed: int = 1,
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every vector that takes part.

    ``inertia`` adds up the squared distances of all vectors, ``cluster_inertia`` those of the
    vector's own cluster; ``centroid`` is the cluster's final one. Repeated rows count each
    time, and a null id is kept. Fewer vectors than ``clusters`` give fewer clusters, and a
    table without usable vectors gives no rows. See ``whole_vectors`` for what is left out.
    """
    vectors = whole_vectors(table, id_col, vector_col, dims, scale)
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        centroids = [[0] * dims]
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    assigned = store(
        vectors.select("id", nearest(F.col("vector"), centroids).alias("best")).select("id", "best.cluster", "best.distance"),
        "clusters")
    totals = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = F.lit([totals.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return assigned.select(
        F.col("id").alias(id_col), "cluster", "distance", per_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(totals.values())).cast("bigint").alias("inertia"),
        F.lit(centroids).cast("array<array<bigint>>")[F.col("cluster")].alias("centroid"))


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components, written as decimal numbers with commas between."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ",").cast("binary"), 256)
