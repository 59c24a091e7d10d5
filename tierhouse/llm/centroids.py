"""Clusters of whole-number vectors around centroids, computed by Spark's own expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.tables import read_table, stored
from tierhouse.llm.vectors import whole_vectors

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64


def dot(vector: Column, other: Column) -> Column:
    products = F.zip_with(vector, other, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0).cast("bigint"), lambda total, product: total + product)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """The nearest centroid as (distance, cluster); of equally near ones that with the smallest number.

    The squared distance is ``x.x - 2 x.c + c.c``, and ``x.x`` is the same for all centroids.
    """
    literal = lambda c: F.expr(f"array({', '.join(f'{value}L' for value in c)})")
    apart = [
        F.struct((F.lit(sum(v * v for v in c)).cast("bigint") - 2 * dot(vector, literal(c))).alias("apart"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centroids)
    ]
    best = F.array_min(F.array(*apart))
    # The transform names the best centroid, so that it is computed once.
    named = F.transform(
        F.array(best), lambda b: F.struct((b["apart"] + dot(vector, vector)).alias("distance"), b["cluster"].alias("cluster"))
    )
    return F.get(named, F.lit(0))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Vectors drawn by a hash of their ids. Rows without an id come last, and equal ids follow their vectors."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.select(draw.alias("draw"), "vector").orderBy(F.col("draw").asc_nulls_last(), "vector").limit(clusters)
    return [list(row.vector) for row in chosen.collect()]


def move_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays.

    Sums of single components are partially aggregated before the shuffle, so one row for each
    cluster and task crosses it, and one for each cluster reaches the driver.
    """
    sums = (F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0])))
    placed = vectors.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
    moved = list(centroids)
    for cluster, n, *totals in placed.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // n for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """``vectors`` (vec_id, vector) with ``cluster`` and its squared ``distance``, and the final centroids.

    All vectors have the same number of whole components. Fewer vectors than ``clusters`` give as many
    centroids as there are vectors. A repeated row counts, and is placed, each time. No vectors
    give no rows. ``vectors`` is read once in each round, so it should be stored.
    """
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.selectExpr("*", "0 cluster", "0L distance"), []
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids)
    found = vectors.withColumn("found", nearest(F.col("vector"), centroids))
    return found.select(*vectors.columns, "found.cluster", "found.distance"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's cluster with its distance, and how tight this cluster and all clusters are.

    Embeddings that are NULL, hold a component that is NULL or not finite, or have another
    number of components than 64 are left out.
    """
    embeddings = read_table(spark, sf_dir, "embeddings").where(F.size("embedding") == DIMENSIONS)
    found, centroids = cluster_vectors(stored(whole_vectors(embeddings, SCALE), "vectors"))
    found = stored(found.select("vec_id", "cluster", "distance"), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    described = [(i, sums[i], sum(sums.values()), digest(c)) for i, c in enumerate(centroids) if i in sums]
    tightness = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(tightness), "cluster").select("vec_id", *tightness.columns[:1], "distance", *tightness.columns[1:])
