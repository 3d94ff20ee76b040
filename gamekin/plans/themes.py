"""Unsupervised learning on description weights: k-means clustering ("shelves") and dimensionality reduction.

Input weights have the schema ``(appid, term, weight)``. The fitted centroids and principal directions are plain
DataFrames, so they can be stored and applied to new games later.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.operators import linear
from gamekin.operators.links import Links
from gamekin.sources.workspace import Staged, checkpoint, stage

# k-means has converged once at most this fraction of games are closer to another cluster's centroid.
MAX_REASSIGNED_FRACTION = 0.05
MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def shelves(weights: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Cluster games with k-means over the full vocabulary.

    Returns assignments as ``(appid, cluster_id, squared_distance)`` and centroids as ``(cluster_id, term, weight)``.
    """
    matrix = as_matrix(weights)
    assignments = stage(
        linear.approximate_kmeans(matrix, count).toDF("appid", "cluster_id")
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        centroids = checkpoint(_compute_centroids(matrix, assignments))
        game_distances = checkpoint(
            _centroid_distances(matrix, centroids).join(assignments.frame, "appid")
        )
        assigned_distance = F.col("distances")[F.col("cluster_id")]
        num_to_reassign = game_distances.filter(
            assigned_distance > F.col("nearest.squared_distance") + 1e-9
        ).count()
        log.info(
            "Pass %d: %d of %d games are nearer to another shelf",
            iteration,
            num_to_reassign,
            assignments.rows,
        )
        if num_to_reassign <= MAX_REASSIGNED_FRACTION * assignments.rows:
            return (
                game_distances.select(
                    "appid", "cluster_id", assigned_distance.alias("squared_distance")
                ),
                centroids,
            )
        assignments = stage(game_distances.select("appid", "nearest.cluster_id"))
    raise RuntimeError(f"The shelves have not settled after {MAX_ITERATIONS} passes")


def assign_nearest_clusters(weights: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``(appid, cluster_id, squared_distance)`` for each game's nearest centroid from ``shelves``."""
    return _centroid_distances(as_matrix(weights), centroids).select(
        "appid", "nearest.cluster_id", "nearest.squared_distance"
    )


def latent_directions(weights: DataFrame | Links, count: int) -> DataFrame:
    """Return the orthonormal principal directions of the weights as ``(term, loadings)``, most significant first."""
    return linear.principal_directions(as_matrix(weights), count).toDF(
        "term", "loadings"
    )


def latent_vectors(weights: DataFrame | Links, directions: DataFrame) -> DataFrame:
    """Project each game onto ``latent_directions``, returning ``(appid, vector)``."""
    count = directions.agg(F.max(F.size("loadings"))).first()[0] or 0
    return linear.project(
        as_matrix(weights), directions.toDF("feature", "loadings"), count
    ).toDF("appid", "vector")


def explode_components(vectors: DataFrame) -> DataFrame:
    """Explode ``latent_vectors`` to long format ``(appid, component, coordinate)``, with 1-based component numbers."""
    exploded = vectors.select("appid", F.posexplode("vector"))
    return exploded.selectExpr(
        "appid", "bigint(pos + 1) AS component", "col AS coordinate"
    )


def as_matrix(weights: DataFrame | Links) -> Links:
    """Materialize the weights as a sparse matrix, so that fitting and projection can share one copy."""
    if isinstance(weights, Links):
        return weights
    return linear.as_matrix(
        weights.selectExpr("appid AS id", "term AS feature", "weight")
    )


def _compute_centroids(matrix: Links, assignments: Staged) -> DataFrame:
    """Compute the mean vector of each cluster."""
    cluster_sizes = F.broadcast(assignments.frame.groupBy("cluster_id").count())
    entries = matrix.joined(
        by_own=assignments.derive(assignments.frame.withColumnRenamed("appid", "id"))
    )
    sums = entries.groupBy("cluster_id", F.col("feature").alias("term")).agg(
        F.sum("weight").alias("total")
    )
    return sums.join(cluster_sizes, "cluster_id").selectExpr(
        "cluster_id", "term", "total / count AS weight"
    )


def _centroid_distances(matrix: Links, centroids: DataFrame) -> DataFrame:
    """Return each game's map of squared ``distances`` by cluster, and the ``nearest``. Assumes unit-norm games."""
    cluster_norms = sorted(
        centroids.groupBy("cluster_id").agg(F.sum(F.col("weight") ** 2)).collect()
    )
    loadings = F.array(
        *(
            F.sum(F.when(F.col("cluster_id") == cluster_id, F.col("weight")))
            for cluster_id, _ in cluster_norms
        )
    )
    model = centroids.groupBy(F.col("term").alias("feature")).agg(
        loadings.cast("array<double>").alias("loadings")
    )

    cluster_ids = F.lit([cluster_id for cluster_id, _ in cluster_norms]).cast(
        "array<bigint>"
    )
    squared_norms = F.lit([squared_norm for _, squared_norm in cluster_norms]).cast(
        "array<double>"
    )
    distances = F.zip_with(
        "products",
        squared_norms,
        lambda dot, squared_norm: F.greatest(1 + squared_norm - 2 * dot, F.lit(0.0)),
    )
    game_distances = linear.project(matrix, model, len(cluster_norms)).select(
        F.col("id").alias("appid"),
        distances.alias("squared_distance"),
        cluster_ids.alias("cluster_id"),
    )
    return game_distances.select(
        "appid",
        F.map_from_arrays("cluster_id", "squared_distance").alias("distances"),
        F.array_min(F.arrays_zip("squared_distance", "cluster_id")).alias("nearest"),
    )
