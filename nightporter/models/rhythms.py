"""Clustering of logins by hourly activity profile, e.g. office staff, shift workers, automation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, lit

from nightporter.operators.behaviour import HOURS_PER_DAY, hourly_counts
from nightporter.sources.scratch import materialize

_SEEDS = (1, 2, 3)


def profiles(logins: DataFrame, min_logins: int = 20) -> DataFrame:
    """Compute the hourly distribution (``profile``) of each login with ``min_logins`` or more rows."""
    return (
        logins.withColumn("hour", F.hour("logon_time"))
        .groupBy("login")
        .agg(count("*").alias("logins"), hourly_counts().alias("counts"))
        .filter(col("logins") >= min_logins)
        .selectExpr("login", "logins", "transform(counts, n -> n / logins) profile")
    )


def _fit_best_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit several seeds and keep the best, as k-means can yield empty or outlier-only clusters."""
    models = (
        KMeans(k=n_clusters, seed=seed, maxIter=50, tol=1e-3).fit(points)
        for seed in _SEEDS
    )
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )


def cluster_logins(
    logins: DataFrame, centroids_path: str, n_clusters: int = 5
) -> DataFrame:
    """Return each login's ``cluster_id`` and its ``distance`` from the cluster centroid.

    Each cluster's centroid and size are written to ``centroids_path``, which must not exist yet.
    """
    points = materialize(profiles(logins))
    n_clusters = min(n_clusters, points.select("profile").distinct().count())
    if n_clusters > 1:
        points = points.withColumn("features", array_to_vector("profile"))
        points = (
            _fit_best_kmeans(points, n_clusters)
            .setPredictionCol("cluster_id")
            .transform(points)
        )
    else:
        points = points.withColumn("cluster_id", lit(0))

    centroid = array(*[expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY)])
    centroids = points.groupBy("cluster_id").agg(
        count("*").alias("size"), centroid.alias("mean_profile")
    )
    centroids.write.parquet(centroids_path)
    centroids = points.sparkSession.read.schema(centroids.schema).parquet(
        centroids_path
    )
    squared_diffs = "zip_with(profile, mean_profile, (a, b) -> (a - b) * (a - b))"
    # Safe to broadcast: one row per cluster, regardless of the number of logins.
    return points.join(broadcast(centroids), "cluster_id").selectExpr(
        "login",
        "logins",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) distance",
    )
