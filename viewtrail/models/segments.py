"""Behavioural user segmentation using k-means on log-transformed activity counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.models.layout import repartition_deterministically, round_parameters
from viewtrail.runtime import materialize

ACTIVITY_COLUMNS = ("sessions", "plays", "completes", "searches")

_SEED = 7


def aggregate_viewer_activity(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions into the ``ACTIVITY_COLUMNS`` counts for each user."""
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.sum("content_plays").alias("plays"),
        F.sum("content_completes").alias("completes"),
        F.sum("searches").alias("searches"),
    )


def _fit_centroids(activity: DataFrame, k: int) -> list[list[float]]:
    """Fit up to ``k`` centroids. Users with identical counts are merged into one weighted point."""
    log_features = F.array(*map(F.log1p, ACTIVITY_COLUMNS))
    points = repartition_deterministically(
        activity.groupBy(*ACTIVITY_COLUMNS).count(), *ACTIVITY_COLUMNS
    )
    first_points = [point for (point,) in points.select(log_features).take(k + 1)]
    if len(first_points) <= k:
        return first_points
    estimator = KMeans(k=k, weightCol="count", seed=_SEED, maxIter=100, tol=1e-4)
    model = estimator.fit(points.withColumn("features", array_to_vector(log_features)))
    return round_parameters(model.clusterCenters()).tolist()


def assign_viewer_segments(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's activity counts and ``segment``, numbered from 0 for the least active."""
    activity = materialize(aggregate_viewer_activity(sessions))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.log1p(name) - value) ** 2
            for name, value in zip(ACTIVITY_COLUMNS, centroid)
        )

    centroids = sorted(
        _fit_centroids(activity, k), key=lambda centroid: (sum(centroid), centroid)
    )
    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return activity.withColumn("segment", nearest_index.cast("int"))


def profile_segments(segments: DataFrame) -> DataFrame:
    """Return the user count and centroid of each segment."""
    centroid_cols = (
        F.avg(F.log1p(name)).alias(f"log_{name}") for name in ACTIVITY_COLUMNS
    )
    return segments.groupBy("segment").agg(F.count("*").alias("users"), *centroid_cols)
