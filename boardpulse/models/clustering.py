"""Cluster users by their event type distribution using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import is_event
from boardpulse.model import EVENT_TYPES
from boardpulse.sources.workspace import materialize

Point = list[float]

# Profile-to-centroid distances within this tolerance are floating-point noise.
EPSILON = 1e-12


def _build_profiles(logs: DataFrame, min_events: int) -> DataFrame:
    """Compute each user's fraction of events by type, with one column per event type."""
    fractions = [
        (F.count_if(is_event(event)) / F.count("*")).alias(event)
        for event in EVENT_TYPES
    ]
    return (
        logs.filter(is_event(*EVENT_TYPES))
        .groupBy("user_id")
        .agg(F.count("*").alias("event_count"), *fractions)
        .filter(F.col("event_count") >= min_events)
    )


def _distances(points: list[Point]) -> Column:
    """Return an array of Euclidean distances from the row's profile to each of ``points``."""

    def euclidean_distance(point: Point) -> Column:
        diffs = [F.col(event) - value for event, value in zip(EVENT_TYPES, point)]
        return F.sqrt(sum(diff * diff for diff in diffs))

    return F.array(*map(euclidean_distance, points))


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_cluster_means(
    profiles_df: DataFrame, centroids: list[Point]
) -> dict[int, Point]:
    """Return the mean profile of each cluster, omitting empty clusters."""
    means_df = profiles_df.groupBy(_nearest_centroid(centroids).alias("group")).avg(
        *EVENT_TYPES
    )
    return {cluster_id: mean for cluster_id, *mean in sorted(means_df.collect())}


def _reseed_empty_clusters(
    profiles_df: DataFrame, centroids: list[Point], k: int
) -> tuple[list[Point], list[Point]]:
    """Reseed empty clusters with the farthest profiles; return the centroids and cluster means."""
    while True:
        means = _compute_cluster_means(profiles_df, centroids)
        centroids = [centroids[cluster_id] for cluster_id in means]
        if len(centroids) == k:
            break
        distances_df = profiles_df.select(
            F.array_min(_distances(centroids)).alias("gap"), *EVENT_TYPES
        )
        max_distance, *farthest_profile = distances_df.orderBy(
            F.desc("gap"), *EVENT_TYPES
        ).first()
        if max_distance <= EPSILON:
            break
        centroids.append(farthest_profile)
    return centroids, list(means.values())


def _fit_centroids(
    profiles_df: DataFrame, k: int, seed: int
) -> tuple[list[Point], list[Point]]:
    """Fit k-means and return the centroids and cluster means.

    If there are at most ``k`` distinct profiles, they are used directly as the centroids.
    """
    distinct_profiles = sorted(
        map(list, profiles_df.select(*EVENT_TYPES).distinct().take(k + 1))
    )
    if len(distinct_profiles) <= k:
        centroids = distinct_profiles or [[0.0] * len(EVENT_TYPES)]
        return centroids, centroids
    features_df = profiles_df.select(
        array_to_vector(F.array(*EVENT_TYPES)).alias("features")
    )
    fitted_centroids = (
        KMeans(k=k, seed=seed, maxIter=100).fit(features_df).clusterCenters()
    )
    return _reseed_empty_clusters(
        profiles_df, [centroid.tolist() for centroid in fitted_centroids], k
    )


def cluster_users(
    logs: DataFrame, k: int = 4, min_events: int = 10, seed: int = 0
) -> DataFrame:
    """Assign users with at least ``min_events`` events to ``k`` clusters by event distribution.

    There are fewer clusters only if there are fewer than ``k`` distinct profiles. ``distance`` is
    the Euclidean distance from the user's profile to their cluster mean.
    """
    profiles_df = materialize(_build_profiles(logs, min_events))
    centroids, means = _fit_centroids(profiles_df, k, seed)
    return (
        profiles_df.withColumn("cluster_id", _nearest_centroid(centroids))
        .withColumn("distance", F.get(_distances(means), "cluster_id"))
        .drop(*EVENT_TYPES)
    )
