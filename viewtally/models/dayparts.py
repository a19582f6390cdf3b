"""Cluster campaigns by their hour-of-day view distribution."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from viewtally.functions.times import utc_hour_of_day
from viewtally.workspace import checkpoint_aggregate

_MAX_ITERATIONS = 300
_NUM_INITS = 4
_MAX_INITS = 20


def cluster_by_daypart(
    views: DataFrame, num_clusters: int = 4, min_views: int = 10, seed: int = 1
) -> DataFrame:
    """Run k-means on the 24 hourly view shares and return each campaign's cluster and distance to its centroid.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint_aggregate(build_hourly_profiles(views, min_views))
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) > num_clusters:
        centroids = [
            centroid.tolist()
            for centroid in _fit_best_kmeans(
                profiles, num_clusters, seed
            ).clusterCenters()
        ]
    else:
        centroids = distinct_profiles
    # Sort by peak hour so that cluster IDs are ordered by time of day.
    centroids.sort(key=lambda centroid: (centroid.index(max(centroid)), centroid))

    def distance_to(centroid):
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    distances = transform(lit(centroids).cast("array<array<double>>"), distance_to)
    return profiles.withColumn("distances", distances).select(
        "campaign_id",
        "view_count",
        (array_position("distances", array_min("distances")) - 1)
        .cast("int")
        .alias("cluster_id"),
        array_min("distances").alias("centre_distance"),
    )


def build_hourly_profiles(views: DataFrame, min_views: int = 1) -> DataFrame:
    """Compute ``profile``, the share of views by UTC start hour, for campaigns with at least ``min_views`` views."""
    shares = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(try_element_at("views_at", hour), lit(0))
        / col("view_count"),
    )
    return (
        views.filter(
            col("start_timestamp").isNotNull() & col("campaign_id").isNotNull()
        )
        .groupBy("campaign_id", utc_hour_of_day("start_timestamp").alias("hour"))
        .count()
        .groupBy("campaign_id")
        .agg(
            F.sum("count").alias("view_count"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("views_at"),
        )
        .filter(col("view_count") >= min_views)
        .select("campaign_id", "view_count", shares.alias("profile"))
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit several initializations in parallel and return the best, as about one in five hits a poor local optimum."""
    features_df = profiles.select(array_to_vector("profile").alias("features"))

    @inheritable_thread_target(profiles.sparkSession)
    def fit(init_idx: int) -> KMeansModel | None:
        model = KMeans(
            k=num_clusters, seed=seed + init_idx, maxIter=_MAX_ITERATIONS, tol=1e-4
        ).fit(features_df)
        sizes = model.summary.clusterSizes
        return model if len(sizes) == num_clusters and min(sizes) > 0 else None

    with ThreadPoolExecutor(_NUM_INITS) as pool:
        for start in range(0, _MAX_INITS, _NUM_INITS):
            if models := [
                model
                for model in pool.map(fit, range(start, start + _NUM_INITS))
                if model
            ]:
                return min(models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(f"k-means left a cluster empty in all {_MAX_INITS} starts")
