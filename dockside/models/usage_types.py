"""Classify stations into usage types, such as residential or office, with k-means on their daily profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions.clock import hour_of_day
from dockside.operators.cleaning import status_with_utilization
from dockside.operators.utilization import with_local_time
from dockside.session import materialize

_HOURS = range(24)
_MAX_ATTEMPTS = 10
_MIN_REASSIGNMENT_GAIN = 0.005


def build_daily_profiles(
    status_log: DataFrame, stations: DataFrame, systems: DataFrame
) -> DataFrame:
    """Build each station's ``profile``: its mean utilization rate per local hour minus its overall mean."""
    readings = with_local_time(
        status_with_utilization(status_log, stations, "system_id", "fetched_at"),
        systems,
    )
    hourly_stats = readings.groupBy(
        "station_id", hour_of_day("local_time").alias("hour")
    ).agg(F.count("*").alias("polled"), F.sum("rate").alias("total"))
    hourly_means = [
        F.max(F.when(F.col("hour") == hour, F.col("total") / F.col("polled")))
        for hour in _HOURS
    ]
    station_stats = hourly_stats.groupBy("station_id").agg(
        F.sum("polled").alias("readings"),
        (F.sum("total") / F.sum("polled")).alias("overall"),
        F.array(*hourly_means).alias("means"),
    )
    # Round so that profiles differing only by floating-point summation order compare equal.
    profile = F.transform(
        "means",
        lambda mean: F.coalesce(
            F.rint((mean - F.col("overall")) * 1e12) / 1e12, F.lit(0.0)
        ),
    )
    return station_stats.select("station_id", "readings", profile.alias("profile"))


def fit(
    profiles: DataFrame, num_clusters: int = 4, iterations: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Return the stations with their ``usage_type`` and ``distance`` to its centroid, and the centroids.

    ``num_clusters`` is capped at the number of distinct profiles. If k-means has not converged after ``iterations``,
    stations are reassigned until none is significantly closer to another centroid. A run that ends with an empty
    cluster is retried with a new seed.
    """
    profiles = materialize(profiles)
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    for attempt in range(_MAX_ATTEMPTS):
        clustered = _cluster_profiles(profiles, num_clusters, attempt, iterations)
        while (centroids := _compute_centroids(clustered)).count() == num_clusters:
            distances = _centroid_distances(centroids)
            assigned_dist = F.get(distances, F.col("usage_type"))
            min_dist = F.array_min(distances)
            if clustered.where(
                assigned_dist - min_dist > _MIN_REASSIGNMENT_GAIN
            ).isEmpty():
                return (
                    clustered.select(
                        "station_id",
                        "readings",
                        "usage_type",
                        assigned_dist.alias("distance"),
                    ),
                    centroids,
                )
            clustered = materialize(
                clustered.withColumn(
                    "usage_type",
                    (F.array_position(distances, min_dist) - 1).cast("int"),
                )
            )
    raise RuntimeError(f"k-means left a type empty in each of {_MAX_ATTEMPTS} attempts")


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    return materialize(
        clustered.groupBy("usage_type").agg(
            F.count("*").alias("stations"), centroid.alias("centre")
        )
    )


def _centroid_distances(centroids: DataFrame) -> Column:
    """Return an array of the distances from a profile to each centroid, ordered by ``usage_type``."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.array(
        *(euclidean_distance(F.lit(row.centre)) for row in sorted(centroids.collect()))
    ).cast("array<double>")


def _cluster_profiles(
    profiles: DataFrame, num_clusters: int, attempt: int, iterations: int
) -> DataFrame:
    if num_clusters < 2:
        return profiles.withColumn("usage_type", F.lit(0))
    kmeans = KMeans(
        featuresCol="profile",
        predictionCol="usage_type",
        k=num_clusters,
        seed=attempt,
        initSteps=2 + attempt,
        maxIter=iterations,
        tol=1e-5,
    )
    return kmeans.fit(profiles).transform(profiles)
