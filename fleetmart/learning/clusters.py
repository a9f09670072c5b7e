"""Cluster stations by daily occupancy profile, for example those that empty or fill up in the morning."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.instants import utc_hour
from fleetmart.functions.ratios import RATE_DECIMALS, to_basis_points
from fleetmart.models.status import drop_null_station_ids, with_fill_rate
from fleetmart.session import run_concurrently
from fleetmart.sources.locations import materialize

_HOURS = range(24)
_PROFILES_PER_TASK = 5_000


@dataclass(frozen=True)
class ClusteringResult:
    """Each station's cluster and distance to its centroid, and each cluster's size and `mean_profile`."""

    stations: DataFrame
    clusters: DataFrame


def daily_profiles(status: DataFrame) -> DataFrame:
    """Return `mean_fill`, `swing` and the mean-centered hourly `profile` of stations with data in all 24 UTC hours."""
    fill_rates = with_fill_rate(drop_null_station_ids(status)).filter(
        "bike_fill_rate IS NOT NULL"
    )
    hourly = fill_rates.groupBy(
        "station_id", *aliased_columns(hour=utc_hour("captured_at"))
    ).agg(
        *aliased_columns(
            fill=f"avg({to_basis_points('bike_fill_rate')}) / {10**RATE_DECIMALS}"
        )
    )
    hourly_means = (
        f"array({', '.join(f'max(if(hour = {hour}, fill, NULL))' for hour in _HOURS)})"
    )
    profiles = (
        hourly.groupBy("station_id")
        .agg(*aliased_columns(hours="count(fill)", means=hourly_means))
        .filter(f"hours = {len(_HOURS)}")
    )
    with_mean = profiles.select(
        "*",
        *aliased_columns(
            mean_fill="aggregate(means, 0D, (total, fill) -> total + fill) / hours"
        ),
    )
    return with_mean.select(
        "station_id",
        "mean_fill",
        *aliased_columns(
            swing="array_max(means) - array_min(means)",
            profile="transform(means, fill -> fill - mean_fill)",
        ),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> ClusteringResult:
    """Cluster profiles with k-means, keeping the best of `num_runs` seeded runs. The result is deterministic."""
    assigned = _assign_clusters(
        materialize(profiles, "profiles"), num_clusters, num_runs
    )
    mean_profile = f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    centroids = assigned.groupBy("cluster_id").agg(
        *aliased_columns(stations="count(*)", mean_profile=mean_profile)
    )
    squared_diffs = "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    distance = aliased_columns(
        distance=f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stations.
    with_centroids = assigned.join(F.broadcast(centroids), "cluster_id")
    return ClusteringResult(
        with_centroids.select(
            "station_id", "mean_fill", "swing", "cluster_id", *distance
        ),
        centroids,
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Add `cluster_id`. K-means initialization depends on row layout, so partition and sort deterministically."""
    count = profiles.count()
    if not count:
        return profiles.selectExpr("*", "0 AS cluster_id")
    repartitioned = profiles.repartition(
        count // _PROFILES_PER_TASK + 2, "station_id"
    ).sortWithinPartitions("station_id")
    points = repartitioned.withColumn("features", array_to_vector("profile")).persist()
    try:
        # The block solver fails when there are fewer distinct profiles than clusters.
        estimators = [
            KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=100, solver="row")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        best_model = min(
            models, key=lambda model: round(model.summary.trainingCost / count, 9)
        )
        return materialize(
            best_model.setPredictionCol("cluster_id")
            .transform(points)
            .drop("features"),
            "assigned",
        )
    finally:
        points.unpersist()
