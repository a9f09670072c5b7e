"""Jobs that train and evaluate models on a data directory. Metrics are logged and written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.learning.clusters import cluster_profiles, daily_profiles
from fleetmart.learning.occupancy import forecast_fill, predict_emptying
from fleetmart.learning.outages import predict_faults
from fleetmart.models.star import read_raw, read_status
from fleetmart.sources.locations import scratch
from fleetmart.sources.tables import Table


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to four clusters by daily occupancy profile, and store the cluster centroids."""
    clustering = cluster_profiles(daily_profiles(read_status(spark, data_dir)))
    Table(scratch(spark, "cluster-profiles")).replace(clustering.clusters)
    return clustering.stations


def fill_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three-hour-ahead fill rate forecast and the actual value, for the last three days."""
    return forecast_fill(read_raw(spark, data_dir)).record(
        Table(scratch(spark, "forecast-quality"))
    )


def empty_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a non-empty station is empty three hours later, for the last three days."""
    return predict_emptying(read_raw(spark, data_dir)).record(
        Table(scratch(spark, "empty-risk-quality"))
    )


def outage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that an operational station has a fault the next day, for the last three days."""
    return predict_faults(read_status(spark, data_dir)).record(
        Table(scratch(spark, "outage-risk-quality"))
    )
