"""Dashboard datasets and standard operational queries, computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.instants import HOUR
from fleetmart.models.star import Star, read_regions
from fleetmart.serving import dashboard
from fleetmart.serving.moments import daily_states


def ds_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored and chronic station counts, and the mean downtime and empty rates."""
    return dashboard.headline_figures(Star.read(spark, data_dir).health)


def ds_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for every station with coordinates."""
    return dashboard.station_map(Star.read(spark, data_dir).health)


def ds_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly time series for known regions."""
    return dashboard.hourly_series(Star.read(spark, data_dir).hourly)


def ds_health_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of stations by health status."""
    return dashboard.health_mix(Star.read(spark, data_dir).health)


def ds_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region filter options."""
    return dashboard.region_list(read_regions(spark, data_dir))


def needs_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 worst stations by empty rate and by downtime rate, ranking chronic stations separately."""
    return dashboard.attention_lists(Star.read(spark, data_dir).health)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's occupancy by hour of day."""
    return dashboard.daily_rhythm(Star.read(spark, data_dir).hourly)


def system_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system-wide fill rate for each hour."""
    return dashboard.fill_across_regions(Star.read(spark, data_dir).hourly)


def station_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last reported state as of 15:00 UTC on each day."""
    star = Star.read(spark, data_dir)
    return daily_states(star.sources.raw, star.stations, time_of_day=15 * HOUR)
