"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analytics import episodes, flow, patterns, sketches
from fleetmart.models.events import label_events
from fleetmart.models.star import Star, read_raw, read_status
from fleetmart.sources.locations import scratch
from fleetmart.sources.tables import Table


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive observations of an abnormal state into episodes with a start, end and next state."""
    return episodes.build_state_episodes(read_status(spark, data_dir))


def outage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's outage count, time to repair and any ongoing outage."""
    return episodes.summarize_outages(read_status(spark, data_dir))


def frozen_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station appeared operational while the feed repeated a stale report."""
    return episodes.find_stale_periods(read_status(spark, data_dir))


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each station was operational, empty and full per day."""
    return flow.daily_time_in_state(read_status(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bike inflow and outflow per station."""
    return flow.daily_net_flow(read_status(spark, data_dir))


def hourly_fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of available bikes, e-bikes and docks per region."""
    star = Star.read(spark, data_dir)
    return flow.hourly_fleet(star.sources.raw, star.stations)


def rush_hour_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that run out of bikes only during local rush hours."""
    return patterns.rush_hour_empty_rates(read_status(spark, data_dir))


def rolling_station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily station health over a trailing seven-day window."""
    return patterns.rolling_health(read_status(spark, data_dir))


def region_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the region of observations at capture time with their station's current region."""
    star = Star.read(spark, data_dir)
    return patterns.region_reassignments(star.facts, star.stations)


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose bike count is an outlier for their station and hour of day."""
    return patterns.find_bike_count_outliers(read_status(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of report lag per day and region."""
    return sketches.lag_quantiles(Star.read(spark, data_dir).facts)


def approx_fill_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of fill rate per region and hour of day."""
    return sketches.fill_rate_quantiles(Star.read(spark, data_dir).facts)


def approx_affected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations per event type for each day and trailing week, from stored daily summaries."""
    summaries_df = sketches.daily_event_summaries(
        label_events(read_raw(spark, data_dir))
    )
    return sketches.estimate_affected_stations(
        Table(scratch(spark, "event-summaries")).replace(summaries_df)
    )
