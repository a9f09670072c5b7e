"""Queries that fully rebuild a model from a data directory, write it to scratch space and read it back."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.models.dimensions import catalog_changes, station_dimension
from fleetmart.models.events import label_events
from fleetmart.models.facts import build_facts_for_write
from fleetmart.models.star import (
    Star,
    read_history,
    read_raw,
    read_regions,
    read_status,
)
from fleetmart.models.status import deduplicate_captures, status_partitioned_by_time
from fleetmart.operators import latest
from fleetmart.operators.lookup import long_history_join
from fleetmart.sources.inputs import read_input
from fleetmart.sources.locations import scratch
from fleetmart.sources.tables import DailyTable, Table


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each station and capture, without casting types."""
    return deduplicate_captures(read_raw(spark, data_dir))


def latest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the latest catalog snapshot."""
    return latest.latest_capture(
        read_input(spark, data_dir, "catalog_loads"), "captured_at"
    )


def station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event log in batch without persisting it."""
    return label_events(read_raw(spark, data_dir))


def silver_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed, deduplicated status table."""
    table = DailyTable(scratch(spark, "status"), "captured_at", prearranged=True)
    return table.replace(status_partitioned_by_time(read_raw(spark, data_dir)))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension."""
    return Table(scratch(spark, "regions")).replace(read_regions(spark, data_dir))


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 station dimension."""
    stations = station_dimension(
        read_history(spark, data_dir), read_regions(spark, data_dir)
    )
    return Table(scratch(spark, "stations")).replace(stations)


def fct_station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the availability fact table."""
    star = Star.read(spark, data_dir)
    table = DailyTable(scratch(spark, "facts"), "captured_at", prearranged=True)
    return table.replace(build_facts_for_write(star.sources.raw, star.stations))


def agg_system_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly occupancy mart."""
    return Table(scratch(spark, "hourly")).replace(Star.read(spark, data_dir).hourly)


def mart_station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station health mart."""
    return Table(scratch(spark, "health")).replace(Star.read(spark, data_dir).health)


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station catalog change, with when it happened and which attributes changed."""
    return catalog_changes(read_history(spark, data_dir))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to every station version valid at its capture time, using the stored bounds."""
    observations = read_status(spark, data_dir).select(
        "station_id", "captured_at", "num_bikes_available"
    )
    versions = read_input(spark, data_dir, "station_versions").select(
        "station_id", "station_name", "capacity", "region_id", "valid_from", "valid_to"
    )
    return long_history_join(observations, versions, ["station_id"], "captured_at")
