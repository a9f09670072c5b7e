"""Streaming queries that process all available data in a data directory and write their tables to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.instants import utc_date
from fleetmart.models.events import FAULT_RULES, SHORTAGE_RULES, label_events
from fleetmart.models.star import Star
from fleetmart.sources.inputs import stream_input
from fleetmart.sources.locations import materialize, scratch
from fleetmart.sources.logs import AppendLog
from fleetmart.streaming import live


def station_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the append-only log of station events."""
    log = AppendLog(scratch(spark, "events"))
    log.append(label_events(_raw_stream(spark, data_dir)))
    return log.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and type before and after fully refreshing a log that ranked shortages above faults."""
    raw_df = _raw_stream(spark, data_dir)
    log = AppendLog(scratch(spark, "events"))
    log.append(label_events(raw_df, SHORTAGE_RULES | FAULT_RULES))
    before_df = log.read().selectExpr("captured_at", "event_type", "true AS is_old")
    log.append(label_events(raw_df), full_refresh=True)
    after_df = log.read().selectExpr("captured_at", "event_type", "false AS is_old")
    return (
        before_df.union(after_df)
        .groupBy(*aliased_columns(capture_date=utc_date("captured_at")), "event_type")
        .agg(
            *aliased_columns(
                events_before="count_if(is_old)", events_after="count_if(NOT is_old)"
            )
        )
    )


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated status table, including all late-arriving rows."""
    return live.LiveStatus(scratch(spark, "status")).follow(
        _raw_stream(spark, data_dir)
    )


def stream_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly occupancy of each region."""
    table = live.LiveHourlyOccupancy(
        scratch(spark, "hourly"), _stations(spark, data_dir)
    )
    return table.follow(_raw_stream(spark, data_dir))


def stream_station_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each station."""
    return live.LiveLatestState(scratch(spark, "board")).follow(
        _raw_stream(spark, data_dir)
    )


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one maintenance alert per sustained service outage."""
    return live.LiveOutageAlerts(scratch(spark, "alerts")).follow(
        _raw_stream(spark, data_dir)
    )


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's capture gaps longer than `MAX_REPORT_GAP`."""
    return live.LiveCaptureGaps(scratch(spark, "silences")).follow(
        _raw_stream(spark, data_dir)
    )


def stream_region_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per hour, region and type."""
    table = live.LiveRegionEvents(
        scratch(spark, "region-events"), _stations(spark, data_dir)
    )
    return table.follow(_raw_stream(spark, data_dir))


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "station_status_raw")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(Star.read(spark, data_dir).stations, "stations", compact=True)
