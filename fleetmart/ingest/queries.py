"""Ingestion jobs that read from a data directory and write to scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.expressions import text
from fleetmart.ingest.audits import (
    audit_documents,
    summarize_schema_drift,
    summarize_polls,
)
from fleetmart.ingest.catalog import parse_catalog_records, replace_catalog
from fleetmart.ingest.feeds import (
    REGION_FEED,
    STATION_FEED,
    STATUS_FEED,
    Feed,
    count_records,
    filter_by_feeds,
)
from fleetmart.ingest.landing import LandingZone
from fleetmart.ingest.status import RawStatusTable, parse_with_rescue
from fleetmart.models.dimensions import STATION_VERSIONING
from fleetmart.session import run_concurrently
from fleetmart.sources.inputs import read_input, stream_input
from fleetmart.sources.locations import materialize, scratch
from fleetmart.sources.tables import Table


def land_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all polls to the landing zone and return the landed documents with their record counts."""
    landing = LandingZone(scratch(spark, "polls") / "landing")
    landing.land(read_input(spark, data_dir, "feed_polls"))
    with_counts = count_records(landing.landed())
    return with_counts.select(
        "feed",
        "dt",
        "captured_at",
        "source_url",
        "record_key",
        "record_count",
        "payload",
    )


def feed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return poll and record counts per feed and capture."""
    return summarize_polls(read_input(spark, data_dir, "feed_polls"))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status file's parse status, capture time, record count and landing delay."""
    return audit_documents(read_input(spark, data_dir, "status_files"), STATUS_FEED)


def drift_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the status feed: undeclared fields and type mismatches."""
    return summarize_schema_drift(
        read_input(spark, data_dir, "status_files"), STATUS_FEED
    )


def bronze_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status files into a raw table and return it, flagging rows with schema drift."""
    raw_table = RawStatusTable(scratch(spark, "raw"))
    raw_table.ingest(stream_input(spark, data_dir, "status_files"))
    return _select_with_rescue_flag(raw_table.read())


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all readable status files in batch mode, without persisting them."""
    records = parse_with_rescue(read_input(spark, data_dir, "status_files"))
    return _select_with_rescue_flag(records.filter("captured_at IS NOT NULL")).drop(
        "_rescued_data"
    )


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station records of every landed catalog capture."""
    return parse_catalog_records(
        _read_catalog_files(spark, data_dir, STATION_FEED), STATION_FEED
    )


def flatten_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region records of every landed catalog capture."""
    return parse_catalog_records(
        _read_catalog_files(spark, data_dir, REGION_FEED), REGION_FEED
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the station and region tables with each feed's latest capture and return their union."""
    root = scratch(spark, "catalog")

    def refresh(feed: Feed) -> DataFrame:
        refreshed = replace_catalog(
            Table(root / feed.name), _read_catalog_files(spark, data_dir, feed), feed
        )
        return refreshed.selectExpr(
            f"{text(feed.name)} AS feed", "* EXCEPT (_ingested_at)"
        )

    stations, regions = run_concurrently(
        spark, partial(refresh, STATION_FEED), partial(refresh, REGION_FEED)
    )
    return stations.unionByName(regions, allowMissingColumns=True)


def catalog_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the station history from the landed documents, including captures that were never loaded."""
    snapshots = materialize(flatten_catalog(spark, data_dir), "loads")
    return Table(scratch(spark, "history")).replace(STATION_VERSIONING.build(snapshots))


def _read_catalog_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return filter_by_feeds(read_input(spark, data_dir, "catalog_files"), feed)


def _select_with_rescue_flag(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "captured_at",
        *STATUS_FEED.fields,
        "_rescued_data IS NOT NULL AS is_rescued",
        "_rescued_data",
        "_source_file",
    )
