"""Run checks, monitors and audits over a data directory. A `check_` query passes if it returns no rows."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.expressions import text
from fleetmart.functions.instants import HOUR
from fleetmart.models.events import label_events
from fleetmart.models.star import Sources, Star, read_raw
from fleetmart.models.status import LOOKBACK, station_status
from fleetmart.quality import monitors, offenders
from fleetmart.quality.suite import check_models
from fleetmart.sources.inputs import read_input
from fleetmart.sources.locations import materialize, scratch


def quality_report_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and status for the 15 checks on the status table and the event log."""
    raw = read_raw(spark, data_dir)
    return check_models(
        {
            "silver_station_status": station_status(raw),
            "silver_station_events": label_events(raw),
        }
    )


def quality_report_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and status for the 29 checks on the dimensions, facts and marts."""
    return check_models(Star.read(spark, data_dir).gold_models())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 44 checks and return a single report."""
    star = Star.read(spark, data_dir)
    # No check or fact uses these columns, and they would account for most of the materialized size.
    status = materialize(
        star.status.drop("_source_file", "_ingested_at", "last_reported_at"),
        "status",
        compact=True,
    )
    silver = {
        "silver_station_status": status,
        "silver_station_events": label_events(star.sources.raw),
    }
    return check_models(silver | star.gold_models(status))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness of the status and catalog loads as of each hourly run."""
    sources = Sources.read(spark, data_dir)
    check_times = monitors.generate_check_times(sources.raw, every=HOUR)

    def build_freshness_report(
        name: str, df: DataFrame, thresholds: monitors.FreshnessThresholds
    ) -> DataFrame:
        history = monitors.freshness_history(df, thresholds, check_times)
        return history.selectExpr(
            "checked_at", f"{text(name)} AS source_table", "* EXCEPT (checked_at)"
        )

    status_report = build_freshness_report(
        "station_status_raw", sources.raw, monitors.STATUS_FRESHNESS_THRESHOLDS
    )
    return status_report.union(
        build_freshness_report(
            "catalog_loads", sources.catalog, monitors.CATALOG_FRESHNESS_THRESHOLDS
        )
    )


def stall_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stall alert history at six-hour intervals."""
    raw = read_raw(spark, data_dir)
    return monitors.stall_history(
        raw, monitors.generate_check_times(raw, every=6 * HOUR)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the status table."""
    return offenders.find_missing_values(read_raw(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range counts, dock totals, report lags and fill rates in the status table."""
    return offenders.find_out_of_range_values(read_raw(spark, data_dir))


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status rows with rescued data."""
    return offenders.find_schema_drift(read_raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw service flags that are neither 0 nor 1."""
    return offenders.find_invalid_flags(read_raw(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (station, capture) keys in the raw table, and report whether their values conflict."""
    return offenders.find_duplicate_captures(read_raw(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the stored station history."""
    return offenders.find_duplicate_version_keys(
        read_input(spark, data_dir, "station_versions")
    )


def check_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with multiple open versions in the stored history."""
    return offenders.find_multiple_open_versions(
        read_input(spark, data_dir, "station_versions")
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting stations missing from all catalog loads, and catalog regions missing from all region lists."""
    sources = Sources.read(spark, data_dir)
    missing_stations = offenders.find_missing_parent_keys(
        "station_status_raw", sources.raw, "station_id", sources.catalog
    )
    return missing_stations.union(
        offenders.find_missing_parent_keys(
            "catalog_loads", sources.catalog, "region_id", sources.regions
        )
    )


def check_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose facts map to the dimension's unknown member."""
    return offenders.find_orphan_stations(Star.read(spark, data_dir).facts)


def check_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose catalog capacity is less than half their reported dock count."""
    return offenders.find_implausible_capacities(Star.read(spark, data_dir).facts)


def check_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate station ids within each catalog load."""
    return offenders.catalog_defects(read_input(spark, data_dir, "catalog_loads"))


def status_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the status table into accepted and quarantined rows, and return the latter with their reasons."""
    _, quarantined = offenders.quarantine(
        read_raw(spark, data_dir), scratch(spark, "quarantine")
    )
    return quarantined.select("station_id", "captured_at", "reasons", "_source_file")
