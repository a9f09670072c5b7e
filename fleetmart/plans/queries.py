"""Queries that replay the jobs over a data directory in arrival order, using a scratch warehouse."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.expressions import aliased_columns, text
from fleetmart.functions.instants import DAY, EPOCH, timestamp_literal
from fleetmart.functions.json_values import JsonType
from fleetmart.ingest.feeds import (
    REGION_FEED,
    STATION_FEED,
    STATUS_FEED,
    filter_by_feeds,
)
from fleetmart.models.star import Sources, Star, filter_loaded_as_of, read_raw
from fleetmart.models.status import (
    STATUS_KEY,
    LOOKBACK,
    promote_rescued_field,
    status_partitioned_by_time,
)
from fleetmart.operators.latest import max_timestamp, filter_after
from fleetmart.operators.merge import with_merge_action
from fleetmart.plans.build import build_models, publish_if_valid
from fleetmart.plans.jobs import run_catalog_job, run_status_job
from fleetmart.plans.warehouse import Warehouse
from fleetmart.session import run_concurrently
from fleetmart.sources.inputs import read_input
from fleetmart.sources.locations import scratch

# Replay run times, as offsets before the latest load.
_TWO_RUN_OFFSETS = (7 * DAY, timedelta(0))
_THREE_RUN_OFFSETS = (7 * DAY, DAY, timedelta(0))


def daily_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job once per catalog capture in the polls, and return the station dimension."""
    return _replay_catalog_job(
        read_input(spark, data_dir, "feed_polls")
    ).stations.read()


def hourly_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job on all earlier captures, then on the latest one, and return the health mart."""
    polls = read_input(spark, data_dir, "feed_polls")
    warehouse = _replay_catalog_job(polls)
    latest_capture = timestamp_literal(
        max_timestamp(filter_by_feeds(polls, STATUS_FEED), "captured_at") or EPOCH
    )
    for capture_filter in (
        f"captured_at < {latest_capture}",
        f"captured_at >= {latest_capture}",
    ):
        run_status_job(polls.filter(capture_filter), warehouse, datetime.now(UTC))
    return _read_published_health(warehouse, warehouse.sources())


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a week before the latest load, then at that load; return each model's outcome and row count per run."""
    sources = Sources.read(spark, data_dir)
    warehouse = _new_warehouse(spark)
    summaries = []
    for run_number, run_time in enumerate(
        _get_run_times(sources.raw, _TWO_RUN_OFFSETS), start=1
    ):
        results = build_models(sources.as_of(run_time), warehouse, run_time)
        for table in warehouse.models:
            summary_columns = aliased_columns(
                run_number=str(run_number),
                model=text(table.name),
                outcome=text(results[table.name].outcome),
                row_count="count(*)",
                failed_checks=f"{len(results[table.name].failed_checks)}L",
            )
            summaries.append(
                (table.read() if table.exists() else spark.range(0)).agg(
                    *summary_columns
                )
            )
    return reduce(DataFrame.union, summaries)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish using the status rows as of a week before the latest load, then using all rows.

    Returns the published health mart with the number of the attempt that produced it.
    """
    sources = Sources.read(spark, data_dir)
    warehouse = _new_warehouse(spark)
    for attempt, run_time in enumerate(
        _get_run_times(sources.raw, _TWO_RUN_OFFSETS), start=1
    ):
        run_sources = Sources(
            filter_loaded_as_of(sources.raw, run_time), sources.catalog, sources.regions
        )
        publish_if_valid(run_sources, warehouse, label=str(attempt))
    published_attempt = warehouse.health.current().notes.get("label", "NULL")
    return _read_published_health(warehouse, sources).selectExpr(
        "*", f"int({published_attempt}) AS published_attempt"
    )


def lookback_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows an incremental run would read if the status table was last refreshed a day earlier."""
    raw = read_raw(spark, data_dir)
    (last_run,) = _get_run_times(raw, [DAY])
    high_watermark = max_timestamp(filter_loaded_as_of(raw, last_run), "captured_at")
    return filter_after(
        raw, "captured_at", high_watermark - LOOKBACK if high_watermark else EPOCH
    )


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's loads into a status table of earlier loads; return each row with its merge action."""
    earlier, recent = _split_last_day(read_raw(spark, data_dir))
    table = _new_warehouse(spark).status
    table.replace(status_partitioned_by_time(earlier))
    table.upsert(status_partitioned_by_time(recent), STATUS_KEY)
    return with_merge_action(table.read(), earlier, recent, STATUS_KEY)


def upsert_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's loads with the rescued scooter count promoted to a column, null for older rows."""
    earlier, recent = _split_last_day(read_raw(spark, data_dir))
    table = _new_warehouse(spark).status
    table.replace(status_partitioned_by_time(earlier))
    table.upsert(
        promote_rescued_field(
            status_partitioned_by_time(recent),
            "num_scooters_available",
            JsonType.INTEGER,
        ),
        STATUS_KEY,
    )
    return table.read()


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(scratch(spark, "warehouse"))


def _get_run_times(raw: DataFrame, offsets: Sequence[timedelta]) -> list[datetime]:
    last_load = max_timestamp(raw, "_ingested_at") or EPOCH
    return [last_load - offset for offset in offsets]


def _split_last_day(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    (cutoff,) = _get_run_times(raw, [DAY])
    return filter_loaded_as_of(raw, cutoff), filter_after(raw, "_ingested_at", cutoff)


def _replay_catalog_job(polls: DataFrame) -> Warehouse:
    """Run the job once per catalog capture, oldest first. With no captures, run it once to create the tables."""
    warehouse = _new_warehouse(polls.sparkSession)
    captures = (
        filter_by_feeds(polls, STATION_FEED, REGION_FEED)
        .selectExpr("unix_micros(captured_at)")
        .distinct()
        .collect()
    )
    for capture_filter in [
        f"captured_at = timestamp_micros({micros})" for (micros,) in sorted(captures)
    ] or ["false"]:
        run_catalog_job(polls.filter(capture_filter), warehouse, datetime.now(UTC))
    return warehouse


def _read_published_health(warehouse: Warehouse, sources: Sources) -> DataFrame:
    return (
        warehouse.health.read()
        if warehouse.health.exists()
        else Star(sources).health.limit(0)
    )
