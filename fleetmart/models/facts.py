"""The availability fact table: each observation joined to the station version valid at capture time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.instants import timestamp_literal, utc_date, utc_hour
from fleetmart.models.dimensions import UNKNOWN_KEY, UNKNOWN_REGION
from fleetmart.models.status import (
    station_status,
    status_for_lookup,
    status_partitioned_by_time,
    with_fill_rate,
)
from fleetmart.operators.lookup import point_in_time_join
from fleetmart.operators.sizes import fits_broadcast, measured
from fleetmart.session import MAX_OPEN_FILES

_FALLBACKS = {"station_key": UNKNOWN_KEY, **UNKNOWN_REGION}
_STATION_ATTRIBUTES = ("station_key", "region_id", "region_name", "capacity")


def with_station_version(
    observations: DataFrame, stations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the station dimension as of each row's `captured_at`.

    Stations that were never listed, are retired or are between versions default to the unknown member.
    """
    versions = _station_versions(stations, columns)
    matched = point_in_time_join(
        observations, versions, ["station_id"], "captured_at"
    ).drop("valid_from", "valid_to")
    return matched.fillna(
        {name: value for name, value in _FALLBACKS.items() if name in columns}
    )


def availability_facts(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one fact per status row, with its UTC date and hour, fill rate and station version."""
    enriched = with_station_version(status, stations, _STATION_ATTRIBUTES)
    return with_fill_rate(enriched).selectExpr(
        "captured_at",
        f"{utc_date('captured_at')} AS capture_date",
        f"{utc_hour('captured_at')} AS capture_hour",
        "station_id",
        "station_key",
        "region_id",
        "region_name",
        "num_bikes_available",
        "num_ebikes_available",
        "num_docks_available",
        "total_docks",
        "capacity",
        "bike_fill_rate",
        "is_operational",
        "is_empty",
        "is_full",
        "report_lag_seconds",
    )


def build_facts_from_raw(
    raw: DataFrame, stations: DataFrame, slice_width: timedelta | None = None
) -> DataFrame:
    """Build facts from raw rows in a single shuffle, regardless of the dimension's size.

    If the dimension is broadcast, downstream operations per station and `slice_width` interval need no further
    shuffle. Otherwise, deduplication shares its shuffle with the join.
    """
    status = (
        station_status(raw, slice_width)
        if is_broadcastable(stations)
        else status_for_lookup(raw)
    )
    return availability_facts(status, stations)


def build_facts_for_write(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Build facts from raw rows for a date-partitioned write. Deduplication shares its shuffle with the next step."""
    if is_broadcastable(stations):
        return build_range_partitioned_facts(status_partitioned_by_time(raw), stations)
    days = raw.selectExpr(utc_date("captured_at")).distinct().count()
    return build_range_partitioned_facts(status_for_lookup(raw), stations, days=days)


def build_range_partitioned_facts(
    status: DataFrame,
    stations: DataFrame,
    cutoff: datetime | None = None,
    days: int | None = None,
) -> DataFrame:
    """Build facts for a date-partitioned write from status rows after `cutoff` that are range-partitioned by time.

    A broadcast join preserves the partitioning. Rows are shuffled for the join only if the versions still valid
    after the cutoff also exceed the broadcast threshold. They are then shuffled again for the write, unless they
    are known to span few enough `days` for each task to write to every date partition.
    """
    if cutoff and not is_broadcastable(stations):
        recent = stations.filter(
            f"valid_to IS NULL OR valid_to > {timestamp_literal(cutoff)}"
        )
        stations = measured(
            recent.select(
                "version_number",
                *_station_versions(stations, _STATION_ATTRIBUTES).columns,
            )
        )
    facts = availability_facts(status, stations)
    has_few_days = days is not None and days < MAX_OPEN_FILES
    return (
        facts
        if has_few_days or is_broadcastable(stations)
        else facts.hint("rebalance", "capture_date")
    )


def _station_versions(stations: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stations.filter("version_number > 0").select(
        "station_id", "valid_from", "valid_to", *columns
    )


def is_broadcastable(stations: DataFrame) -> bool:
    """Return whether the station dimension is small enough to broadcast in the fact join."""
    return fits_broadcast(_station_versions(stations, _STATION_ATTRIBUTES))
