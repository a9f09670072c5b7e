"""The status table: one typed row per station and capture."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.json_values import JsonType, field_at, parse_object
from fleetmart.functions.ratios import rounded_ratio
from fleetmart.operators.dedup import (
    dedup_for_lookup,
    dedup_in_periods,
    dedup_in_slices,
    dedup_in_time_ranges,
)
from fleetmart.operators.skew import Skew

STATUS_KEY = ("station_id", "captured_at")
COUNTERS = (
    "num_bikes_available",
    "num_ebikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
)
FLAGS = ("is_installed", "is_renting", "is_returning")
REPORTED_COLUMNS = (*COUNTERS, *FLAGS, "last_reported")
LINEAGE_COLUMNS = ("_rescued_data", "_source_file", "_ingested_at")

# Keep the most recently ingested duplicate. The other columns break ties to make the result deterministic.
DEDUP_ORDER = ("_ingested_at", "_source_file", *REPORTED_COLUMNS, "_rescued_data")

# Types of the final tie-breaker columns, which only matter for duplicates with equal counters and flags.
DETAIL_COLUMN_TYPES = {"last_reported": "bigint", "_rescued_data": "string"}

# 2.5 times the hourly capture interval. After a longer gap, a station's last report is stale.
MAX_REPORT_GAP = timedelta(minutes=150)

# How far an incremental run looks back from its latest capture to pick up late-arriving and replayed rows.
LOOKBACK = timedelta(hours=3)

# Tables are in UTC, but ridership patterns follow the network's local time.
LOCAL_ZONE = "America/New_York"

# Valid timestamp range (years 1 to 9999) in epoch seconds, inclusive.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def drop_null_station_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null station id, for per-station time series processing."""
    return df.filter("station_id IS NOT NULL")


def deduplicate_captures(
    raw: DataFrame, slice_width: timedelta | None = None
) -> DataFrame:
    """Keep the latest record for each station and capture. Null station ids are treated as equal."""
    return dedup_in_slices(raw, ["station_id"], "captured_at", DEDUP_ORDER, slice_width)


def cast_status(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast raw rows to the status schema and derive total docks, report lag and service state.

    An offline station reports zero bikes even if none were rented, so `is_empty` and `is_full` are
    null unless it is operational. E-bikes are already included in the bike count. Implausible values
    are kept for the data quality checks; values that overflow their column type become null.
    The `carry` columns are passed through.
    """
    operational = " AND ".join(f"{flag} <> 0" for flag in FLAGS)
    lag = "try_subtract(unix_seconds(captured_at), last_reported)"
    bikes = "try_add(num_bikes_available, num_bikes_disabled)"
    docks = "try_add(num_docks_available, num_docks_disabled)"
    return raw.selectExpr(
        *STATUS_KEY,
        *COUNTERS,
        *(f"{flag} <> 0 AS {flag}" for flag in FLAGS),
        f"""timestamp_seconds(if(last_reported BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}, last_reported, NULL))
            AS last_reported_at""",
        f"int(if({lag} BETWEEN {-(2**31)} AND {2**31 - 1}, {lag}, NULL)) AS report_lag_seconds",
        f"try_add({bikes}, {docks}) AS total_docks",
        f"{operational} AS is_operational",
        f"if({operational}, num_bikes_available = 0, NULL) AS is_empty",
        f"if({operational}, num_docks_available = 0, NULL) AS is_full",
        *LINEAGE_COLUMNS,
        *carry,
    )


def station_status(raw: DataFrame, slice_width: timedelta | None = None) -> DataFrame:
    """Build the status table by deduplicating and then casting raw rows.

    Downstream operations by station and `slice_width` period need no additional shuffle.
    """
    return cast_status(deduplicate_captures(raw, slice_width))


def status_partitioned_by_time(raw: DataFrame) -> DataFrame:
    """Return the `station_status` rows, partitioned for writing by day without another shuffle."""
    return cast_status(
        dedup_in_time_ranges(raw, ["station_id"], "captured_at", DEDUP_ORDER)
    )


def status_for_lookup(raw: DataFrame) -> DataFrame:
    """Return the `station_status` rows, partitioned for joining by station without another shuffle."""
    return cast_status(
        dedup_for_lookup(raw, ["station_id"], "captured_at", DEDUP_ORDER)
    )


def latest_status_per_period(raw: DataFrame, **periods: str) -> DataFrame:
    """Return each station's latest status row per period. `periods` maps new column names to SQL expressions.

    Selecting the latest capture and deduplicating it share a single shuffle, whose partitioning is reused
    by downstream joins and windows by station. Rows with a null station id are dropped.

    Callers can drop unneeded `DETAIL_COLUMN_TYPES` columns from `raw`. They then skip the shuffle and are read as null.
    """
    missing_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in DETAIL_COLUMN_TYPES.items()
        if name not in raw.columns
    }
    order = [
        column
        for column in ("captured_at", *DEDUP_ORDER)
        if column not in missing_columns
    ]
    no_skew = Skew(["station_id"])
    with_periods = no_skew.noted(drop_null_station_ids(raw)).select(
        "*", *aliased_columns(**periods)
    )
    latest = dedup_in_periods(with_periods, ["station_id"], [*periods], order)
    return cast_status(
        latest.select("*", *aliased_columns(**missing_columns)), [*periods]
    )


def with_fill_rate(status: DataFrame) -> DataFrame:
    """Add `bike_fill_rate`, the share of an operational station's docks that hold an available bike.

    The denominator is the dock total from the same report, since the catalog's capacity is only nominal.
    """
    rate = rounded_ratio("num_bikes_available", "total_docks")
    return status.selectExpr("*", f"if(is_operational, {rate}, NULL) AS bike_fill_rate")


def promote_rescued_field(
    status: DataFrame, name: str, json_type: JsonType
) -> DataFrame:
    """Extract a `_rescued_data` field into its own column; null if it is missing or not of `json_type`."""
    parsed = status.select(
        "*",
        *aliased_columns(
            _parsed=f"if(_rescued_data IS NULL, NULL, {parse_object('_rescued_data')})"
        ),
    )
    return parsed.select(
        *status.columns,
        *aliased_columns(**{name: field_at("_parsed", [name], json_type)}),
    )
