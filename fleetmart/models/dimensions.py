"""Station history and the station and region dimensions, each with an unknown member for unmatched keys."""

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import (
    all_matching_labels,
    first_matching_label,
    column_list,
    aliased_columns,
    over_clause,
    surrogate_key,
    text,
)
from fleetmart.functions.instants import EPOCH, timestamp_literal, to_local_time
from fleetmart.operators.history import VersioningSpec
from fleetmart.operators.lookup import with_unknown_member

# Placeholder values for stations and regions missing from the catalog.
UNKNOWN_KEY = "UNKNOWN"
UNKNOWN_ID = "-1"
UNKNOWN_STATION_NAME = "Unknown station"
UNKNOWN_REGION_NAME = "Unknown"
UNKNOWN_REGION = {"region_id": UNKNOWN_ID, "region_name": UNKNOWN_REGION_NAME}

# The feed has no reliable change timestamp, so new versions are detected by comparing these columns.
STATION_VERSIONING = VersioningSpec(
    key="station_id",
    tracked=(
        "station_name",
        "short_name",
        "latitude",
        "longitude",
        "capacity",
        "region_id",
        "station_type",
        "has_kiosk",
    ),
    time="captured_at",
)


def station_key(opened_at: str) -> str:
    """Build the surrogate key expression for a station version from its id and UTC start time."""
    return surrogate_key("station_id", to_local_time(opened_at))


def region_dimension(regions: DataFrame) -> DataFrame:
    """Build the region dimension from the loaded regions plus the unknown member."""
    loaded = regions.selectExpr("region_id", "region_name", "_ingested_at AS loaded_at")
    return with_unknown_member(
        loaded, {name: text(value) for name, value in UNKNOWN_REGION.items()}
    )


def station_dimension(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per station version with its key, version number and region name, plus the unknown member.

    `regions` is the region dimension. Duplicate region ids resolve to the smallest name to avoid join
    fan-out. An id missing from `regions` is kept and gets the unknown region name.
    """
    region_names = regions.groupBy("region_id").agg(
        *aliased_columns(region_name="min(region_name)")
    )
    versions = STATION_VERSIONING.number(history).join(
        region_names, "region_id", "left"
    )
    members = versions.selectExpr(
        f"{station_key('opened_at')} AS station_key",
        "station_id",
        "version_number",
        "station_name",
        "short_name",
        "latitude",
        "longitude",
        "capacity",
        "station_type",
        "has_kiosk",
        "region_id",
        "region_name",
        "valid_from",
        "valid_to",
        "is_current",
    )
    unknown_member = {
        "station_key": text(UNKNOWN_KEY),
        "station_id": text(UNKNOWN_ID),
        "version_number": "0",
        "station_name": text(UNKNOWN_STATION_NAME),
        "valid_from": timestamp_literal(EPOCH),
        "is_current": "false",
    }
    return with_unknown_member(members, unknown_member).fillna(UNKNOWN_REGION)


def catalog_changes(history: DataFrame) -> DataFrame:
    """Return a change log with one row each time a station was listed, changed, delisted or relisted.

    `changed_columns` lists the attributes that differ from the station's previous version.
    """
    tracked = STATION_VERSIONING.tracked
    version_window = over_clause(["station_id"], "valid_from")
    with_adjacent_versions = history.select(
        "*",
        *aliased_columns(
            previous=f"lag(struct({column_list(tracked)}, valid_to)) {version_window}",
            next_opening=f"lead(valid_from) {version_window}",
        ),
    )
    change_type = first_matching_label(
        {"LISTED": "previous IS NULL", "CHANGED": "previous.valid_to = valid_from"},
        "RELISTED",
    )
    changed_columns = all_matching_labels(
        {name: f"NOT ({name} <=> previous.{name})" for name in tracked}
    )
    changes = with_adjacent_versions.selectExpr(
        "station_id",
        f"""stack(2,
            valid_from, {change_type}, if(previous IS NULL, NULL, {changed_columns}), previous.capacity, capacity,
            nullif(valid_to, next_opening), 'DELISTED', NULL, capacity, NULL
        ) AS (changed_at, change_type, changed_columns, old_capacity, new_capacity)""",
    )
    return changes.filter("changed_at IS NOT NULL")
