"""Sessionization of station status into episodes: continuous periods in the same state."""

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, text
from fleetmart.functions.instants import exceeds_duration, seconds_between
from fleetmart.models.events import NORMAL, STATION_STATE
from fleetmart.models.status import MAX_REPORT_GAP, drop_null_station_ids
from fleetmart.operators.sequences import sessionize


def build_state_episodes(status_df: DataFrame) -> DataFrame:
    """Return one row per continuous period in an abnormal state, with the state that followed it.

    A gap longer than `MAX_REPORT_GAP` closes the episode and leaves its end time and next state null.
    """
    is_abnormal = f"state <> {text(NORMAL)}"
    episodes_df = sessionize(
        drop_null_station_ids(status_df),
        ["station_id"],
        "captured_at",
        STATION_STATE,
        MAX_REPORT_GAP,
        keep=is_abnormal,
    )
    exceeds_max_gap = exceeds_duration("last_at", "next_at", MAX_REPORT_GAP)
    return episodes_df.select(
        "station_id",
        *aliased_columns(
            event_type="state",
            started_at="first_at",
            last_seen_at="last_at",
            observations="length",
            ended_at=f"if({exceeds_max_gap}, NULL, next_at)",
            next_state=f"if({exceeds_max_gap}, NULL, next_state)",
        ),
    )


def summarize_outages(status_df: DataFrame) -> DataFrame:
    """Return outage counts, repair times and the start of any ongoing outage for each station.

    Rows with a null `is_operational` neither start nor end an outage.
    """
    known_status_df = drop_null_station_ids(status_df).filter(
        "is_operational IS NOT NULL"
    )
    # Also keep each station's last episode so that stations without outages appear in the result.
    episodes_df = sessionize(
        known_status_df,
        ["station_id"],
        "captured_at",
        "NOT is_operational",
        keep="state OR next_at IS NULL",
    )
    repair_seconds = f"if(state, {seconds_between('first_at', 'next_at')}, NULL)"
    return episodes_df.groupBy("station_id").agg(
        *aliased_columns(
            outages="count_if(state)",
            repaired_outages=f"count({repair_seconds})",
            mean_repair_seconds=f"avg({repair_seconds})",
            max_repair_seconds=f"max({repair_seconds})",
            down_since="max(if(state AND next_at IS NULL, first_at, NULL))",
        )
    )


def find_stale_periods(status_df: DataFrame) -> DataFrame:
    """Find periods longer than `MAX_REPORT_GAP` in which an operational station's `last_reported_at` did not change."""
    is_stale = f"state IS NOT NULL AND {exceeds_duration('first_at', 'last_at', MAX_REPORT_GAP)}"
    report_timestamp = "if(is_operational, last_reported_at, NULL)"
    return sessionize(
        drop_null_station_ids(status_df),
        ["station_id"],
        "captured_at",
        report_timestamp,
        keep=is_stale,
    ).select(
        "station_id",
        *aliased_columns(
            frozen_from="first_at",
            frozen_until="last_at",
            last_reported_at="state",
            observations="length",
        ),
    )
