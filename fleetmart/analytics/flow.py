"""Metrics that account for the time between captures, so that they do not depend on the polling rate."""

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause
from fleetmart.functions.instants import (
    DAY,
    HOUR,
    SECOND,
    exceeds_duration,
    ceil_to_period,
    period_number,
    add_duration,
    utc_date,
)
from fleetmart.models.facts import with_station_version
from fleetmart.models.status import (
    STATUS_KEY,
    MAX_REPORT_GAP,
    drop_null_station_ids,
    latest_status_per_period,
)
from fleetmart.operators.sequences import with_lead_columns


def daily_time_in_state(status_df: DataFrame) -> DataFrame:
    """Compute seconds observed, operational, empty and full, and time-weighted mean bikes, per station and UTC date.

    Each row is valid until the station's next row, capped at `MAX_REPORT_GAP`. The last row has zero duration.
    """
    seconds_per_day = DAY // SECOND
    states_df = drop_null_station_ids(status_df).select(
        *STATUS_KEY, "num_bikes_available", "is_operational", "is_empty", "is_full"
    )
    with_next_df = with_lead_columns(states_df, ["station_id"], "captured_at").filter(
        "next_captured_at IS NOT NULL"
    )
    interval_end = f"least(unix_seconds(next_captured_at), unix_seconds(captured_at) + {MAX_REPORT_GAP // SECOND})"
    intervals_df = with_next_df.select(
        "*", *aliased_columns(since="unix_seconds(captured_at)", until=interval_end)
    ).filter("since < until")
    daily_intervals_df = intervals_df.selectExpr(
        "*",
        f"explode(sequence(since - pmod(since, {seconds_per_day}), until - 1, {seconds_per_day})) AS midnight",
    )
    durations_df = daily_intervals_df.select(
        "*",
        *aliased_columns(
            seconds=f"least(until, midnight + {seconds_per_day}) - greatest(since, midnight)"
        ),
    )
    weight_seconds = (
        "if(is_operational AND num_bikes_available IS NOT NULL, seconds, NULL)"
    )
    return durations_df.groupBy(
        "station_id",
        *aliased_columns(
            service_date=f"date_from_unix_date(int(midnight div {seconds_per_day}))"
        ),
    ).agg(
        *aliased_columns(
            observed_seconds="sum(seconds)",
            **{
                f"{state}_seconds": f"sum(if(is_{state}, seconds, 0))"
                for state in ("operational", "empty", "full")
            },
            mean_bikes=f"sum(double(num_bikes_available) * {weight_seconds}) / sum({weight_seconds})",
        )
    )


def daily_net_flow(status_df: DataFrame) -> DataFrame:
    """Compute bike inflow and outflow between consecutive captures, per station and UTC date.

    Changes across an outage, an invalid count or a long reporting gap are excluded, as they do not reflect usage.
    """
    valid_bike_count = aliased_columns(
        bikes="if(is_operational AND num_bikes_available >= 0, num_bikes_available, NULL)"
    )
    with_next_df = with_lead_columns(
        drop_null_station_ids(status_df).select(*STATUS_KEY, *valid_bike_count),
        ["station_id"],
        "captured_at",
    )
    deltas_df = with_next_df.select(
        "*", *aliased_columns(change="next_bikes - bikes")
    ).filter(
        f"change IS NOT NULL AND NOT {exceeds_duration('captured_at', 'next_captured_at', MAX_REPORT_GAP)}"
    )
    return deltas_df.groupBy(
        "station_id", *aliased_columns(capture_date=utc_date("next_captured_at"))
    ).agg(
        *aliased_columns(
            steps="count(*)",
            bikes_in="try_sum(greatest(change, 0))",
            bikes_out="try_sum(greatest(-change, 0))",
            net_change="try_sum(change)",
            largest_change="max(abs(change))",
        )
    )


def hourly_fleet(raw_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Snapshot available bikes and docks per region at each UTC hour boundary, counting each station once.

    A station's latest row is forward-filled for up to `MAX_REPORT_GAP` to cover missed captures.
    Only the last row before each boundary can be used, so the window processes one row per hour.
    """
    first_hour = period_number(ceil_to_period("captured_at", HOUR), HOUR)
    states_df = with_station_version(
        latest_status_per_period(raw_df, first_hour=first_hour),
        stations_df,
        ["region_id", "region_name"],
    )
    expiry_hour = period_number(add_duration("captured_at", MAX_REPORT_GAP), HOUR)
    last_hour = f"least(lead(first_hour) {over_clause(['station_id'], 'first_hour')} - 1, {expiry_hour})"
    hourly_df = states_df.select("*", *aliased_columns(last_hour=last_hour)).selectExpr(
        "*", "explode(sequence(first_hour, last_hour)) AS hour_number"
    )
    availability_aggs = {
        f"{resource}_available": f"try_sum(if(is_operational, coalesce(num_{resource}_available, 0), 0))"
        for resource in ("bikes", "ebikes", "docks")
    }
    snapshot_at = aliased_columns(
        snapshot_at=f"timestamp_seconds(hour_number * {HOUR // SECOND})"
    )
    return hourly_df.groupBy(*snapshot_at, "region_id", "region_name").agg(
        *aliased_columns(
            stations="count(*)",
            operational_stations="count_if(is_operational)",
            **availability_aggs,
        )
    )
