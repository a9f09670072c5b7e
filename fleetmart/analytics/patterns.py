"""Temporal and regional patterns in station availability, and outlier detection."""

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause, text
from fleetmart.functions.instants import utc_date, utc_hour, to_local_time
from fleetmart.models.dimensions import UNKNOWN_ID
from fleetmart.models.marts import (
    EPISODIC_SHARE,
    HEALTH_STATUS,
    STATE_COUNTS,
    STATE_RATES,
)
from fleetmart.models.status import STATUS_KEY, LOCAL_ZONE, drop_null_station_ids
from fleetmart.operators.lookup import join_current, lookup_join, prefilter_by_keys
from fleetmart.operators.skew import repartition_by_key
from fleetmart.sources.locations import materialize

# Morning and evening rush hours in local time, Monday to Friday.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def rush_hour_empty_rates(
    status_df: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each station's empty rate during and outside rush hour, and flag rush-hour-only shortages."""
    operational_df = (
        drop_null_station_ids(status_df)
        .filter("is_operational")
        .select("*", *aliased_columns(local=to_local_time("captured_at", time_zone)))
    )
    flagged_df = operational_df.select(
        "*",
        *aliased_columns(in_rush=f"weekday(local) < 5 AND hour(local) IN {RUSH_HOURS}"),
    )
    rates_df = flagged_df.groupBy("station_id").agg(
        *aliased_columns(
            rush_observations="count_if(in_rush)",
            other_observations="count_if(NOT in_rush)",
            rush_empty_rate="try_divide(count_if(in_rush AND is_empty), count_if(in_rush))",
            other_empty_rate="try_divide(count_if(NOT in_rush AND is_empty), count_if(NOT in_rush))",
        )
    )
    is_rush_only = (
        f"rush_empty_rate >= {EPISODIC_SHARE} AND other_empty_rate < {EPISODIC_SHARE}"
    )
    return rates_df.select(
        "*", *aliased_columns(is_rush_only=f"({is_rush_only}) IS TRUE")
    )


def rolling_health(status_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each station's health over a trailing calendar-day window ending on each date it reported."""
    grouped_by_day = drop_null_station_ids(status_df).groupBy(
        "station_id", *aliased_columns(capture_date=utc_date("captured_at"))
    )
    trailing_window = over_clause(
        ["station_id"],
        "capture_date",
        f"RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW",
    )
    counts_df = grouped_by_day.agg(*aliased_columns(**STATE_COUNTS)).select(
        "station_id",
        "capture_date",
        *aliased_columns(
            **{name: f"sum({name}) {trailing_window}" for name in STATE_COUNTS}
        ),
    )
    return (
        counts_df.select(
            "station_id",
            "capture_date",
            "observations",
            *aliased_columns(**STATE_RATES),
        )
        .select("*", *aliased_columns(health_status=HEALTH_STATUS))
        .select(
            "*",
            *aliased_columns(
                previous_status=f"lag(health_status) {over_clause(['station_id'], 'capture_date')}"
            ),
        )
    )


def region_reassignments(facts_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Aggregate facts by their region at capture time and their station's region in the current catalog."""
    station_counts_df = facts_df.groupBy(
        "station_id", *aliased_columns(region_then="region_id")
    ).agg(*aliased_columns(**STATE_COUNTS))
    current_df = join_current(station_counts_df, stations_df, ["station_id"])
    return current_df.groupBy(
        "region_then",
        *aliased_columns(region_now=f"coalesce(region_id, {text(UNKNOWN_ID)})"),
    ).agg(
        *aliased_columns(
            stations="count(station_id)",
            observations="sum(observations)",
            empty_observations="sum(empty_observations)",
        )
    )


def find_bike_count_outliers(
    status_df: DataFrame, min_observations: int = 7, mad_multiplier: float = 5
) -> DataFrame:
    """Find observations whose bike count is an outlier for their station and UTC hour of day.

    An outlier differs from the median by more than `mad_multiplier` times the median absolute deviation
    (MAD), with the MAD floored at one bike. Both medians are exact. They are computed from counts per
    distinct value, so a station with many observations costs no more than one with few.
    """
    group_keys = ["station_id", "capture_hour"]
    value_keys = [*group_keys, "num_bikes_available"]

    def sum_weights(df: DataFrame) -> DataFrame:
        return df.groupBy(*value_keys).agg(*aliased_columns(weight="sum(weight)"))

    valid_df = drop_null_station_ids(status_df).filter(
        "is_operational AND num_bikes_available IS NOT NULL"
    )
    observations_df = valid_df.select(
        *STATUS_KEY,
        "num_bikes_available",
        *aliased_columns(capture_hour=utc_hour("captured_at")),
    )
    observations_df = materialize(observations_df, "observations")
    value_counts_df = sum_weights(
        repartition_by_key(
            observations_df.select(*value_keys, *aliased_columns(weight="1L")),
            ["station_id"],
            sum_weights,
        )
    )
    eligible_df = value_counts_df.select(
        "*", *aliased_columns(total=f"sum(weight) {over_clause(group_keys)}")
    ).filter(f"total >= {min_observations}")
    with_median_df = _with_weighted_median(
        eligible_df, group_keys, "num_bikes_available", "usual_bikes"
    )
    deviations_df = with_median_df.select(
        "*", *aliased_columns(deviation="abs(num_bikes_available - usual_bikes)")
    )
    outliers_df = _with_weighted_median(
        deviations_df, group_keys, "deviation", "spread"
    ).filter(f"deviation > {mad_multiplier} * greatest(spread, 1)")
    outlier_values_df = materialize(
        outliers_df.select(*value_keys, "usual_bikes", "spread"), "odd-values"
    )
    flagged_df = lookup_join(
        prefilter_by_keys(observations_df, outlier_values_df, value_keys),
        outlier_values_df,
        value_keys,
        spread_by="captured_at",
    )
    return flagged_df.filter("usual_bikes IS NOT NULL").drop("capture_hour")


def _with_weighted_median(
    df: DataFrame, group_keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median of `value_col`, weighted by `weight`. `total` must hold the group's total weight."""
    cumulative_window = over_clause(
        group_keys, value_col, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    lower_median = f"min(if(2 * _reached >= total, double({value_col}), NULL)) {over_clause(group_keys)}"
    upper_median = f"min(if(2 * _reached > total, double({value_col}), NULL)) {over_clause(group_keys)}"
    cumulative_df = df.select(
        "*", *aliased_columns(_reached=f"sum(weight) {cumulative_window}")
    )
    return cumulative_df.select(
        *df.columns,
        *aliased_columns(**{output_col: f"({lower_median} + {upper_median}) / 2"}),
    )
