"""Point-in-time queries for each station's last reported state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause
from fleetmart.functions.instants import (
    DAY,
    timestamp_literal,
    period_start,
    seconds_between,
    add_duration,
    utc_date,
    utc_midnight,
)
from fleetmart.models.facts import availability_facts
from fleetmart.models.status import latest_status_per_period
from fleetmart.operators.dedup import keep_greatest
from fleetmart.sources.locations import materialize

_OUTPUT_COLUMNS = (
    "station_id",
    "asked_at",
    "captured_at",
    f"{seconds_between('captured_at', 'asked_at')} AS age_seconds",
    "station_key",
    "region_name",
    "num_bikes_available",
    "num_ebikes_available",
    "num_docks_available",
    "bike_fill_rate",
    "is_operational",
)


def states_as_of(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's latest fact at or before `as_of`, however old. Filter `facts` to query one station."""
    candidates = facts.filter(
        f"station_id IS NOT NULL AND captured_at <= {timestamp_literal(as_of)}"
    )
    latest = keep_greatest(candidates, ["station_id"], ["captured_at"])
    return latest.select(
        "*", *aliased_columns(asked_at=timestamp_literal(as_of))
    ).selectExpr(*_OUTPUT_COLUMNS)


def daily_states(
    raw: DataFrame, stations: DataFrame, time_of_day: timedelta
) -> DataFrame:
    """Return the `states_as_of` result at a fixed UTC time of day, for every date that has a capture.

    Only a station's last row on each side of the daily cutoff can appear in the result. Each of these is
    forward-filled until the station's next one, which avoids a range join between facts and dates.
    """
    if not timedelta(0) <= time_of_day < DAY:
        raise ValueError(f"{time_of_day} is no time of day")
    dates = raw.select(
        *aliased_columns(capture_date=utc_date("captured_at"))
    ).distinct()
    calendar = dates.select(
        "capture_date",
        *aliased_columns(
            asked_at=add_duration(utc_midnight("capture_date"), time_of_day),
            day_number=f"row_number() {over_clause([], 'capture_date')}",
            last_day=f"int(count(*) {over_clause([])})",
        ),
    )
    calendar = materialize(calendar, "calendar")
    is_after_cutoff = (
        f"captured_at > {add_duration(period_start('captured_at', DAY), time_of_day)}"
    )
    candidates = availability_facts(
        latest_status_per_period(
            raw, day=utc_date("captured_at"), is_after=is_after_cutoff
        ),
        stations,
    )
    numbered = candidates.join(calendar.drop("asked_at"), "capture_date").select(
        *candidates.columns,
        "last_day",
        *aliased_columns(first_day=f"day_number + int({is_after_cutoff})"),
    )
    final_day_expr = f"coalesce(lead(first_day) {over_clause(['station_id'], 'captured_at')} - 1, last_day)"
    validity_ranges = numbered.select(
        "*", *aliased_columns(final_day=final_day_expr)
    ).filter("first_day <= final_day")
    forward_filled = validity_ranges.selectExpr(
        "*", "explode(sequence(first_day, final_day)) AS day_number"
    )
    return forward_filled.join(
        calendar.select("day_number", "asked_at"), "day_number"
    ).selectExpr(*_OUTPUT_COLUMNS)
