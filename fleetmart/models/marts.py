"""Data marts for hourly occupancy by region and for station health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import first_matching_label, aliased_columns
from fleetmart.functions.instants import (
    HOUR,
    SECOND,
    period_number,
    period_start,
    utc_date,
    utc_hour,
)
from fleetmart.functions.ratios import mean_rate, to_basis_points, rounded_ratio
from fleetmart.models.dimensions import UNKNOWN_REGION, UNKNOWN_STATION_NAME
from fleetmart.operators.lookup import join_current

# Minimum share of a station's observations for a problem to be classified as chronic or episodic.
CHRONIC_SHARE = 0.5
EPISODIC_SHARE = 0.15

# Chronic problems call for a maintenance crew, episodic ones for a redistribution truck.
HEALTH_RULES = {
    "CHRONIC_OUTAGE": f"downtime_rate >= {CHRONIC_SHARE}",
    "CHRONICALLY_EMPTY": f"empty_rate >= {CHRONIC_SHARE}",
    "CHRONICALLY_FULL": f"full_rate >= {CHRONIC_SHARE}",
    "EPISODICALLY_EMPTY": f"empty_rate >= {EPISODIC_SHARE}",
    "EPISODICALLY_FULL": f"full_rate >= {EPISODIC_SHARE}",
}
HEALTHY = "HEALTHY"
HEALTH_STATUS = first_matching_label(HEALTH_RULES, otherwise=HEALTHY)

STATE_COUNTS = {
    "observations": "count(*)",
    "operational_observations": "count_if(is_operational)",
    "empty_observations": "count_if(is_empty)",
    "full_observations": "count_if(is_full)",
}

# An unknown service state counts as downtime. Empty and full rates use operational observations only.
STATE_RATES = {
    "downtime_rate": rounded_ratio(
        "observations - operational_observations", "observations"
    ),
    "empty_rate": rounded_ratio("empty_observations", "operational_observations"),
    "full_rate": rounded_ratio("full_observations", "operational_observations"),
}

_FILL_COUNTS = {
    "fill_points": f"try_sum({to_basis_points('bike_fill_rate')})",
    "fill_observations": "count(bike_fill_rate)",
}
_MEAN_FILL = mean_rate("fill_points", "fill_observations")

_REGION = ("region_id", "region_name")
_HOURLY_SUMS = {
    **STATE_COUNTS,
    **_FILL_COUNTS,
    "bikes_available": "try_sum(num_bikes_available)",
    "ebikes_available": "try_sum(num_ebikes_available)",
    "docks_available": "try_sum(num_docks_available)",
    "lag_seconds": "try_sum(report_lag_seconds)",
    "lag_observations": "count(report_lag_seconds)",
}


def system_hourly(facts: DataFrame, prearranged: bool = True) -> DataFrame:
    """Aggregate facts to one row per UTC hour and region.

    Bike totals, dock totals and mean lag include non-operational observations. Set `prearranged` if the
    facts are already partitioned by station and hour. It affects the query plan, not the result.
    """
    if prearranged:
        by_hour = facts.groupBy(
            *aliased_columns(hour_start=period_start("captured_at", HOUR)), *_REGION
        )
        totals = by_hour.agg(
            *aliased_columns(stations="count(DISTINCT station_id)", **_HOURLY_SUMS)
        )
    else:
        totals = _hourly_totals(facts)
    return totals.select(
        "hour_start",
        *aliased_columns(
            capture_date=utc_date("hour_start"), capture_hour=utc_hour("hour_start")
        ),
        "region_id",
        "region_name",
        "stations",
        "observations",
        "operational_observations",
        "bikes_available",
        "ebikes_available",
        "docks_available",
        *aliased_columns(
            avg_fill_rate=_MEAN_FILL,
            **STATE_RATES,
            avg_report_lag_seconds=rounded_ratio(
                "lag_seconds", "lag_observations", places=1
            ),
        ),
    )


def _hourly_totals(facts: DataFrame) -> DataFrame:
    """Compute hourly sums and exact distinct station counts without shuffling a row per station and hour.

    Each fact contributes to its hour's sums and sets that hour's bit in a 64-hour bitmap for its station.
    """
    exploded = facts.select(
        "*",
        *aliased_columns(
            hour=period_number("captured_at", HOUR),
            is_mark="explode(array(false, true))",
        ),
    )
    with_bit_index = exploded.select(
        "*", *aliased_columns(bit="if(is_mark, int(coalesce(hour & 63, 0)), 0)")
    )
    group_keys = aliased_columns(
        station="if(is_mark, station_id, NULL)", first_hour="hour - bit"
    )
    sums = {
        name: f"{sql} FILTER (WHERE NOT is_mark)" for name, sql in _HOURLY_SUMS.items()
    }
    partial_aggregates = with_bit_index.groupBy("is_mark", *group_keys, *_REGION).agg(
        *aliased_columns(bits="bit_or(shiftleft(1L, bit))", **sums)
    )
    hours = partial_aggregates.selectExpr(
        "*", "explode(sequence(0, 63)) AS bit"
    ).filter("getbit(bits, bit) = 1")
    by_hour = hours.groupBy(
        *aliased_columns(
            hour_start=f"timestamp_seconds((first_hour + bit) * {HOUR // SECOND})"
        ),
        *_REGION,
    )
    return by_hour.agg(
        *aliased_columns(
            stations="count(station)", **{name: f"try_sum({name})" for name in sums}
        )
    )


def aggregate_station_counts(
    facts: DataFrame, group_by: Sequence[str] = (), **extra_aggregates: str
) -> DataFrame:
    """Aggregate the health counts by station and any additional `group_by` columns.

    `facts` can also be status rows with a fill rate, since no dimension columns are needed.
    `extra_aggregates` are additional SQL aggregates to compute in the same pass.
    """
    time_bounds = {
        "first_seen_at": "min(captured_at)",
        "last_seen_at": "max(captured_at)",
    }
    return facts.groupBy("station_id", *group_by).agg(
        *aliased_columns(
            **STATE_COUNTS, **_FILL_COUNTS, **time_bounds, **extra_aggregates
        )
    )


def merge_station_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts per station. They are integers, so this exactly matches a full aggregation."""
    sums = {name: f"try_sum({name})" for name in (*STATE_COUNTS, *_FILL_COUNTS)}
    time_bounds = {
        "first_seen_at": "min(first_seen_at)",
        "last_seen_at": "max(last_seen_at)",
    }
    return partial_counts.groupBy("station_id").agg(
        *aliased_columns(**sums, **time_bounds)
    )


def classify_station_health(
    station_counts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build the health mart from per-station counts joined to each station's current version.

    Stations missing from the catalog are kept with a placeholder name, since they can be unhealthy too.
    """
    with_rates = station_counts.select(
        "*", *aliased_columns(**STATE_RATES, avg_fill_rate=_MEAN_FILL)
    )
    classified = join_current(with_rates, stations, ["station_id"]).selectExpr(
        "station_id",
        "station_name",
        "short_name",
        "latitude",
        "longitude",
        "capacity",
        "region_id",
        "region_name",
        f"{HEALTH_STATUS} AS health_status",
        f"startswith({HEALTH_STATUS}, 'CHRONIC') AS is_chronic",
        "observations",
        "operational_observations",
        *STATE_RATES,
        "avg_fill_rate",
        "first_seen_at",
        "last_seen_at",
    )
    return classified.fillna({"station_name": UNKNOWN_STATION_NAME, **UNKNOWN_REGION})


def station_health(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each station's health, distinguishing outages from running empty or full."""
    return classify_station_health(aggregate_station_counts(facts), stations)
