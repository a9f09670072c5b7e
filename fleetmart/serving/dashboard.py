"""Lightweight queries over the two marts. Rates are fractions; percentage formatting is left to the dashboard."""

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause, text
from fleetmart.functions.ratios import rounded_ratio
from fleetmart.models.dimensions import UNKNOWN_REGION_NAME, UNKNOWN_STATION_NAME

_IN_KNOWN_REGION = f"region_name <> {text(UNKNOWN_REGION_NAME)}"
_HOURLY_RATES = ("avg_fill_rate", "empty_rate", "full_rate", "downtime_rate")


def headline_figures(health: DataFrame) -> DataFrame:
    """Return one row of KPIs: monitored and chronic station counts, and unweighted mean rates across stations."""
    return health.agg(
        *aliased_columns(
            stations_monitored="count(*)",
            chronic_problem_stations="count_if(is_chronic)",
            downtime_rate="avg(downtime_rate)",
            empty_rate="avg(empty_rate)",
        )
    )


def station_map(health: DataFrame) -> DataFrame:
    """Return health metrics for the stations that have both latitude and longitude."""
    return health.filter("latitude IS NOT NULL AND longitude IS NOT NULL").selectExpr(
        "station_id",
        "station_name",
        "region_name",
        "latitude",
        "longitude",
        "capacity",
        "health_status",
        "is_chronic",
        "downtime_rate",
        "empty_rate",
        "full_rate",
        "avg_fill_rate",
        "observations",
    )


def hourly_series(hourly: DataFrame) -> DataFrame:
    """Return hourly metrics for known regions, ordered by time."""
    series = hourly.filter(_IN_KNOWN_REGION).selectExpr(
        "hour_start",
        "capture_hour",
        "region_name",
        *_HOURLY_RATES,
        "bikes_available",
        "docks_available",
        "stations",
    )
    return series.orderBy("hour_start")


def health_mix(health: DataFrame) -> DataFrame:
    """Return the station count, mean capacity and mean empty rate per health status, largest group first."""
    mean_capacity = rounded_ratio("try_sum(capacity)", "count(capacity)", places=1)
    metrics = aliased_columns(
        stations="count(*)", avg_capacity=mean_capacity, empty_rate="avg(empty_rate)"
    )
    return (
        health.groupBy("health_status")
        .agg(*metrics)
        .orderBy("stations", ascending=False)
    )


def region_list(regions: DataFrame) -> DataFrame:
    """Return the region filter options sorted by name, including the unknown region."""
    return regions.select("region_id", "region_name").orderBy("region_name")


def attention_lists(health: DataFrame, length: int = 20) -> DataFrame:
    """Return the worst known stations by empty rate and by downtime rate.

    Chronic stations are ranked separately so they do not displace those that a truck dispatch could fix.
    """
    known_stations = health.filter(
        f"station_name <> {text(UNKNOWN_STATION_NAME)} AND {_IN_KNOWN_REGION}"
    )
    station_columns = ["station_id", "station_name", "region_name", "health_status"]
    rates = known_stations.unpivot(
        ["is_chronic", *station_columns],
        ["empty_rate", "downtime_rate"],
        "ranked_by",
        "rate",
    )
    rank_expr = f"row_number() {over_clause(['ranked_by', 'is_chronic'], 'rate DESC, station_id')} AS list_rank"
    ranked = rates.filter("rate IS NOT NULL").selectExpr(
        "ranked_by", "is_chronic", rank_expr, *station_columns, "rate"
    )
    return ranked.filter(f"list_rank <= {length}")


def daily_rhythm(hourly: DataFrame) -> DataFrame:
    """Return each known region's mean rates by UTC hour of day, weighting all days equally."""
    means = {rate: f"avg({rate})" for rate in _HOURLY_RATES}
    by_hour = hourly.filter(_IN_KNOWN_REGION).groupBy(
        "region_id", "region_name", "capture_hour"
    )
    return by_hour.agg(*aliased_columns(day_count="count(*)", **means))


def fill_across_regions(hourly: DataFrame) -> DataFrame:
    """Return the unweighted mean, minimum and maximum fill rate across regions for each hour."""
    return hourly.groupBy("hour_start").agg(
        *aliased_columns(
            regions="count(avg_fill_rate)",
            avg_fill_rate="avg(avg_fill_rate)",
            min_fill_rate="min(avg_fill_rate)",
            max_fill_rate="max(avg_fill_rate)",
        )
    )
