"""Approximate quantiles and distinct counts using bounded-size sketches that merge before the shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause
from fleetmart.functions.instants import utc_date
from fleetmart.models.status import drop_null_station_ids

# 2^14 buckets estimate a distinct count with a standard error of about 0.8%.
_SKETCH_BITS = 14


def lag_quantiles(facts_df: DataFrame) -> DataFrame:
    """Estimate median and tail report lag per day and region. A few faulty clocks would skew the mean."""
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    operational_df = facts_df.filter("is_operational")
    return _approx_quantiles(
        operational_df,
        ["capture_date", "region_id"],
        "report_lag_seconds",
        quantiles,
        rank_error=0.0002,
    )


def fill_rate_quantiles(facts_df: DataFrame) -> DataFrame:
    """Estimate fill rate quantiles per region and hour of day, showing the spread that the mean hides."""
    quantiles = {"fill_p10": 0.1, "fill_p50": 0.5, "fill_p90": 0.9}
    return _approx_quantiles(
        facts_df,
        ["region_id", "capture_hour"],
        "bike_fill_rate",
        quantiles,
        rank_error=0.001,
    )


def _approx_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles per group. Each is an observed value with a relative rank error of at most `rank_error`."""
    probabilities = ", ".join(map(str, quantiles.values()))
    percentile_expr = f"percentile_approx({value_col}, array({probabilities}), {round(1 / rank_error)})"
    aggregated_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*aliased_columns(observations="count(*)", found=percentile_expr))
    )
    quantile_exprs = {name: f"found[{index}]" for index, name in enumerate(quantiles)}
    return aggregated_df.select(
        *group_keys, "observations", *aliased_columns(**quantile_exprs)
    )


def daily_event_summaries(events_df: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of affected stations per event type and UTC date."""
    grouped_by_day = drop_null_station_ids(events_df).groupBy(
        "event_type", *aliased_columns(capture_date=utc_date("captured_at"))
    )
    # Hash the ID because the sketch ignores empty strings, which are valid station IDs.
    return grouped_by_day.agg(
        *aliased_columns(
            event_rows="count(*)",
            stations=f"hll_sketch_agg(xxhash64(station_id), {_SKETCH_BITS})",
        )
    )


def estimate_affected_stations(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct stations per event type for each day and trailing week, from the daily summaries."""
    week_window = over_clause(
        ["event_type"], "capture_date", "RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    return summaries_df.select(
        "event_type",
        "capture_date",
        "event_rows",
        *aliased_columns(
            stations_day="hll_sketch_estimate(stations)",
            stations_week=f"hll_sketch_estimate(hll_union_agg(stations) {week_window})",
        ),
    )


def estimate_affected_stations_between(
    summaries_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct stations per event type over an inclusive date range."""
    in_range_df = summaries_df.filter(
        f"capture_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    totals = aliased_columns(
        event_rows="sum(event_rows)",
        stations="hll_sketch_estimate(hll_union_agg(stations))",
    )
    return in_range_df.groupBy("event_type").agg(*totals)
