"""Test approximate quantiles and distinct counts against exact results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from fleetmart.analytics import queries, sketches
from fleetmart.catalogue import build_standalone_sql
from tests.builders import values
from tests.comparison import run_plain_sql


@pytest.mark.parametrize(
    ("query", "group", "value", "quantiles", "tolerance"),
    [
        (
            queries.approx_lag_quantiles,
            ("capture_date", "region_id"),
            "report_lag_seconds",
            (0.5, 0.95, 0.99),
            0.002,
        ),
        (
            queries.approx_fill_bands,
            ("region_id", "capture_hour"),
            "bike_fill_rate",
            (0.1, 0.5, 0.9),
            0.01,
        ),
    ],
)
def test_approx_quantiles_are_within_rank_tolerance(
    spark, sample_dir, query, group, value, quantiles, tolerance
):
    exact = defaultdict(list)
    for fact in (
        run_plain_sql(build_standalone_sql("fct_station_availability"), sample_dir)
        .sort_by(value)
        .to_pylist()
    ):
        if fact["is_operational"] and fact[value] is not None:
            exact[fact[group[0]], fact[group[1]]].append(fact[value])
    actual = values(query(spark, sample_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(sorted_values)) for key, sorted_values in exact.items()
    )
    for first_key, second_key, size, *estimates in actual:
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = math.floor((quantile - tolerance) * size)
            max_rank = math.ceil((quantile + tolerance) * size)
            assert (
                estimate
                in exact[first_key, second_key][max(min_rank - 1, 0) : max_rank]
            )


def test_daily_and_weekly_affected_station_estimates_are_within_tolerance(
    spark, sample_dir
):
    exact = defaultdict(list)
    for event in run_plain_sql(
        build_standalone_sql("station_events"), sample_dir
    ).to_pylist():
        if event["station_id"] is not None:
            exact[event["event_type"], event["captured_at"].date()].append(
                event["station_id"]
            )
    actual = values(queries.approx_affected_stations(spark, sample_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(stations)) for key, stations in exact.items()
    )
    for event_type, day, _, daily_count, weekly_count in actual:
        weekly_ids = {
            station
            for days_ago in range(7)
            for station in exact[event_type, day - timedelta(days_ago)]
        }
        assert (daily_count, weekly_count) == pytest.approx(
            (len(set(exact[event_type, day])), len(weekly_ids)), rel=0.05, abs=2
        )


def test_overlapping_daily_sketches_merge_over_date_range(spark):
    events = spark.range(150_000).selectExpr(
        "'NO_BIKES' AS event_type",
        "timestamp_seconds(id div 50000 * 86400) AS captured_at",
        "string(id - id div 50000 * 25000) AS station_id",
    )
    summaries = sketches.daily_event_summaries(events)
    actual = values(
        sketches.estimate_affected_stations_between(
            summaries, date(1970, 1, 2), date(1970, 1, 9)
        ),
        "event_rows",
        "stations",
    )
    assert actual == [(100_000, pytest.approx(75_000, rel=0.03))]
