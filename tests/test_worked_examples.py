"""Check queries against hand-computed edge cases: midnight, DST changes, gaps of exactly 150 minutes, and ties."""

from datetime import date

import pytest

from fleetmart.catalogue import all_queries
from tests.builders import (
    at,
    envelope,
    catalog_row,
    raw_status_row,
    poll,
    region,
    feed_record,
    values,
)
from tests.rough_data import write_tables

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
DOWN = {"is_renting": 0}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, raw=(), catalog=(), columns=(), **tables):
        tables |= {
            "station_status_raw": raw,
            "catalog_loads": catalog,
            "system_regions_raw": [region()],
        }
        return values(
            all_queries()[name](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_query


def status_series(station, overrides_by_hour):
    return [
        raw_status_row(station, hour, **overrides)
        for hour, overrides in overrides_by_hour.items()
    ]


def test_status_duration_is_split_at_midnight_and_capped_at_150_minutes(answer):
    raw = status_series(
        "a", {23: {"bikes": 0}, 24.5: {"bikes": 10}, 28: DOWN, 29: {"docks": 0}, 30: {}}
    )
    assert answer(
        "time_weighted_availability",
        [*raw, raw_status_row("seen once", 1), *status_series(None, {1: {}, 2: {}})],
    ) == [
        ("a", MONDAY, 3600, 3600, 3600, 0, 0.0),
        ("a", TUESDAY, 1800 + 9000 + 3600 + 3600, 14400, 1800, 3600, 7.5),
    ]


def test_net_flow_counts_intervals_up_to_150_minutes_on_their_end_date(answer):
    bikes_by_hour = {22: 5, 23: 8, 25.5: 2, 28.001: 9, 30: 1, 31: 1}
    raw = status_series(
        "a",
        {hour: {"bikes": count} for hour, count in bikes_by_hour.items()} | {29: DOWN},
    )
    assert answer("station_net_flow", raw) == [
        ("a", MONDAY, 1, 3, 0, 3, 3),
        ("a", TUESDAY, 2, 0, 6, -6, 6),
    ]


def test_snapshot_forward_fills_latest_station_state_for_up_to_150_minutes(answer):
    raw = [
        *status_series("a", {0.25: {"bikes": 9}, 0.5: {"bikes": 4}}),
        raw_status_row("unlisted", 1, **DOWN),
    ]
    region_totals = [("-1", "Unknown", 1, 0, 0, 0, 0), ("1", "North", 1, 1, 4, 0, 15)]
    expected = [(at(hour), *totals) for hour in (1, 2, 3) for totals in region_totals]
    assert answer("hourly_fleet_snapshot", raw, [catalog_row("a", 0)]) == expected


def test_rush_hour_uses_local_time_across_dst_change(answer):
    friday = 4 * 24
    saturday = 5 * 24
    next_monday = 7 * 24
    hours = {
        friday + 11: {},
        friday + 12: {},
        saturday + 13: {},
        next_monday + 11: {"bikes": 0},
        next_monday + 14: {},
    }
    raw = [
        *status_series("a", hours),
        *status_series("b", {12: {"bikes": 0}, 18: DOWN}),
    ]
    assert answer("rush_hour_shortages", raw) == [
        ("a", 2, 3, 0.5, 0.0, True),
        ("b", 1, 0, 1.0, None, False),
    ]


def test_rolling_health_uses_seven_calendar_day_window(answer):
    raw = status_series(
        "a",
        {0: {"bikes": 0}, 23.99: {"bikes": 0}, 6 * 24: {}, 7 * 24: DOWN, 20 * 24: {}},
    )
    assert answer("rolling_station_health", raw) == [
        ("a", MONDAY, 2, 0.0, 1.0, 0.0, "CHRONICALLY_EMPTY", None),
        (
            "a",
            date(2025, 3, 9),
            3,
            0.0,
            0.6667,
            0.0,
            "CHRONICALLY_EMPTY",
            "CHRONICALLY_EMPTY",
        ),
        (
            "a",
            date(2025, 3, 10),
            2,
            0.5,
            0.0,
            0.0,
            "CHRONIC_OUTAGE",
            "CHRONICALLY_EMPTY",
        ),
        ("a", date(2025, 3, 23), 1, 0.0, 0.0, 0.0, "HEALTHY", "CHRONIC_OUTAGE"),
    ]


def test_moved_station_is_restated_and_retired_station_has_no_current_region(answer):
    catalog = [
        catalog_row("moved", 0),
        catalog_row("retired", 0),
        catalog_row("moved", 24, region_id="2"),
    ]
    raw = [
        *status_series("moved", {1: {"bikes": 0}, 24: {}}),
        raw_status_row("retired", 1),
        raw_status_row(None, 1),
    ]
    expected = [
        ("-1", "-1", 0, 1, 0),
        ("1", "-1", 1, 1, 0),
        ("1", "2", 1, 1, 1),
        ("2", "2", 1, 1, 0),
    ]
    assert answer("region_restatement", raw, catalog) == expected


def test_anomaly_requires_more_than_five_mads_and_at_least_seven_rows(answer):
    counts = {
        "even": [4, 4, 4, 4, 5, 5, 9, 10],
        "at the limit": [4] * 6 + [9],
        "too few": [4] * 5 + [99],
    }
    raw = [
        raw_status_row(station, 24 * day + 8, bikes=n)
        for station, bikes in counts.items()
        for day, n in enumerate(bikes)
    ]
    assert answer("occupancy_anomalies", raw) == [
        ("even", at(7 * 24 + 8), 10, 4.5, 0.5)
    ]


def test_outage_spans_midnight_gaps_and_unknown_states(answer):
    hours = {
        22: DOWN,
        23: {"is_renting": None},
        30: DOWN,
        40: {},
        41: DOWN,
        41.5: {},
        50: DOWN,
    }
    assert answer(
        "outage_reliability", [*status_series("a", hours), raw_status_row("b", 1)]
    ) == [
        ("a", 3, 2, (18 * 3600 + 1800) / 2, 18 * 3600, at(50)),
        ("b", 0, 0, None, None, None),
    ]


def test_change_log_tracks_station_update_delisting_and_relisting(answer):
    changes = {"capacity": 25, "station_name": None}
    catalog = [
        catalog_row("a", 0),
        catalog_row("a", 24, **changes),
        catalog_row("a", 72, **changes),
    ]
    assert answer(
        "catalog_change_log",
        catalog=[*catalog, *(catalog_row("b", hour) for hour in (0, 24, 48, 72))],
    ) == [
        ("a", at(0), "LISTED", None, None, 20),
        ("a", at(24), "CHANGED", "capacity,station_name", 20, 25),
        ("a", at(48), "DELISTED", None, 25, None),
        ("a", at(72), "RELISTED", "", 25, 25),
        ("b", at(0), "LISTED", None, None, 20),
    ]


def test_schema_drift_is_counted_by_occurrence_and_by_file(answer):
    # Synthetic schema drift, plus a synthetic truncated file.
    first_body = envelope(
        [
            feed_record(bikes="12"),
            feed_record(bikes=3.5),
            feed_record(bikes=None, is_renting=True, Extra=None),
        ]
    )
    bodies = [
        first_body,
        envelope([feed_record(bikes="n/a")], hour=5, version={"inner": 1}),
        first_body[:-9],
    ]
    assert answer(
        "drift_inventory",
        status_files=[(str(n), at(9), body) for n, body in enumerate(bodies)],
    ) == [
        ("envelope", "version", "unexpected", 1, 1, at(5), at(5)),
        ("record", "Extra", "unexpected", 1, 1, at(0), at(0)),
        ("record", "num_bikes_available", "wrong_type", 3, 2, at(0), at(5)),
    ]


def test_feed_census_selects_collections_in_priority_order(answer):
    responses = [
        {"data": {"bikes": [1, 2, 3], "stations": [1]}},
        {"data": {"alerts": [1, 2]}},
        {},
        None,
        "[1]",
    ]
    polls = [
        *(
            poll(number, "mixed", 0, response)
            for number, response in enumerate(responses)
        ),
        poll(9, "dead", 0, ""),
    ]
    assert answer("feed_census", feed_polls=polls) == [
        ("dead", at(0), 1, 1, 0, 0, 0, None),
        ("mixed", at(0), 5, 2, 1, 3, 2, "alerts,stations"),
    ]


def test_needs_attention_breaks_ties_by_id_and_keeps_top_twenty(answer):
    tied_ids = sorted(map(str, range(22)))
    raw = [
        *(raw_status_row(station, 0) for station in tied_ids),
        *status_series("often empty", {0: {"bikes": 0}, 1: {}, 2: {}, 3: {}}),
    ]
    raw += [raw_status_row("dead", 0, **DOWN), raw_status_row("unlisted", 0, **DOWN)]
    catalog = [
        catalog_row(station, 0) for station in (*tied_ids, "often empty", "dead")
    ]
    assert answer(
        "needs_attention",
        raw,
        catalog,
        ["ranked_by", "is_chronic", "list_rank", "station_id", "rate"],
    ) == [
        *(
            ("downtime_rate", False, rank, station, 0.0)
            for rank, station in enumerate(tied_ids[:20], start=1)
        ),
        ("downtime_rate", True, 1, "dead", 1.0),
        ("empty_rate", False, 1, "often empty", 0.25),
        *(
            ("empty_rate", False, rank, station, 0.0)
            for rank, station in enumerate(tied_ids[:19], start=2)
        ),
    ]


def test_peak_hours_weights_days_equally(answer):
    raw = [
        *status_series("a", {8: {"bikes": 0}, 32: {}, 32.3: {}, 32.6: {}}),
        raw_status_row("unlisted", 8),
    ]
    assert answer("peak_hours", raw, [catalog_row("a", 0)]) == [
        ("1", "North", 8, 2, 0.125, 0.5, 0.0, 0.0)
    ]


def test_system_fill_weights_regions_equally(answer):
    raw = [
        *status_series("a", {0: {}, 1: DOWN}),
        raw_status_row("b", 0),
        raw_status_row("unlisted", 0, docks=0),
    ]
    expected = [(at(0), 2, 0.625, 0.25, 1.0), (at(1), 0, None, None, None)]
    assert (
        answer("system_fill", raw, [catalog_row("a", 0), catalog_row("b", 0)])
        == expected
    )


def test_as_of_lookup_returns_latest_capture_at_or_before_requested_time(answer):
    raw = [
        *status_series("a", {15: {"bikes": 1}, 15.5: DOWN}),
        raw_status_row("too late", 64),
        raw_status_row(None, 1),
    ]
    columns = [
        "station_id",
        "asked_at",
        "captured_at",
        "age_seconds",
        "region_name",
        "bike_fill_rate",
    ]
    assert answer(
        "station_at",
        raw,
        [catalog_row("a", 0), catalog_row("a", 24, region_id="2")],
        columns,
    ) == [
        ("a", at(15), at(15), 0, "North", 1 / 16),
        ("a", at(63), at(15.5), 47.5 * 3600, "North", None),
    ]
