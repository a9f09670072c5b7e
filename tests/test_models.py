"""Test the business rules against hand-computed expected results."""

import hashlib

from fleetmart.functions.instants import EPOCH
from fleetmart.models.events import label_events
from fleetmart.quality.offenders import (
    find_implausible_capacities,
    find_orphan_stations,
)
from fleetmart.serving import dashboard
from fleetmart.serving.moments import states_as_of
from tests.builders import (
    at,
    make_df,
    catalog_row,
    raw_status_row,
    records,
    region,
    star,
    values,
)


def test_replayed_capture_is_deduplicated_in_status_but_not_events(spark):
    models = star(
        spark,
        [
            raw_status_row("a", 0, bikes=0, docks=9),
            raw_status_row("a", 0, loaded=5, bikes=0, docks=3),
        ],
    )
    assert values(models.status, "num_docks_available", "report_lag_seconds") == [
        (3, 60)
    ]
    assert label_events(models.sources.raw).count() == 2


def test_non_operational_station_is_not_flagged_empty(spark):
    raw = [
        raw_status_row("dead", 0, bikes=0, docks=0, is_installed=0),
        raw_status_row("jammed", 0, bikes=0, docks=0, num_bikes_disabled=4),
        raw_status_row("partial", 0, num_bikes_disabled=None),
        raw_status_row("unsure", 0, is_renting=None),
    ]
    assert values(
        star(spark, raw).facts,
        "station_id",
        "is_operational",
        "is_empty",
        "is_full",
        "bike_fill_rate",
    ) == [
        ("dead", False, None, None, None),
        ("jammed", True, True, True, 0.0),
        ("partial", True, False, False, None),
        ("unsure", None, None, None, None),
    ]


def test_fault_events_take_precedence_over_shortages(spark):
    cases = {
        "OUT_OF_SERVICE": dict(bikes=0, is_installed=0, is_renting=0, is_returning=0),
        "DISABLED": dict(bikes=0, is_renting=0, is_returning=0),
        "NOT_RENTING": dict(bikes=0, is_renting=0, is_returning=None),
        "NOT_RETURNING": dict(bikes=0, is_returning=0),
        "NO_BIKES": dict(bikes=0, docks=0),
        "NO_DOCKS": dict(docks=0),
    }
    raw = [raw_status_row(label, 0, **state) for label, state in cases.items()]
    raw.append(raw_status_row("quiet", 0, bikes=-1, docks=None, is_installed=None))
    events = label_events(make_df(spark, "station_status_raw", raw))
    assert values(events, "station_id", "event_type") == [
        (label, label) for label in sorted(cases)
    ]


def test_facts_join_station_version_valid_at_capture_time(spark):
    catalog = [
        catalog_row("a", 5, capacity=39),
        catalog_row("a", 6, capacity=1),
        catalog_row("b", 7),
        catalog_row("a", 8, capacity=1),
    ]
    models = star(
        spark,
        [raw_status_row("a", hour, bikes=6, docks=33) for hour in (0, 6, 7, 8)],
        catalog,
    )
    assert values(
        models.facts, "capture_hour", "capacity", "region_name", "bike_fill_rate"
    ) == [
        (0, 39, "North", 0.1538),
        (6, 1, "North", 0.1538),
        (7, None, "Unknown", 0.1538),
        (8, 1, "North", 0.1538),
    ]
    first_version = models.stations.filter("station_id = 'a' AND version_number = 1")
    surrogate_key = hashlib.md5(b"a-2025-03-03 05:00:00").hexdigest()
    assert values(first_version, "station_key", "valid_from") == [
        (surrogate_key, EPOCH)
    ]


def test_unlisted_and_regionless_stations_share_unknown_region_but_only_unlisted_is_orphan(
    spark,
):
    models = star(
        spark,
        [raw_status_row("-1", 0), raw_status_row("a", 0.5)],
        [catalog_row("a", 0, region_id=None)],
    )
    assert values(models.hourly, "region_id", "region_name", "stations") == [
        ("-1", "Unknown", 2)
    ]
    assert values(find_orphan_stations(models.facts), "station_id") == ["-1"]


def test_capacity_is_implausible_only_below_half_of_observed_docks(spark):
    raw = [
        raw_status_row("a", 0, bikes=5, docks=15),
        raw_status_row("a", 1, bikes=5, docks=16),
    ]
    assert values(
        find_implausible_capacities(
            star(spark, raw, [catalog_row("a", 0, capacity=10)]).facts
        )
    ) == [("a", 10, 21, 1)]


def test_health_thresholds_are_inclusive(spark):
    problems = {
        "empty": dict(bikes=0),
        "full": dict(docks=0),
        "down": dict(is_renting=None),
    }
    expected = {
        "empty 2": "HEALTHY",
        "empty 3": "EPISODICALLY_EMPTY",
        "empty 9": "EPISODICALLY_EMPTY",
        "empty 10": "CHRONICALLY_EMPTY",
        "full 3": "EPISODICALLY_FULL",
        "full 10": "CHRONICALLY_FULL",
        "down 9": "HEALTHY",
        "down 10": "CHRONIC_OUTAGE",
    }
    raw = []
    for station in expected:
        problem, hours = station.split()
        raw += [
            raw_status_row(
                station, hour, **(problems[problem] if hour < int(hours) else {})
            )
            for hour in range(20)
        ]
    assert (
        dict(values(star(spark, raw).health, "station_id", "health_status")) == expected
    )


def test_health_mart_retains_retired_station_as_unknown(spark):
    models = star(
        spark, [raw_status_row("a", 0)], [catalog_row("a", 0), catalog_row("b", 1)]
    )
    assert values(models.health, "station_id", "station_name", "region_id") == [
        ("a", "Unknown station", "-1")
    ]


def test_point_in_time_query_excludes_later_facts(spark):
    raw = [
        raw_status_row("a", 1, bikes=1),
        raw_status_row("a", 2, bikes=2),
        raw_status_row("a", 3),
        raw_status_row("b", 3),
    ]
    assert values(
        states_as_of(star(spark, raw).facts, at(2)), "station_id", "num_bikes_available"
    ) == [("a", 2)]


def test_dashboard_datasets_are_sorted(spark):
    raw = [raw_status_row("a", hour, bikes=0) for hour in (30, 2, 11)] + [
        raw_status_row("b", 0),
        raw_status_row("c", 0),
    ]
    regions = [region("3", "Élan"), region("2", "east"), region(), region("4", None)]
    models = star(spark, raw, [catalog_row("a", 0)], regions)

    def collect_column(df, name):
        return [row[name] for row in records(df)]

    assert collect_column(dashboard.region_list(models.regions), "region_name") == [
        None,
        "North",
        "Unknown",
        "east",
        "Élan",
    ]
    assert collect_column(dashboard.hourly_series(models.hourly), "hour_start") == [
        at(2),
        at(11),
        at(30),
    ]
    assert collect_column(dashboard.health_mix(models.health), "stations") == [2, 1]
