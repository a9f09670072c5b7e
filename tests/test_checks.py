"""Tests for data quality checks. Each also runs on deliberately corrupted rows to verify that it can fail."""

import pytest

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.instants import HOUR, MICROSECOND, MINUTE
from fleetmart.models.events import label_events
from fleetmart.operators import checks
from fleetmart.quality import monitors
from fleetmart.quality.offenders import quarantine
from fleetmart.quality.suite import check_models
from fleetmart.sources.locations import materialize
from tests.builders import at, make_df, catalog_row, raw_status_row, star, values
from tests.comparison import assert_same_table

CORRUPTIONS = {
    "silver_station_status": dict(
        num_bikes_available="-1",
        num_docks_available="-1",
        total_docks="0",
        report_lag_seconds="-61",
        _rescued_data="''",
    ),
    "silver_station_events": dict(event_type="'ON_FIRE'"),
    "dim_region": dict(region_name="'Twice'"),
    "dim_station": dict(is_current="true"),
    "fct_station_availability": dict(
        bike_fill_rate="6D",
        capacity="1",
        station_key="if(is_empty, 'UNKNOWN', 'stray')",
    ),
    "agg_system_hourly": dict(avg_fill_rate="6D", empty_rate="-1D", downtime_rate="2D"),
    "mart_station_health": dict(health_status="'FINE'"),
}


@pytest.fixture(scope="module")
def sound_models(spark):
    models = star(
        spark,
        [raw_status_row("a", 0, bikes=0), raw_status_row("a", 1)],
        [catalog_row("a", 0)],
    )
    silver = {
        "silver_station_status": models.status,
        "silver_station_events": label_events(models.sources.raw),
    }
    return {
        name: materialize(df, "test")
        for name, df in (silver | models.gold_models()).items()
    }


def test_all_checks_pass_on_valid_models(sound_models):
    assert values(check_models(sound_models), "status") == ["pass"] * 44


def test_all_checks_fail_on_corrupted_models(sound_models):
    def add_corrupt_rows(name, df):
        corrupt_df = df.select(
            *aliased_columns(
                **{
                    column: CORRUPTIONS[name].get(column, column)
                    for column in df.columns
                }
            )
        )
        return df.union(corrupt_df).union(
            df.select(*aliased_columns(**dict.fromkeys(df.columns, "NULL")))
        )

    report = check_models(
        {name: add_corrupt_rows(name, df) for name, df in sound_models.items()}
    )
    assert values(report, "status") == ["error"] * 41 + ["warn"] * 3


def test_failure_counts_match_failing_rows_and_exclude_allowed_nulls(spark):
    rows = [("a", 0), ("a", 1), ("b", 3), ("c", 2), (None, None), (None, None)]
    df = make_df(spark, "label string, size bigint", rows)
    parent_df = make_df(spark, "name string", [("a",), ("a",), (None,)])
    expected = {
        checks.not_null("label")[0]: 2,
        checks.unique("label"): 1,
        checks.unique_combination("label", "size"): 1,
        checks.in_range("size", 1, 2, where="label <> 'b'"): 1,
        checks.accepted_values("label", ["a", "b"]): 1,
        checks.relationship("label", parent_df, "name"): 2,
    }
    assert {check: check.offenders(df).count() for check in expected} == expected
    reported = values(
        checks.build_report("rows", df, list(expected)),
        "column_name",
        "check_type",
        "failures",
    )
    assert reported == sorted(
        (check.column, check.kind, failures) for check, failures in expected.items()
    )


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (2 * HOUR, "pass"),
        (2 * HOUR + MICROSECOND, "warn"),
        (6 * HOUR, "warn"),
        (6 * HOUR + MICROSECOND, "error"),
    ],
)
def test_freshness_triggers_only_above_threshold(spark, age, status):
    raw_df = make_df(spark, "station_status_raw", [raw_status_row("a", -50, loaded=0)])
    assert values(
        monitors.check_freshness(
            raw_df, monitors.STATUS_FRESHNESS_THRESHOLDS, at() + age
        ),
        "status",
    ) == [status]


@pytest.mark.parametrize(
    ("age", "is_stalled"), [(150 * MINUTE, False), (150 * MINUTE + MICROSECOND, True)]
)
def test_reingestion_does_not_clear_stall_alert(spark, age, is_stalled):
    raw_df = make_df(spark, "station_status_raw", [raw_status_row("a", 0, loaded=2.5)])
    assert values(monitors.stalled(raw_df, at() + age), "is_stalled") == [is_stalled]


def test_empty_source_is_stale_and_stalled(spark):
    raw_df = make_df(spark, "station_status_raw", [])
    assert values(
        monitors.check_freshness(raw_df, monitors.STATUS_FRESHNESS_THRESHOLDS, at()),
        "status",
    ) == ["error"]
    assert values(monitors.stalled(raw_df, at()), "is_stalled") == [True]


def test_quarantine_split_preserves_all_rows(spark, folder):
    raw = [
        raw_status_row("a", 0),
        raw_status_row("a", 0, loaded=1, bikes=-1, docks=1),
        raw_status_row("b", 30, last_reported=0),
    ]
    models = star(spark, raw)
    valid_df, quarantined_df = quarantine(models.sources.raw, folder)
    assert values(quarantined_df, "station_id", "reasons") == [
        ("a", "dock_total,negative_count")
    ]
    assert_same_table(valid_df.union(quarantined_df.drop("reasons")), models.status)
