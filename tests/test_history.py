from random import Random

import pytest

from fleetmart.operators.history import VersioningSpec
from fleetmart.operators.lookup import long_history_join, point_in_time_join
from fleetmart.sources.locations import materialize
from tests.builders import at, make_df, values
from tests.comparison import assert_same_table

VERSIONING = VersioningSpec("key", ["size"], "time")
LOADS_SCHEMA = "key string, size bigint, time timestamp"
HISTORY_SCHEMA = "key string, size bigint, valid_from timestamp, valid_to timestamp"


@pytest.fixture(scope="module")
def listings():
    rng = Random(3)
    return [
        (key, rng.choice([1, 1, 1, 2, None]), at(hour))
        for hour in range(5)
        for key in rng.choices([*"abcdefghij", None], k=16)
    ]


def test_scd2_tracks_updated_deleted_and_reinserted_keys(spark):
    sizes = {0: 1, 1: 1, 2: None, 3: 1, 5: 1}
    loads = [("a", size, at(hour)) for hour, size in sizes.items()] + [
        (None, 9, at(4)),
        ("a", None, at(5)),
    ]
    assert set(values(VERSIONING.build(make_df(spark, LOADS_SCHEMA, loads)))) == {
        ("a", 1, at(0), at(2)),
        ("a", None, at(2), at(3)),
        ("a", 1, at(3), at(4)),
        ("a", 1, at(5), None),
    }


def test_incremental_apply_matches_full_build_and_is_idempotent(spark, listings):
    loads_df = make_df(spark, LOADS_SCHEMA, listings)
    history_df = make_df(spark, HISTORY_SCHEMA, [])
    for hour in (0, 1, 2, 3, 4, 4):
        history_df = materialize(
            VERSIONING.apply(history_df, loads_df, at(hour)), "test"
        )
    assert values(history_df) == values(VERSIONING.build(loads_df))


@pytest.mark.parametrize("late_hour", [0, 2, 4])
def test_extend_with_late_arriving_load_matches_full_build(spark, listings, late_hour):
    loads_df = make_df(spark, LOADS_SCHEMA, listings)
    partial_history_df = VERSIONING.build(
        make_df(
            spark, LOADS_SCHEMA, [row for row in listings if row[2] != at(late_hour)]
        )
    )
    assert values(
        VERSIONING.extend(partial_history_df, loads_df, at(late_hour))
    ) == values(VERSIONING.build(loads_df))


def test_missing_keys_can_be_left_open(spark):
    history_df = make_df(
        spark, HISTORY_SCHEMA, [("gone", 1, at(0), None), ("changed", 1, at(0), None)]
    )
    updated_df = VERSIONING.apply(
        history_df,
        make_df(spark, LOADS_SCHEMA, [("changed", 2, at(1))]),
        at(1),
        close_missing=False,
    )
    assert values(updated_df) == [
        ("changed", 1, at(0), at(1)),
        ("changed", 2, at(1), None),
        ("gone", 1, at(0), None),
    ]


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_point_in_time_join_handles_boundaries_gaps_and_overlaps(request, session):
    spark = request.getfixturevalue(session)
    versions = [
        ("a", 1, at(1), at(2)),
        ("a", 2, at(2), at(3)),
        ("a", 3, at(4), None),
        ("a", 4, at(5), None),
    ]
    facts_df = make_df(
        spark,
        "key string, time timestamp",
        [("a", at(hour)) for hour in (0, 2, 3, 5)] + [(None, at(9))],
    )
    joined_df = point_in_time_join(
        facts_df,
        make_df(spark, HISTORY_SCHEMA, [*versions, (None, 5, at(0), None)]),
        ["key"],
        "time",
    )
    assert joined_df.columns == ["key", "time", "size", "valid_from", "valid_to"]
    assert values(joined_df, "time", "size") == [
        (at(hour), size)
        for hour, size in [(0, None), (2, 2), (3, None), (5, 3), (5, 4), (9, None)]
    ]


def test_time_bucketed_join_matches_point_in_time_join_on_long_corrupt_history(spark):
    rng = Random(9)
    durations = [0.5] * 20 + [-3, 0, 40, None]
    versions = [
        (key, i, at(start), None if duration is None else at(start + duration))
        for i, key in enumerate(["long"] * 600 + ["short"] * 3 + [None] * 100)
        for start, duration in [(rng.randrange(600) / 2, rng.choice(durations))]
    ]
    versions += [("stacked", i, at(5), None) for i in range(70)]
    facts = [
        (key, at(hour / 4))
        for key in ("long", "short", "stacked", "new", None)
        for hour in range(-8, 1300, 3)
    ]
    tables = make_df(spark, "key string, time timestamp", facts), make_df(
        spark, HISTORY_SCHEMA, versions
    )
    assert_same_table(
        long_history_join(*tables, ["key"], "time"),
        point_in_time_join(*tables, ["key"], "time"),
    )
