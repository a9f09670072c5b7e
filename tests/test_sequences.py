"""Test time-sliced operators against plain Python loops, with slices from a minute to wider than the dataset."""

from itertools import accumulate, zip_longest
from random import Random

import pytest

from fleetmart.functions.instants import DAY, HOUR, MINUTE, period_number
from fleetmart.operators import sequences
from tests.builders import at, make_df, values

KEYS = [None, "busy", "single"]
WIDTHS = [MINUTE, 6 * HOUR, 1000 * DAY]


@pytest.fixture(scope="module")
def series():
    """Return the (time, state) pairs for each key in chronological order."""
    rng = Random(1)
    return {
        key: [
            (at(hour), rng.choice([1] * 6 + [2, None]))
            for hour in accumulate(rng.choices([0.25, 0.5, 1, 2, 2.25, 9], k=length))
        ]
        for key, length in zip(KEYS, [40, 300, 1])
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    points = [(key, *point) for key in KEYS for point in series[key]]
    Random(2).shuffle(points)
    return make_df(spark, "key string, time timestamp, value bigint", points)


@pytest.mark.parametrize("width", WIDTHS)
def test_lead_columns_cross_slice_boundaries(rows, series, width):
    expected = [
        (key, *point, *next_point)
        for key in KEYS
        for point, next_point in zip_longest(
            series[key], series[key][1:], fillvalue=(None, None)
        )
    ]
    assert values(sequences.with_lead_columns(rows, ["key"], "time", width)) == expected


def reference_sessionize(points, max_gap):
    sessions = []
    for (time, state), next_point in zip_longest(
        points, points[1:], fillvalue=(None, None)
    ):
        if (
            sessions
            and sessions[-1][0] == state
            and (max_gap is None or time - sessions[-1][2] <= max_gap)
        ):
            sessions[-1] = (
                state,
                sessions[-1][1],
                time,
                sessions[-1][3] + 1,
                *next_point,
            )
        else:
            sessions.append((state, time, time, 1, *next_point))
    return sessions


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize(("max_gap", "shortest"), [(None, 1), (2 * HOUR, 1), (None, 4)])
def test_sessions_are_merged_across_slices(rows, series, width, max_gap, shortest):
    sessions_df = sequences.sessionize(
        rows,
        ["key"],
        "time",
        "value",
        max_gap,
        keep=f"length >= {shortest}",
        width=width,
    )
    expected = {
        (key, *session)
        for key in KEYS
        for session in reference_sessionize(series[key], max_gap)
        if session[3] >= shortest
    }
    actual = values(
        sessions_df,
        "key",
        "state",
        "first_at",
        "last_at",
        "length",
        "next_at",
        "next_state",
    )
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_merged_time_blocks_match_row_level_sessions(rows, series):
    merged_df = sequences.merge_time_blocks(
        sequences.aggregate_time_blocks(rows, ["key"], "time", 2 * HOUR),
        ["key"],
        2 * HOUR,
    )
    expected = [
        (key, *session[1:4])
        for key in KEYS
        for session in reference_sessionize(
            [(time, 0) for time, _ in series[key]], 2 * HOUR
        )
    ]
    assert values(merged_df) == expected


def test_nested_and_duplicate_time_blocks_are_merged(spark):
    intervals = [(0, 10), (0, 1), (2, 3), (11, 11), (20, 20), (20, 20)]
    blocks = make_df(
        spark,
        "first_at timestamp, last_at timestamp",
        [(at(start), at(end)) for start, end in intervals],
    )
    assert values(sequences.merge_time_blocks(blocks, [], HOUR)) == [
        (at(0), at(11)),
        (at(20), at(20)),
    ]


def test_running_aggregates_carry_across_blocks(rows, series):
    block = period_number("time", 6 * HOUR)
    summed_df = sequences.with_preceding_sum(
        rows, ["key"], "time", block, "value", "total"
    )
    result = sequences.with_preceding_max(
        summed_df, ["key"], "time", block, "value", "peak"
    )
    expected = []
    for key in KEYS:
        for i, point in enumerate(series[key]):
            preceding = [value for _, value in series[key][:i] if value is not None]
            expected.append((key, *point, sum(preceding), max(preceding, default=None)))
    assert values(result) == expected
