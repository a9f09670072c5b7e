import hashlib
import json
import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetmart.functions import instants
from fleetmart.functions.expressions import (
    all_matching_labels,
    first_matching_label,
    aliased_columns,
    quoted,
    surrogate_key,
    text,
)
from fleetmart.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from fleetmart.functions.json_values import (
    JsonType,
    field_at,
    members,
    build_json_object,
    parse_object,
)
from fleetmart.functions.ratios import mean_rate, to_basis_points, rounded_ratio
from tests.builders import at, make_df, values


def evaluate(spark, *expressions):
    return values(
        spark.range(1), *(f"{sql} AS result_{i}" for i, sql in enumerate(expressions))
    )[0]


def test_identifiers_and_string_literals_are_escaped(spark):
    special_chars = "it's a `b\\c` .d"
    assert values(
        spark.range(1).select(*aliased_columns(**{special_chars: text(special_chars)})),
        quoted(special_chars),
    ) == [special_chars]


def test_labels_skip_null_conditions(spark):
    rules = {"unknown": "boolean(NULL)", "z": "true", "no": "false", "a": "true"}
    assert evaluate(
        spark,
        first_matching_label(rules),
        all_matching_labels(rules),
        first_matching_label({"no": "false"}),
    ) == ("z", "a,z", None)


def test_surrogate_key_distinguishes_null_positions(spark):
    keys = (
        surrogate_key("'a'", "1"),
        surrogate_key("NULL", "1"),
        surrogate_key("1", "NULL"),
    )
    non_null_key, null_first_key, null_last_key = evaluate(spark, *keys)
    assert non_null_key == hashlib.md5(b"a-1").hexdigest()
    assert null_first_key != null_last_key


@pytest.mark.parametrize("places", [0, 1, 4])
def test_ratios_match_decimal_arithmetic(spark, places):
    pairs = [
        (num, denom)
        for num in range(-70, 71)
        for denom in (1, 2, 3, 20, 32, 160, 800, 20_000)
    ]
    pairs += [
        (num, denom)
        for num in (10**14 - 1, 57 * 10**14, -(2**63))
        for denom in (10**14 - 1, 8 * 10**16)
    ]
    unit = Decimal(10) ** -places
    expected = [
        (num, denom, float((Decimal(num) / denom).quantize(unit, ROUND_HALF_UP)))
        for num, denom in pairs
    ]
    df = make_df(spark, "top bigint, bottom bigint", pairs)
    assert values(
        df, "top", "bottom", rounded_ratio("top", "bottom", places)
    ) == sorted(expected)


def test_ratio_is_null_unless_denominator_is_positive(spark):
    assert evaluate(
        spark, *(rounded_ratio("1", denom) for denom in ("0", "-2", "NULL"))
    ) == (None, None, None)


def test_mean_rate_rounds_half_up(spark):
    rates_df = make_df(spark, "rate double", [(0.0712,), (0.0713,), (None,)])
    assert values(
        rates_df, mean_rate(f"sum({to_basis_points('rate')})", "count(rate)")
    ) == [0.0713]


def test_datetime_functions_use_utc_in_any_session_and_before_epoch(awkward_spark):
    timestamp = instants.timestamp_literal(
        datetime(1969, 12, 31, 0, 59, 59, 250_000, tzinfo=UTC)
    )
    assert evaluate(
        awkward_spark,
        instants.utc_date(timestamp),
        instants.utc_hour(timestamp),
        instants.ceil_to_period(timestamp, instants.HOUR),
        instants.format_iso(timestamp),
        f"string({instants.to_local_time(timestamp)})",
    ) == (
        date(1969, 12, 31),
        0,
        datetime(1969, 12, 31, 1, tzinfo=UTC),
        "1969-12-31T00:59:59.250000+00:00",
        "1969-12-31 00:59:59.25",
    )


def test_timestamps_in_session_dst_gap_are_not_shifted(awkward_spark):
    timestamp = instants.timestamp_literal(datetime(2025, 3, 9, 2, 30, tzinfo=UTC))
    assert (
        evaluate(awkward_spark, instants.format_iso(timestamp))
        == "2025-03-09T02:30:00.000000+00:00"
    )
    assert (
        evaluate(awkward_spark, f"string({instants.to_local_time(timestamp)})")
        == "2025-03-09 02:30:00"
    )


def test_negative_durations_are_floored(spark):
    start = instants.timestamp_literal(at(microseconds=1))
    end = instants.timestamp_literal(at())
    assert evaluate(
        spark,
        instants.seconds_between(start, end),
        instants.seconds_between(end, start),
    ) == (-1, 0)


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        instants.timestamp_literal(datetime(2025, 3, 3))


def test_parse_iso_accepts_only_iso_timestamps(awkward_spark):
    expected = {
        "2025-03-03T00:00:00Z": at(),
        "2025-03-03T00:00:00": at(),
        "2025-03-03T05:30+05:30": at(),
        "2025-03-02T19:00:00,5-0500": at(seconds=0.5),
        "2025-03-03T01:00:00.123456789+01": at(microseconds=123_456),
        **dict.fromkeys(["", "2025", "2025-03-03", "12:00:00", "now"]),
        **dict.fromkeys(
            [
                "20250303T120000Z",
                "2025-03-03T12+00:00",
                "20250303T1330+0130",
                "20250303T12",
            ],
            at(12),
        ),
        **dict.fromkeys(["2025-13-03T00:00:00Z", "2025-03-03T00:00:00Z\n"]),
    }
    df = make_df(awkward_spark, "value string", [(value,) for value in expected])
    assert dict(values(df, "value", instants.parse_iso("value"))) == expected


def test_parse_object_requires_single_complete_json_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}']
    # Synthetic, deliberately invalid inputs.
    invalid = [
        "",
        "[]",
        "1",
        "null",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{},"end of text"] junk', '{},"end of text"]']
    df = make_df(spark, "value string", [(value,) for value in valid + invalid])
    assert values(df.filter(f"{parse_object('value')} IS NOT NULL"), "value") == sorted(
        valid
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (JsonType.TEXT, {'"12"': "12"}),
        (JsonType.INTEGER, {"12": 12}),
        (JsonType.NUMBER, {"12": 12.0, "3.0": 3.0, "1e2": 100.0, str(2**63): 2.0**63}),
        (JsonType.BOOLEAN, {"true": True}),
        (JsonType.FLAG, {"12": 12, "true": 1}),
    ],
)
def test_fields_are_never_coerced(spark, kind, expected):
    literals = ['"12"', "12", "3.0", "1e2", str(2**63), "true", "null", "[1]", "{}"]
    df = make_df(
        spark,
        "content string, value string",
        [(literal, f'{{"x": {literal}}}') for literal in literals],
    )
    parsed_df = df.select(
        "content", *aliased_columns(found=field_at(parse_object("value"), ["x"], kind))
    )
    assert dict(values(parsed_df.filter("found IS NOT NULL"))) == expected


def test_build_json_object_merges_members(spark):
    objects = ('{"a": [1]}', '{"a": null}', "{}")
    first, second, empty = (
        field_at(parse_object(text(value)), [], JsonType.OBJECT) for value in objects
    )
    merged, empty_result = evaluate(
        spark,
        build_json_object(members(first), members(second, "$.")),
        build_json_object(members(empty)),
    )
    assert (json.loads(merged), empty_result) == ({"a": [1], "$.a": None}, None)


def test_great_circle_distances(spark):
    across_date_line, to_antipode = evaluate(
        spark,
        haversine_distance_m("0", "179.5", "0", "(-179.5)"),
        haversine_distance_m("10", "0", "(-10)", "180"),
    )
    assert across_date_line == pytest.approx(math.radians(1) * EARTH_RADIUS_M)
    assert to_antipode == pytest.approx(math.pi * EARTH_RADIUS_M)
