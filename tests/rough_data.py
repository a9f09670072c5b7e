"""Generate a small synthetic dataset with many ties, boundary values, nulls and deliberately malformed text."""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fleetmart.sources.inputs import SCHEMAS
from tests.builders import (
    arrow_table,
    at,
    envelope,
    catalog_row,
    raw_status_row,
    payload,
    poll,
    region,
    feed_record,
)

STATIONS = [
    "a",
    "A",
    " a",
    "",
    "-1",
    "é",
    "z" * 200,
    "007",
    "7",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
]

# Identical points, nearby points, both sides of the antimeridian, a pole, and invalid coordinates.
COORDINATES = [(0.0, 0.0)] * 4 + [
    (0.001, 0.002),
    (0.004, 0.004),
    (10.0, 179.999),
    (10.001, -179.9985),
]
COORDINATES += [
    (90.0, 0.0),
    (89.998, 120.0),
    (48.0, -80.0),
    (48.002, -80.001),
    (48.005, -80.0),
    (91.0, 0.0),
    (None, 1.0),
]

MALFORMED_PAYLOADS = [
    "",
    "<html>busy</html>",
    '{"captured_at": "2025-03-03T00:00:00Z", "pay',
    "[]",
    "3",
    "null",
    "{} {}",
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to `data_dir` as Parquet. Any missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_messy_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    return {
        "station_status_raw": make_messy_status(rng),
        "catalog_loads": _catalog_loads(rng),
        "system_regions_raw": [
            *(
                region(),
                region("1", "Alpha"),
                region("2", None),
                region("3", "Unknown"),
                region("4", "Alpha"),
            ),
            *(region(None, "Nowhere"), region(None, "Nowhere"), region("-1", "Minus")),
        ],
        "station_versions": _corrupt_versions(rng),
        "status_files": _status_files(rng),
        "catalog_files": _catalog_files(rng),
        "feed_polls": _polls(rng),
    }


def make_messy_status(rng: Random, days: int = 10) -> list[dict]:
    rows = []
    for i, station in enumerate([*STATIONS, None, "unlisted"]):
        hour, state = rng.choice([0, 0, 30]), {}
        baseline = [(0, 20), (20, 0), (7, 25), (1, 31)][i % 4]
        while hour < days * 24 - i:
            if rng.random() < 0.35 or not state:
                bikes, docks = rng.choice(
                    [baseline] * 8
                    + [(0, 0), (None, 3), (3, None), (-1, 9), (255, 1), (9, -3)]
                )
                state = {
                    "bikes": bikes,
                    "docks": docks,
                    "num_bikes_disabled": rng.choice([0] * 9 + [2, None]),
                }
                for flag in ("is_installed", "is_renting", "is_returning"):
                    state[flag] = rng.choice([1] * 20 + [0, 0, 2, None])
                if rng.random() < 0.3:
                    state["last_reported"] = rng.choice(
                        [None, 0, 1_741_000_000, 1_741_000_000_000, -(2**63)]
                    )
            captured_at = at(hour, microseconds=rng.choice([0, 0, 0, 1, 500_000]))
            for _ in range(rng.choice([1] * 6 + [2, 3])):
                row = raw_status_row(
                    station,
                    hour,
                    hour + rng.choice([0] * 6 + [3, 26]),
                    **state,
                    captured_at=captured_at,
                )
                overrides = [
                    {"is_renting": 2},
                    {"is_renting": 0},
                    {"num_ebikes_available": None},
                ]
                overrides += [{"_source_file": "É"}]
                overrides += [
                    {"_rescued_data": text}
                    for text in ("", "{", '{"num_scooters_available": 4}')
                ]
                overrides += [{"_rescued_data": '{"num_scooters_available": "4"}'}]
                rows.append(row | rng.choice([{}] * 12 + overrides))
            hour += rng.choice([1] * 30 + [0.25, 0.5, 2.5, 2.5, 3, 27])
    return rows + [
        raw_status_row(
            "a",
            days * 24 - 5,
            days * 24 + 27,
            _rescued_data='{"num_scooters_available": 1}',
        )
    ]


def _attributes(rng: Random) -> dict:
    overrides = [{"capacity": value} for value in (None, 0, 10, 16)] + [
        {"station_name": None},
        {"has_kiosk": None},
    ]
    overrides += [
        {"region_id": value} for value in (None, "2", "3", "4", "99", "-1")
    ] + [{"station_name": "x\ny"}]
    return rng.choice(overrides)


def _catalog_loads(rng: Random) -> list[dict]:
    rows = [catalog_row(None, 199)]
    for station, (latitude, longitude) in zip([*STATIONS, None], COORDINATES * 2):
        attributes = {"latitude": latitude, "longitude": longitude}
        for hour in (24, 48.5, 72.0001, 120, 200, 224):
            if rng.random() < 0.3:
                attributes |= _attributes(rng)
            if rng.random() < 0.9:
                rows.append(catalog_row(station, hour, **attributes))
            if rng.random() < 0.15:
                rows.append(
                    catalog_row(
                        station,
                        hour,
                        **attributes | _attributes(rng),
                        _ingested_at=at(hour + 60),
                    )
                )
    return rows


def _corrupt_versions(rng: Random) -> list[dict]:
    rows = []
    for station in rng.choices([*STATIONS, None, "a", "a"], k=90):
        start = rng.choice([0, 12, 24, 100, 124, 224, 300])
        end = rng.choice(
            [None, None, at(start), at(start - 1), at(start + 12), at(start + 100)]
        )
        row = catalog_row(station, start, latitude=0.0, longitude=0.0) | rng.choice(
            [{}, _attributes(rng)]
        )
        rows.append(row | {"valid_from": at(start), "valid_to": end})
    return rows


def _schema_drift_records(rng: Random) -> list:
    counts = ("12", 3.5, 3.0, True, {"total": 1}, [1], 2**63, 2**63 - 1, None)
    drift = [{"num_bikes_available": value} for value in counts]
    drift += [{"is_renting": value} for value in (True, False, "maybe", 2)]
    drift += [
        {"station_id": 7},
        {"Station_ID": "a"},
        {"new": None},
        {"note": 'say "hi"\n'},
    ]
    records = [
        feed_record(station) | rng.choice([{}] * 10 + drift)
        for station in rng.choices(STATIONS, k=6)
    ]
    return records + rng.choice([[], [], [{}], [None], records[:1]])


def _status_files(rng: Random) -> list[tuple]:
    overrides = [
        {"attempt": 2},
        {"source_url": 5},
        {"source_url": None},
        {"payload": "text"},
        {"payload": None},
    ]
    timestamps = (
        "2025-03-02T19:30:00.25-05:00",
        "2025",
        "soon",
        5,
        "2025-02-30T00:00:00Z",
    )
    overrides += [{"captured_at": ts} for ts in timestamps]
    overrides += [
        {
            "payload": {
                "ttl": "10",
                "version": 2,
                "data": {"stations": [feed_record()], "more": []},
            }
        }
    ]
    overrides += [
        {"payload": {"data": data}}
        for data in ({}, [], {"stations": {}}, {"stations": []}, {"stations": None})
    ]
    bodies = [
        envelope(_schema_drift_records(rng), hour, **fields)
        for hour, fields in enumerate(overrides + [{}] * 15)
    ]
    bodies += [
        bodies[-1],
        json.dumps(json.loads(bodies[-2]), indent=2),
        bodies[-3] + " trailing",
        *MALFORMED_PAYLOADS,
    ]
    return [
        (f"status/{i}.json", at(9, microseconds=1), body)
        for i, body in enumerate(bodies)
    ]


def _station_records(rng: Random) -> list[dict]:
    drift = [
        {"lat": 48},
        {"lat": "48"},
        {"lon": -8e1},
        {"capacity": 2.5},
        {"has_kiosk": 1},
    ]
    drift += [{"station_id": None}, {"x": 1}]
    defaults = {
        "name": "Quai\tÉ",
        "lat": 48.123456,
        "lon": -80.1,
        "capacity": 20,
        "region_id": "1",
        "has_kiosk": False,
    }
    station_ids = rng.choices(STATIONS, k=20)
    return [
        {"station_id": station} | defaults | rng.choice([{}] * 9 + drift)
        for station in station_ids
    ]


def _catalog_files(rng: Random) -> list[tuple]:
    timestamps = ["2025-03-04T05:00:00+00:00", "2025-03-05T09:00:00+09:00"]
    timestamps += ["2025-03-05T05:00:00Z", "2025-03-05T01:00:00-04:00"]
    files = [
        ("station_information", envelope(_station_records(rng), captured_at=ts))
        for ts in timestamps
    ]
    files += [
        ("station_information", text)
        for text in [envelope([], hour=40), *MALFORMED_PAYLOADS]
    ]
    regions = [
        {"region_id": "1", "name": "North"},
        {"region_id": 2, "name": "South"},
        {},
    ]
    files += [
        ("system_regions", envelope(regions[:count], count, "regions"))
        for count in (3, 1)
    ]
    files += [("other", envelope(_station_records(rng), hour=999))]
    return [
        (f"catalog/{i}.json", feed, at(-i), body)
        for i, (feed, body) in enumerate(files)
    ]


def _polls(rng: Random) -> list[tuple]:
    polls = [
        (
            "system_regions",
            22,
            payload([{"region_id": "1", "name": "North"}], "regions"),
        )
    ]
    polls += [
        ("station_information", hour, payload(_station_records(rng)))
        for hour in (22, 25)
    ]
    polls += [("station_information", 23, payload([]))]
    for hour in range(20, 28):
        records = [
            feed_record(station, rng.choice([0, 3]), is_renting=rng.random() < 0.8)
            for station in STATIONS
        ]
        polls += [
            ("station_status", hour, body)
            for body in (payload([]), json.dumps(payload(records), indent=1))
        ]
        polls += [("station_status", hour, rng.choice([None, *MALFORMED_PAYLOADS]))]
    edge_case_data = (
        {"plans": [1], "bikes": [1, 2]},
        {"stations": 3, "alerts": []},
        [1],
    )
    edge_case_payloads = [{}, *({"data": data} for data in edge_case_data)]
    edge_case_payloads += [
        '{"big": 1234567890.12345678901234567890123456789012345, "text": "a\\r\\nb"}\r\n'
    ]
    for feed, response in zip(["007", "a/b c=%", "", "Émile", "7"], edge_case_payloads):
        polls.append((feed, 23.9999, response, 'https://example.org/?q=,"payload":}'))
    return [poll(i, *args) for i, args in enumerate(polls)]
