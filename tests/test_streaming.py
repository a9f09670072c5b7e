"""Streaming results must match batch results for any arrival order, across restarts and replayed batches."""

import shutil
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetmart.catalogue import build_standalone_sql
from fleetmart.models.events import label_events
from fleetmart.models.star import Star
from fleetmart.sources.inputs import stream_input
from fleetmart.sources.locations import materialize
from fleetmart.sources.logs import AppendLog, CheckpointMismatchError, append_stream
from fleetmart.sources.tables import BaseTable
from fleetmart.streaming import live
from tests.builders import (
    arrow_table,
    at,
    make_df,
    catalog_row,
    raw_status_row,
    star,
    values,
)
from tests.comparison import assert_same_table, run_plain_sql
from tests.rough_data import make_messy_tables, write_tables

LIVE_TABLES = {
    "stream_status_upsert": lambda root, _: live.LiveStatus(root),
    "stream_hourly_occupancy": live.LiveHourlyOccupancy,
    "stream_station_board": lambda root, _: live.LiveLatestState(root),
    "stream_outage_alerts": lambda root, _: live.LiveOutageAlerts(root),
    "stream_silent_stations": lambda root, _: live.LiveCaptureGaps(root),
    "stream_region_events": live.LiveRegionEvents,
}


@pytest.fixture(scope="module")
def rough_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), make_messy_tables())


@pytest.fixture(scope="module")
def stations(spark, rough_dir):
    return materialize(Star.read(spark, rough_dir).stations, "test")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file of raw rows to a temporary table and returns the table as a stream."""
    table_dir = tmp_path / "station_status_raw.parquet"
    table_dir.mkdir()

    def append_file(rows):
        pq.write_table(
            arrow_table("station_status_raw", rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return stream_input(spark, str(tmp_path), "station_status_raw")

    return append_file


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_batch_with_out_of_order_rows_crash_and_replays(
    folder, rough_dir, stations, deliver, monkeypatch, name
):
    rows = make_messy_tables()["station_status_raw"]
    Random(4).shuffle(rows)
    original_publish = BaseTable.publish

    def publish_then_crash(table, version):
        original_publish(table, version)
        raise OSError("made-up crash")

    LIVE_TABLES[name](folder, stations).follow(deliver(rows[0::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(BaseTable, "publish", publish_then_crash)
        LIVE_TABLES[name](folder, stations).follow(deliver(rows[1::3]))
    result_df = LIVE_TABLES[name](folder, stations).follow(
        deliver(rows[2::3] + rows[:500])
    )
    assert_same_table(result_df, run_plain_sql(build_standalone_sql(name), rough_dir))


def test_hourly_batches_and_late_row_rewrite_only_affected_partition(spark, folder):
    batches = [
        [raw_status_row(station, hour, bikes=hour % 3) for station in "ab"]
        for hour in range(24)
    ]
    late_rows = [raw_status_row("a", 5, loaded=30, bikes=9)]
    models = star(spark, sum(batches, late_rows), [catalog_row("a", 0)])
    table = live.LiveHourlyOccupancy(folder, materialize(models.stations, "test"))
    files = set()
    for hour, batch in [*enumerate(batches), (5, late_rows)]:
        table.apply(make_df(spark, "station_status_raw", batch))
        previous_files, files = files, {
            *table.status.read().inputFiles(),
            *table.read().inputFiles(),
        }
        assert {file.split("/")[-2] for file in previous_files ^ files} == {
            f"utc_hour=2025-03-03T{hour:02}"
        }
    assert_same_table(table.read(), models.hourly)


def test_append_log_adds_new_column_to_existing_schema(folder, deliver):
    log = AppendLog(folder / "log")
    log.append(deliver([raw_status_row("a", 0)]).select("station_id"))
    origin = log.origin()
    log.append(deliver([raw_status_row("b", 0)]).selectExpr("station_id", "7 AS extra"))
    log.append(deliver([raw_status_row("c", 0)]).select("station_id"))
    assert values(log.read()) == [("a", None), ("b", 7), ("c", None)]
    assert log.origin() == origin


def test_deduplication_ranks_stored_row_by_its_raw_values(spark, folder):
    status = live.LiveStatus(folder)
    for row in (
        raw_status_row("a", 0, is_installed=2, is_renting=0),
        raw_status_row("a", 0, is_installed=1, is_renting=1),
    ):
        status.apply(make_df(spark, "station_status_raw", [row]))
    assert values(status.read(), "is_renting") == [False]


def test_late_outage_rows_merge_two_outages_and_close_capture_gap(spark, folder):
    alerts = live.LiveOutageAlerts(folder / "alerts")
    gaps = live.LiveCaptureGaps(folder / "silences")

    def apply_batch(*hours):
        batch_df = make_df(
            spark,
            "station_status_raw",
            [raw_status_row("a", hour, is_renting=0) for hour in hours],
        )
        alerts.apply(batch_df)
        gaps.apply(batch_df)
        return values(alerts.read()), values(gaps.read())

    assert apply_batch(20, 22, 25, 26) == ([], [("a", at(22), at(25), 3 * 3600)])
    assert apply_batch(22.5) == (
        [],
        [],
    ), "150 minutes is too long for a spell and too short for a silence"
    assert apply_batch(24) == ([("a", at(20), at(26), 6)], [])


def test_append_log_resumes_and_full_refresh_resets_data_and_checkpoint_atomically(
    folder, deliver
):
    log = AppendLog(folder / "events")
    outdated_rules = {"SOMETHING": "num_bikes_available = 0"}
    log.append(label_events(deliver([raw_status_row("a", 0, bikes=0)]), outdated_rules))
    stream_df = deliver([raw_status_row("b", 0, bikes=0)])
    log.append(label_events(stream_df))
    assert values(log.read(), "event_type") == ["NO_BIKES", "SOMETHING"]

    with pytest.raises(StreamingQueryException):
        log.append(
            label_events(stream_df, {"BROKEN": "boolean(station_id)"}),
            full_refresh=True,
        )
    assert values(log.read(), "event_type") == ["NO_BIKES", "SOMETHING"]

    log.append(label_events(stream_df), full_refresh=True)
    log.append(label_events(stream_df))
    assert values(log.read(), "event_type") == ["NO_BIKES", "NO_BIKES"]


def test_append_stream_rejects_mismatched_checkpoint(spark, folder, deliver, tmp_path):
    stream_df = deliver([raw_status_row("a", 0)])
    append_stream(stream_df, folder / "rows", folder / "checkpoint")
    append_stream(stream_df, folder / "other-rows", folder / "other-checkpoint")
    for sink, checkpoint in [
        ("rows", "new-checkpoint"),
        ("new-rows", "checkpoint"),
        ("rows", "other-checkpoint"),
    ]:
        with pytest.raises(CheckpointMismatchError):
            append_stream(stream_df, folder / sink, folder / checkpoint)
    shutil.copytree(tmp_path / "checkpoint", tmp_path / "restored")
    append_stream(
        deliver([raw_status_row("b", 0)]), folder / "rows", folder / "restored"
    )
    assert values(spark.read.parquet((folder / "rows").path), "station_id") == [
        "a",
        "b",
    ]
