"""End-to-end tests for the scheduled jobs, covering the CLI and crash recovery."""

import json

import pyarrow.parquet as pq
import pytest

from fleetmart.cli import main
from fleetmart.ingest.feeds import STATUS_FEED
from fleetmart.plans.jobs import run_catalog_job, run_status_job
from fleetmart.serving.stored import DATASETS, read_stored_dataset
from fleetmart.sources.tables import BaseTable
from tests.builders import arrow_table, at, make_df, payload, poll, feed_record, values

POLLS = [
    poll(
        1,
        "system_regions",
        22,
        payload([{"region_id": "1", "name": "North"}], "regions"),
    ),
    poll(
        2,
        "station_information",
        22,
        payload([{"station_id": "a", "name": "Quay", "region_id": "1"}]),
    ),
    poll(3, "station_status", 23, payload([feed_record("a", bikes=0)])),
    poll(4, "station_status", 24, payload([feed_record("a")])),
]
EXPECTED_HEALTH = [("Quay", "North", 2, "CHRONICALLY_EMPTY")]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def health(warehouse):
    return values(
        warehouse.health.read(),
        "station_name",
        "region_name",
        "observations",
        "health_status",
    )


def test_cli_jobs_ingest_polls_and_publish_tables(warehouse, tmp_path, capsys):
    pq.write_table(arrow_table("feed_polls", POLLS), tmp_path / "polls.parquet")
    root = ["--root", warehouse.root.path]
    polls = ["--polls", str(tmp_path / "polls.parquet")]
    now = ["--clock", "2025-03-04T00:05"]
    after_stall = ["--clock", "2025-03-04T09:00+02:00"]

    assert (
        main(["status-job", *polls, *root, *now]) == 1
    ), "nothing is built before there is a catalog"
    assert main(["catalog-job", *polls, *root, *now]) == 0
    assert main(["status-job", *polls, *root, *now]) == 0
    assert health(warehouse) == EXPECTED_HEALTH
    assert [
        main(["event-job", *root, *flags]) for flags in ([], ["--full-refresh"], [])
    ] == [0, 0, 0]
    assert values(warehouse.events.read(), "event_type") == ["NO_BIKES"]
    warehouse.raw.ingest(warehouse.landing.stream(STATUS_FEED), full_refresh=True)
    assert main(["event-job", *root]) == 0
    assert (
        warehouse.events.read().count() == 1
    ), "a rebuilt raw table must not double the events"
    assert [main(["stall-alert", *root, *clock]) for clock in (now, after_stall)] == [
        0,
        1,
    ]
    capsys.readouterr()
    assert main(["superseded", *root]) == 0
    assert "silver_station_events/write-000001" in capsys.readouterr().out


def test_inbox_files_load_into_marts_that_serve_datasets_and_sql(
    warehouse, tmp_path, capsys
):
    for poll_id, feed, captured_at, url, response in POLLS:
        partition_dir = tmp_path / "inbox" / feed / f"dt={captured_at.date()}"
        partition_dir.mkdir(parents=True)
        document = {
            "captured_at": captured_at.isoformat(),
            "source_url": url,
            "payload": json.loads(response),
        }
        (partition_dir / f"{poll_id}.json").write_text(json.dumps(document, indent=2))
    root = ["--root", warehouse.root.path]
    now = ["--clock", "2025-03-04T00:05"]
    for job in ("catalog-job", "status-job"):
        assert main([job, "--inbox", str(tmp_path / "inbox"), *root, *now]) == 0
    assert health(warehouse) == EXPECTED_HEALTH

    def run_and_read_output(*args):
        assert main([*args, *root, "--output", str(tmp_path / args[0])]) == 0
        return pq.read_table(tmp_path / args[0]).to_pylist()

    assert (
        read_stored_dataset(warehouse, "ds_kpis").inputFiles()
        == warehouse.health.read().inputFiles()
    )
    empty_datasets = [
        name for name in DATASETS if read_stored_dataset(warehouse, name).isEmpty()
    ]
    assert empty_datasets == ["ds_station_map"], "the station has no coordinates"
    assert run_and_read_output("serve", "ds_kpis")[0]["empty_rate"] == 0.5
    assert run_and_read_output("stations-at", *now)[0]["age_seconds"] == 300
    statement = "SELECT station_name FROM station_status_raw JOIN dim_station USING (station_id)"
    assert run_and_read_output("sql", statement) == [{"station_name": "Quay"}] * 2
    assert main(["feed-schema", str(tmp_path / "inbox/system_regions")]) == 0
    assert "region_id: string" in capsys.readouterr().out


def test_cli_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert "ds_regions" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "ds_regions",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "Unknown" in pq.read_table(tmp_path / "out")["region_name"].to_pylist()


def test_jobs_recover_from_crash_before_each_publish_without_loss_or_duplicates(
    spark, warehouse, monkeypatch
):
    original_publish = BaseTable.publish
    crashed_tables = set()

    def crash_on_first_publish(table, version):
        if table.name not in crashed_tables:
            crashed_tables.add(table.name)
            raise SimulatedCrash
        original_publish(table, version)

    monkeypatch.setattr(BaseTable, "publish", crash_on_first_publish)
    for job in (run_catalog_job, run_status_job):
        for _ in warehouse.tables:
            try:
                job(make_df(spark, "feed_polls", POLLS), warehouse, at(24))
            except SimulatedCrash:
                continue
            break
        else:
            pytest.fail("the job never finished")
    assert crashed_tables >= {table.name for table in warehouse.models}
    tables = warehouse.landing.landed(), warehouse.raw.read(), warehouse.history.read()
    assert [table.count() for table in tables] == [4, 2, 1]
    assert health(warehouse) == EXPECTED_HEALTH
