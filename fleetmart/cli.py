"""Command-line interface. Commands exit with code 1 when the scheduler should raise an alert."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fleetmart.catalogue import all_queries
from fleetmart.ingest.landing import Inbox
from fleetmart.models.star import Sources
from fleetmart.plans import jobs
from fleetmart.plans.build import Verdict, build_models
from fleetmart.plans.warehouse import Warehouse
from fleetmart.quality.monitors import stalled
from fleetmart.serving.moments import states_as_of
from fleetmart.serving.stored import DATASETS, read_stored_dataset
from fleetmart.session import start_session
from fleetmart.sources.documents import read_captures
from fleetmart.sources.inputs import SCHEMAS
from fleetmart.sources.locations import Location


def catalog_job(options: argparse.Namespace) -> int:
    """Ingest catalog polls, update the station history and rebuild the dimensions."""
    jobs.run_catalog_job(
        _get_ingest_source(options), _open_warehouse(options), options.clock
    )
    return 0


def status_job(options: argparse.Namespace) -> int:
    """Ingest status polls, then build and validate all models."""
    return _report_check_results(
        jobs.run_status_job(
            _get_ingest_source(options),
            _open_warehouse(options),
            options.clock,
            options.full_refresh,
        )
    )


def event_job(options: argparse.Namespace) -> int:
    """Append new events to the event log and validate it."""
    warehouse = _open_warehouse(options)
    return _report_check_results(
        {warehouse.events.name: jobs.run_event_job(warehouse, options.full_refresh)}
    )


def build(options: argparse.Namespace) -> int:
    """Build and validate all models from the raw tables in a data directory."""
    sources = Sources.read(start_session(), options.data).as_of(options.clock)
    return _report_check_results(
        build_models(
            sources, _open_warehouse(options), options.clock, options.full_refresh
        )
    )


def stall_alert(options: argparse.Namespace) -> int:
    """Fail if status captures have stopped arriving."""
    freshness = stalled(_open_warehouse(options).raw.read(), options.clock).first()
    print(
        f"stalled: {freshness.is_stalled}; seconds since the last capture: {freshness.age_seconds}"
    )
    return int(freshness.is_stalled)


def superseded(options: argparse.Namespace) -> int:
    """List directories no longer referenced by any table, for a retention job to expire."""
    for table in _open_warehouse(options).tables:
        for path in table.superseded():
            print(path)
    return 0


def serve(options: argparse.Namespace) -> int:
    """Show or write a dashboard dataset from the stored marts."""
    return _output_result(
        read_stored_dataset(_open_warehouse(options), options.dataset), options
    )


def stations_at(options: argparse.Namespace) -> int:
    """Show or write each station's latest status as of --clock, from the stored facts."""
    return _output_result(
        states_as_of(_open_warehouse(options).facts.read(), options.clock), options
    )


def sql(options: argparse.Namespace) -> int:
    """Run an SQL statement against the warehouse tables, and show or write its result."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    return _output_result(warehouse.spark.sql(options.statement), options)


def feed_schema(options: argparse.Namespace) -> int:
    """Print the inferred schema of a directory of JSON documents, one per file."""
    read_captures(
        Location(start_session(), options.folder), whole_files=True
    ).printSchema()
    return 0


def query(options: argparse.Namespace) -> int:
    """Run a built-in query against a data directory, and show or write its result."""
    return _output_result(
        all_queries()[options.name](start_session(), options.data), options
    )


def list_queries(_: argparse.Namespace) -> int:
    """List the built-in queries."""
    for name, function in all_queries().items():
        print(f"{name:28}{function.__doc__.splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetmart").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    option_specs = {
        "name": dict(choices=all_queries(), metavar="NAME", help="see list-queries"),
        "dataset": dict(choices=DATASETS),
        "statement": dict(help="Spark SQL"),
        "folder": dict(help="folder of one feed's documents"),
        "--polls": dict(help="Parquet table of fetched feed responses"),
        "--inbox": dict(help="folder of documents as <feed>/dt=<date>/<name>.json"),
        "--data": dict(required=True, help="folder of input tables"),
        "--root": dict(required=True, help="folder of the warehouse"),
        "--output": dict(help="new Parquet folder for the result"),
        "--clock": dict(
            type=_utc_time,
            default=datetime.now(UTC),
            help="ISO 8601 time of the run (default: now)",
        ),
        "--full-refresh": dict(action="store_true", help="reprocess all raw rows"),
    }
    commands = {
        catalog_job: ["--polls|--inbox", "--root", "--clock"],
        status_job: ["--polls|--inbox", "--root", "--clock", "--full-refresh"],
        event_job: ["--root", "--full-refresh"],
        build: ["--data", "--root", "--clock", "--full-refresh"],
        stall_alert: ["--root", "--clock"],
        superseded: ["--root"],
        serve: ["dataset", "--root", "--output"],
        stations_at: ["--root", "--clock", "--output"],
        sql: ["statement", "--root", "--output"],
        feed_schema: ["folder"],
        query: ["name", "--data", "--output"],
        list_queries: [],
    }
    parser = argparse.ArgumentParser(prog="fleetmart")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for alternatives in (name.split("|") for name in option_names):
            group = (
                subparser.add_mutually_exclusive_group(required=True)
                if len(alternatives) > 1
                else subparser
            )
            for name in alternatives:
                group.add_argument(name, **option_specs[name])
    return parser


def _utc_time(value: str) -> datetime:
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(Location(start_session(), options.root))


def _get_ingest_source(options: argparse.Namespace) -> DataFrame | Inbox:
    if options.inbox:
        return Inbox(Location(start_session(), options.inbox))
    return start_session().read.schema(SCHEMAS["feed_polls"]).parquet(options.polls)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _report_check_results(check_results: Mapping[str, Verdict]) -> int:
    for model, result in check_results.items():
        print(f"{model:28}{result.outcome}")
    return int(any(result.blocks for result in check_results.values()))
