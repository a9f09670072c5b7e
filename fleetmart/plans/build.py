"""Build all batch models, validating each one before its downstream models run."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.instants import DAY, period_start
from fleetmart.models.dimensions import region_dimension, station_dimension
from fleetmart.models.marts import system_hourly
from fleetmart.models.star import Sources, Star
from fleetmart.operators.checks import (
    ERROR,
    PASS,
    findings,
    build_report,
    build_report_from_findings,
    worst_status,
)
from fleetmart.operators.latest import filter_after
from fleetmart.plans.refresh import (
    refresh_facts,
    refresh_health,
    refresh_history,
    refresh_status,
)
from fleetmart.plans.warehouse import Warehouse
from fleetmart.quality.monitors import (
    CATALOG_FRESHNESS_THRESHOLDS,
    STATUS_FRESHNESS_THRESHOLDS,
    check_freshness,
)
from fleetmart.quality.suite import check_models, checks_for
from fleetmart.session import run_concurrently
from fleetmart.sources.locations import scratch_scope
from fleetmart.sources.tables import Table

log = logging.getLogger(__name__)

SKIPPED = "skipped"


@dataclass(frozen=True)
class Verdict:
    """The result of a build step: 'pass', 'warn', 'error' or 'skipped', with the report rows of its failed checks."""

    outcome: str
    failed_checks: tuple[Row, ...] = ()

    @classmethod
    def of(cls, check_report: DataFrame) -> "Verdict":
        """Collect a report with one row per check, log any failures, and return the overall result."""
        failed_checks = tuple(
            row for row in check_report.collect() if row.status != PASS
        )
        for row in failed_checks:
            log.warning(
                "%(status)s: %(check_type)s on %(table_name)s.%(column_name)s: %(failures)d",
                row.asDict(),
            )
        return cls(worst_status(row.status for row in failed_checks), failed_checks)

    @property
    def blocks(self) -> bool:
        """Whether this result blocks downstream models. Warnings do not block."""
        return self.outcome in (ERROR, SKIPPED)


@scratch_scope()
def build_models(
    sources: Sources, warehouse: Warehouse, clock: datetime, full_refresh: bool = False
) -> dict[str, Verdict]:
    """Refresh all batch models and return their results, keyed by model name.

    If a source is stale as of `clock`, the build stops before writing anything. A model that fails a
    check is left in place for inspection, and its downstream models keep their existing rows. `full_refresh`
    rebuilds status and facts from all raw rows; the station history cannot be rebuilt and is preserved.
    """
    results = {table.name: Verdict(SKIPPED) for table in warehouse.models}
    if _is_stale(sources, clock):
        return results

    def run_step(
        table: Table, dependencies: list[Table], write_fn: Callable[[], object]
    ) -> None:
        if any(results[dependency.name].blocks for dependency in dependencies):
            return
        write_fn()
        results[table.name] = check_stored_model(warehouse, table)

    status, history, regions, stations, facts, hourly, health = warehouse.models

    def build_dimensions() -> None:
        run_concurrently(
            warehouse.spark,
            lambda: run_step(
                history, [], lambda: refresh_history(warehouse, sources.catalog)
            ),
            lambda: run_step(
                regions, [], lambda: regions.replace(region_dimension(sources.regions))
            ),
        )
        run_step(
            stations,
            [history, regions],
            lambda: stations.replace(station_dimension(history.read(), regions.read())),
        )

    run_concurrently(
        warehouse.spark,
        lambda: run_step(
            status, [], lambda: refresh_status(warehouse, sources.raw, full_refresh)
        ),
        build_dimensions,
    )
    run_step(
        facts,
        [status, stations],
        lambda: refresh_facts(warehouse, stations.read(), full_refresh),
    )
    run_concurrently(
        warehouse.spark,
        lambda: run_step(
            hourly,
            [facts],
            lambda: hourly.derive(facts, partial(system_hourly, prearranged=False)),
        ),
        lambda: run_step(
            health, [facts], lambda: refresh_health(warehouse, stations.read())
        ),
    )
    return results


def check_stored_model(warehouse: Warehouse, table: Table) -> Verdict:
    """Run a stored model's data quality checks over all its rows.

    For status and facts, findings are persisted per day, so only rewritten days are read.
    """
    checks = checks_for(
        table.name, warehouse.stations.read() if table is warehouse.facts else None
    )
    if not checks:
        return Verdict(PASS)
    if table.name not in warehouse.findings:
        return Verdict.of(build_report(table.name, table.read(), checks))
    day_column = aliased_columns(day=period_start("captured_at", DAY))
    checks_fingerprint = repr([(check.fails_when, check.per) for check in checks])
    findings_table = warehouse.findings[table.name]
    findings_table.derive(
        table,
        lambda df: findings(df.select("*", *day_column), checks, per=["day"]),
        checks_fingerprint,
    )
    return Verdict.of(
        build_report_from_findings(table.name, findings_table.read(), checks)
    )


@scratch_scope()
def publish_if_valid(sources: Sources, warehouse: Warehouse, label: str) -> Verdict:
    """Fully rebuild the gold models and replace both marts, unless a check on any gold model reports an error.

    Unlike `build_models`, this uses write-audit-publish: the marts are staged and validated before
    readers can see them. `label` is stored in their metadata to identify the run.
    """
    models = Star(sources).gold_models()
    marts = (warehouse.hourly, warehouse.health)
    staged_versions = run_concurrently(
        warehouse.spark,
        *(partial(mart.stage, models[mart.name], label=label) for mart in marts)
    )
    result = Verdict.of(
        check_models(
            models
            | {
                mart.name: mart.read(version)
                for mart, version in zip(marts, staged_versions)
            }
        )
    )
    if not result.blocks:
        for mart, version in zip(marts, staged_versions):
            mart.publish(version)
    return result


def _is_stale(sources: Sources, clock: datetime) -> bool:
    """Return whether any source is stale. Checking recent status captures first usually avoids a full scan."""
    recent_df = filter_after(
        sources.raw,
        "captured_at",
        clock - STATUS_FRESHNESS_THRESHOLDS.error,
        day="capture_date",
    )
    status_freshness = check_freshness(
        recent_df, STATUS_FRESHNESS_THRESHOLDS, clock
    ).selectExpr("'status' AS source", "status")
    catalog_freshness = check_freshness(
        sources.catalog, CATALOG_FRESHNESS_THRESHOLDS, clock
    ).selectExpr("'catalog'", "status")
    freshness_by_source = dict(status_freshness.union(catalog_freshness).collect())
    if freshness_by_source["status"] != PASS:
        freshness_by_source["status"] = (
            check_freshness(sources.raw, STATUS_FRESHNESS_THRESHOLDS, clock)
            .first()
            .status
        )
    if worst_status(freshness_by_source.values()) != PASS:
        log.warning("source freshness at %s: %s", clock, freshness_by_source)
    return worst_status(freshness_by_source.values()) == ERROR
