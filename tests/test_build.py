import pytest

from fleetmart.catalogue import build_standalone_sql
from fleetmart.operators.checks import in_range
from fleetmart.plans import build, queries
from fleetmart.plans.build import build_models, publish_if_valid
from tests.builders import at, catalog_row, raw_status_row, region, star, values
from tests.comparison import assert_same_table, connect

RAW = [raw_status_row("a", 0), raw_status_row("a", 24, bikes=0)]
CATALOG = [catalog_row("a", 0)]


def outcomes(results):
    return [result.outcome for result in results.values()]


def test_incremental_builds_match_full_build_and_warnings_do_not_block(
    spark, warehouse
):
    raw = [*RAW, raw_status_row("unlisted", 23, loaded=26), raw_status_row("b", 49)]
    models = star(spark, raw, [*CATALOG, catalog_row("b", 30)])
    assert (
        outcomes(build_models(models.sources.as_of(at(24)), warehouse, at(24)))
        == ["pass"] * 7
    )
    results = build_models(models.sources, warehouse, at(49))
    assert outcomes(results) == ["pass"] * 4 + ["warn", "pass", "pass"]
    assert [
        check.check_type for check in results["fct_station_availability"].failed_checks
    ] == ["orphan_facts"]
    for name in (
        "status",
        "history",
        "regions",
        "stations",
        "facts",
        "hourly",
        "health",
    ):
        assert_same_table(getattr(warehouse, name).read(), getattr(models, name))


def test_check_error_blocks_mart_updates_until_row_is_corrected(spark, warehouse):
    def run_build(raw, hour, **options):
        return outcomes(
            build_models(
                star(spark, raw, CATALOG).sources, warehouse, at(hour), **options
            )
        )

    run_build(RAW, 24)
    published = [warehouse.hourly.current(), warehouse.health.current()]
    over_capacity = [
        *RAW,
        raw_status_row("a", 25, bikes=6, docks=0, num_docks_disabled=-5),
        raw_status_row("a", 60),
    ]
    for raw in (over_capacity, [*over_capacity, raw_status_row("a", 61)]):
        assert run_build(raw, 61) == ["pass"] * 4 + ["error", "skipped", "skipped"]
        assert [warehouse.hourly.current(), warehouse.health.current()] == published
    assert (
        run_build(
            [*over_capacity, raw_status_row("a", 25, loaded=61)], 61, full_refresh=True
        )
        == ["pass"] * 7
    )
    assert values(warehouse.health.read(), "observations") == [4]


def test_invalid_regions_skip_only_downstream_models(spark, warehouse):
    results = build_models(
        star(spark, RAW, CATALOG, [region(), region()]).sources, warehouse, at(24)
    )
    assert outcomes(results) == ["pass", "pass", "error"] + ["skipped"] * 4
    assert not warehouse.stations.exists()


@pytest.mark.parametrize(("raw", "hour"), [(RAW, 31), ([raw_status_row("a", 73)], 73)])
def test_stale_source_skips_all_models(spark, warehouse, raw, hour):
    assert (
        outcomes(build_models(star(spark, raw, CATALOG).sources, warehouse, at(hour)))
        == ["skipped"] * 7
    )
    assert not warehouse.root.exists()


def test_blocked_publish_leaves_marts_unchanged_and_reports_failed_checks(
    spark, warehouse
):
    warn_result = publish_if_valid(
        star(spark, [*RAW, raw_status_row("unlisted", 1)], CATALOG).sources,
        warehouse,
        "first",
    )
    error_result = publish_if_valid(
        star(spark, [raw_status_row(None, 1)], CATALOG).sources, warehouse, "second"
    )
    assert (warn_result.outcome, error_result.outcome) == ("warn", "error")
    assert {check.table_name for check in error_result.failed_checks} == {
        "fct_station_availability",
        "mart_station_health",
    }
    assert [mart.current().notes for mart in (warehouse.hourly, warehouse.health)] == [
        {"label": "first"}
    ] * 2
    assert (warehouse.hourly.read().count(), warehouse.health.read().count()) == (3, 2)


MODEL_DEPENDENCIES = {
    "silver_station_status": [],
    "dim_region": [],
    "fct_station_availability": ["silver_station_status", "dim_station"],
    "agg_system_hourly": ["fct_station_availability"],
    "mart_station_health": ["fct_station_availability"],
}


def build_in_duckdb(conn):
    """Run two builds as sequential SQL statements, assuming fresh sources, and yield one row per run and model."""
    for model in MODEL_DEPENDENCIES:
        conn.sql(
            f"CREATE TABLE {model} AS FROM ({build_standalone_sql(model)}) LIMIT 0"
        )
    last_ingested_at = conn.sql(
        "SELECT max(_ingested_at)::VARCHAR FROM station_status_raw"
    ).fetchall()[0][0]
    for run, days_before in ((1, 7), (2, 0)):
        as_of_filter = f"WHERE _ingested_at <= TIMESTAMPTZ '{last_ingested_at}' - INTERVAL {days_before} DAY"
        source_ctes = ", ".join(
            f"{name} AS (FROM main.{name} {as_of_filter})"
            for name in ("station_status_raw", "catalog_loads")
        )
        model_outcomes = {}
        for model, parents in MODEL_DEPENDENCIES.items():
            model_outcomes[model], failures = "skipped", []
            if all(model_outcomes[parent] in ("pass", "warn") for parent in parents):
                incremental_filter = "true"
                if "captured_at" in conn.table(model).columns:
                    cutoff_sql = f"SELECT coalesce(max(captured_at) - INTERVAL 3 HOUR, '-infinity')::VARCHAR FROM {model}"
                    incremental_filter = (
                        f"captured_at > '{conn.sql(cutoff_sql).fetchall()[0][0]}'"
                    )
                model_sql = f"WITH {source_ctes} FROM ({build_standalone_sql(model, given=MODEL_DEPENDENCIES.keys() - {model})}) WHERE {incremental_filter}"
                conn.sql(
                    f"DELETE FROM {model} WHERE {incremental_filter}; INSERT INTO {model} {model_sql}"
                )
                report_rows = conn.sql(
                    build_standalone_sql("quality_report", given=MODEL_DEPENDENCIES)
                ).fetchall()
                failures = [
                    status
                    for table, *_, status in report_rows
                    if table == model and status != "pass"
                ]
                model_outcomes[model] = min(failures, default="pass")
            yield run, model, model_outcomes[model], len(conn.table(model)), len(
                failures
            )
