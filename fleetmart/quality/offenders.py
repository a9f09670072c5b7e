"""Find the rows that fail data quality checks, with enough detail to investigate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import (
    all_matching_labels,
    column_list,
    aliased_columns,
    quoted,
    text,
)
from fleetmart.models.dimensions import station_key
from fleetmart.models.status import (
    FLAGS,
    STATUS_KEY,
    DEDUP_ORDER,
    REPORTED_COLUMNS,
    status_partitioned_by_time,
    cast_status,
    with_fill_rate,
)
from fleetmart.operators.checks import (
    Check,
    accepted_values,
    any_failure_condition,
    find_failed_values,
    relationship,
    unique_combination,
)
from fleetmart.operators.dedup import keep_greatest
from fleetmart.operators.lookup import prefilter_by_keys
from fleetmart.quality import suite
from fleetmart.sources.locations import Location
from fleetmart.sources.tables import PartitionedTable

# Row-level checks that quarantine a status row on failure, keyed by the recorded reason.
QUARANTINE_REASONS = {
    "missing_value": suite.REQUIRED_STATUS,
    "negative_count": suite.COUNTS_NOT_NEGATIVE,
    "dock_total": [suite.DOCK_TOTAL],
    "schema_drift": [suite.NO_SCHEMA_DRIFT],
}

_FIRST_LAST_SEEN_AGGS = {
    "first_seen": "min(captured_at)",
    "last_seen": "max(captured_at)",
}


def find_invalid_status(raw: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the status rows, with fill rate, that fail any of the given row-level checks.

    A deduplicated row can only fail if one of its raw rows does, so only those keys need deduplicating.
    """
    is_invalid = any_failure_condition(checks)
    candidates = with_fill_rate(cast_status(raw)).filter(is_invalid)
    return with_fill_rate(
        cast_status(
            keep_greatest(
                prefilter_by_keys(raw, candidates, STATUS_KEY), STATUS_KEY, DEDUP_ORDER
            )
        )
    ).filter(is_invalid)


def find_missing_values(raw: DataFrame) -> DataFrame:
    """Return one row per null value in a required status column."""
    status = find_invalid_status(raw, suite.REQUIRED_STATUS)
    return find_failed_values(status, STATUS_KEY, suite.REQUIRED_STATUS).select(
        *STATUS_KEY, "column_name"
    )


def find_out_of_range_values(raw: DataFrame) -> DataFrame:
    """Return one row per out-of-range count, dock total, report lag or fill rate in the status rows."""
    range_checks = [
        *suite.COUNTS_NOT_NEGATIVE,
        suite.DOCK_TOTAL,
        suite.REPORT_LAG,
        suite.FILL_RATE,
    ]
    return find_failed_values(
        find_invalid_status(raw, range_checks), STATUS_KEY, range_checks
    )


def find_schema_drift(raw: DataFrame) -> DataFrame:
    """Return the status rows with rescued data, which indicates schema drift in the feed."""
    return find_invalid_status(raw, [suite.NO_SCHEMA_DRIFT]).select(
        "captured_at", "station_id", "_rescued_data"
    )


def find_invalid_flags(raw: DataFrame) -> DataFrame:
    """Return service flag values other than 0 and 1, which a boolean cast would silently turn into true."""
    stack_args = ", ".join(f"{text(flag)}, {flag}" for flag in FLAGS)
    invalid_rows = raw.filter(
        any_failure_condition(accepted_values(flag, (0, 1)) for flag in FLAGS)
    )
    flags = invalid_rows.selectExpr(
        "captured_at", f"stack({len(FLAGS)}, {stack_args}) AS (column_name, flag)"
    )
    invalid_flags = accepted_values("flag", (0, 1)).offenders(flags)
    return invalid_flags.groupBy(
        "column_name", *aliased_columns(bad_value="string(flag)")
    ).agg(*aliased_columns(occurrences="count(*)", **_FIRST_LAST_SEEN_AGGS))


def find_duplicate_captures(raw: DataFrame) -> DataFrame:
    """Return duplicate (station, capture) keys. `variants` > 1 means the duplicates have conflicting values.

    Uses one scan and one shuffle. Map-side aggregation first reduces duplicates to their distinct loads and reports.
    """
    counts = aliased_columns(
        occurrences="count(*)",
        loads="bigint(size(collect_set(_ingested_at)))",
        variants=f"bigint(size(collect_set(string(array({column_list(REPORTED_COLUMNS)})))))",
    )
    return raw.groupBy(*STATUS_KEY).agg(*counts).filter("occurrences > 1")


def find_duplicate_version_keys(history: DataFrame) -> DataFrame:
    """Return the surrogate keys that would be duplicated in a dimension built from `history`."""
    version_keys = history.filter("station_id IS NOT NULL").select(
        "station_id", *aliased_columns(station_key=station_key("valid_from"))
    )
    return unique_combination("station_key", "station_id").offenders(version_keys)


def find_multiple_open_versions(history: DataFrame) -> DataFrame:
    """Return stations with multiple open versions, which would duplicate facts. Having none is valid (retired)."""
    open_rows = history.filter("valid_to IS NULL").selectExpr(
        "station_id", "true AS is_current"
    )
    return suite.ONE_OPEN_VERSION.offenders(open_rows).withColumnRenamed(
        "occurrences", "open_versions"
    )


def find_missing_parent_keys(
    child_table: str, child: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Return the `column` values missing from the parent. Pre-aggregating limits the join to one row per key."""
    key_counts = child.groupBy(column).agg(*aliased_columns(child_rows="count(*)"))
    labels = aliased_columns(
        child_table=text(child_table),
        column_name=text(column),
        missing_value=quoted(column),
    )
    return (
        relationship(column, parent).offenders(key_counts).select(*labels, "child_rows")
    )


def find_orphan_stations(facts: DataFrame) -> DataFrame:
    """Return the stations with facts that match no catalog version."""
    return (
        facts.filter(suite.IS_ORPHAN)
        .groupBy("station_id")
        .agg(*aliased_columns(orphan_facts="count(*)", **_FIRST_LAST_SEEN_AGGS))
    )


def find_implausible_capacities(facts: DataFrame) -> DataFrame:
    """Return the stations whose catalog capacity was less than half their reported dock count."""
    return (
        facts.filter(suite.HAS_IMPLAUSIBLE_CAPACITY)
        .groupBy("station_id")
        .agg(
            *aliased_columns(
                catalog_capacity="max(capacity)",
                docks_reported="max(total_docks)",
                affected_captures="count(*)",
            )
        )
    )


def catalog_defects(loads: DataFrame) -> DataFrame:
    """Return the row counts of null and duplicate station ids in each catalog load."""
    id_counts = loads.groupBy("captured_at", "station_id").agg(
        *aliased_columns(row_count="count(*)")
    )
    defect = aliased_columns(
        defect="if(station_id IS NULL, 'missing_id', 'repeated_id')"
    )
    invalid_ids = id_counts.filter("station_id IS NULL OR row_count > 1")
    return invalid_ids.select("captured_at", "station_id", *defect, "row_count")


def quarantine(raw: DataFrame, root: Location) -> tuple[DataFrame, DataFrame]:
    """Partition the status rows by validity under `root`, so that a few bad rows need not block the build.

    Both partitions are written in one pass and published together. Returns the stored accepted and quarantined
    rows. Quarantined rows keep all their columns, plus `reasons`.
    """
    reasons = all_matching_labels(
        {
            reason: any_failure_condition(checks)
            for reason, checks in QUARANTINE_REASONS.items()
        }
    )
    table = PartitionedTable(
        root, "outcome", "if(reasons = '', 'accepted', 'quarantined')", prearranged=True
    )
    table.replace(
        status_partitioned_by_time(raw).select("*", *aliased_columns(reasons=reasons))
    )
    return table.read_parts(["accepted"]).drop("reasons"), table.read_parts(
        ["quarantined"]
    )
