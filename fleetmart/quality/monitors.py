"""Freshness and stall monitors for incoming data.

The freshness check uses load time and gates the build. The stall alert uses capture time and runs separately
from the build, since a monitor inside a job cannot detect that the job has stopped running.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import (
    first_matching_label,
    aliased_columns,
    over_clause,
)
from fleetmart.functions.instants import (
    DAY,
    HOUR,
    timestamp_literal,
    exceeds_duration,
    to_micros,
    ceil_to_period,
    period_start,
    seconds_between,
)
from fleetmart.models.status import MAX_REPORT_GAP
from fleetmart.operators.checks import ERROR, PASS, WARN


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the age of a table's latest load."""

    warn: timedelta
    error: timedelta


STATUS_FRESHNESS_THRESHOLDS = FreshnessThresholds(warn=2 * HOUR, error=6 * HOUR)
CATALOG_FRESHNESS_THRESHOLDS = FreshnessThresholds(warn=36 * HOUR, error=72 * HOUR)


def check_freshness(
    df: DataFrame, thresholds: FreshnessThresholds, checked_at: datetime
) -> DataFrame:
    """Return one row with the freshness status of a table's latest load. An empty table gets error status."""
    return _classify_freshness(
        df.agg(
            *aliased_columns(
                checked_at=timestamp_literal(checked_at), newest="max(_ingested_at)"
            )
        ),
        thresholds,
    )


def stalled(raw: DataFrame, checked_at: datetime) -> DataFrame:
    """Return one row indicating whether captures have stopped. Reloading old captures does not clear a stall."""
    return _flag_stalls(
        raw.agg(
            *aliased_columns(
                checked_at=timestamp_literal(checked_at), newest="max(captured_at)"
            )
        )
    )


def generate_check_times(df: DataFrame, every: timedelta) -> DataFrame:
    """Generate `checked_at` times at intervals of `every` from midnight UTC, for each load date and the next day."""
    load_days = df.selectExpr(
        f"unix_micros({period_start('_ingested_at', DAY)}) AS midnight"
    ).distinct()
    sequence_expr = f"sequence(midnight, midnight + {to_micros(2 * DAY - every)}L, {to_micros(every)}L)"
    return load_days.selectExpr(
        f"explode(transform({sequence_expr}, tick -> timestamp_micros(tick))) AS checked_at"
    ).distinct()


def freshness_history(
    df: DataFrame, thresholds: FreshnessThresholds, check_times: DataFrame
) -> DataFrame:
    """Return the `check_freshness` result as of each of `check_times`, which must be on the hour."""
    return _classify_freshness(
        _latest_as_of(df, "_ingested_at", check_times), thresholds
    )


def stall_history(raw: DataFrame, check_times: DataFrame) -> DataFrame:
    """Return the `stalled` result as of each of `check_times`, which must be on the hour."""
    return _flag_stalls(_latest_as_of(raw, "captured_at", check_times))


def _latest_as_of(df: DataFrame, column: str, check_times: DataFrame) -> DataFrame:
    """Return the maximum `column` loaded by each check time. Hourly pre-aggregation keeps the window input small."""
    hourly = df.groupBy(
        *aliased_columns(checked_at=ceil_to_period("_ingested_at", HOUR))
    ).agg(*aliased_columns(newest=f"max({column})"))
    timeline = hourly.unionByName(
        check_times.selectExpr("checked_at", "true AS is_asked"),
        allowMissingColumns=True,
    )
    running_max = timeline.selectExpr(
        "checked_at",
        "is_asked",
        f"max(newest) {over_clause([], 'checked_at')} AS newest",
    )
    return running_max.filter("is_asked")


def _classify_freshness(
    checks: DataFrame, thresholds: FreshnessThresholds
) -> DataFrame:
    status_rules = {
        ERROR: f"newest IS NULL OR {exceeds_duration('newest', 'checked_at', thresholds.error)}",
        WARN: exceeds_duration("newest", "checked_at", thresholds.warn),
    }
    age = seconds_between("newest", "checked_at")
    return checks.select(
        "checked_at",
        *aliased_columns(
            newest_load="newest",
            age_seconds=age,
            status=first_matching_label(status_rules, PASS),
        ),
    )


def _flag_stalls(checks: DataFrame) -> DataFrame:
    is_stalled = (
        f"newest IS NULL OR {exceeds_duration('newest', 'checked_at', MAX_REPORT_GAP)}"
    )
    age = seconds_between("newest", "checked_at")
    return checks.select(
        "checked_at",
        *aliased_columns(
            latest_capture="newest", age_seconds=age, is_stalled=is_stalled
        ),
    )
