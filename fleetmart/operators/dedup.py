"""Deduplication that keeps the greatest row per key by `order`, nulls lowest. Null keys are treated as equal.

Deduplication has to shuffle every row. The time series variants choose a partitioning that the next
step can reuse without another shuffle. This rules out map-side reduction, so they first sample the
key columns and fall back to `keep_greatest` if they detect heavy duplication.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import (
    column_list,
    aliased_columns,
    over_clause,
    quoted,
)
from fleetmart.functions.instants import DAY
from fleetmart.operators.sequences import SLICE_COLUMN, slice_start
from fleetmart.operators.sizes import is_small
from fleetmart.operators.skew import RANGE_COLUMNS, Skew, TimeRanges, repartition_by_key


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key. Spark also applies the limit map-side, so each map task emits a key once."""
    descending = ", ".join(f"{quoted(column)} DESC NULLS LAST" for column in order)
    ranked = rows.selectExpr(
        "*", f"row_number() {over_clause(keys, descending)} AS _place"
    )
    return ranked.filter("_place = 1").drop("_place")


def dedup_in_periods(
    rows: DataFrame, keys: Sequence[str], periods: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and the `periods` columns, leaving the result partitioned by key.

    Only hot keys are reduced before the shuffle, since a map task has to sort all the rows that it reduces.
    """
    dedup_keys = [*keys, *periods]
    partitioned = repartition_by_key(
        rows, keys, lambda hot_key_rows: keep_greatest(hot_key_rows, dedup_keys, order)
    )
    flagged = partitioned.select(
        "*",
        *aliased_columns(
            _is_beaten=f"lead(true, 1, false) {over_clause(dedup_keys, column_list(order))}"
        ),
    )
    return flagged.filter("NOT _is_beaten").drop("_is_beaten")


def dedup_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    width: timedelta | None = None,
) -> DataFrame:
    """Deduplicate by key and time, leaving the result partitioned and sorted for the `sequences` operators."""
    skew = _detect_skew(rows, keys, time)
    rows = skew.noted(rows)
    return _dedup_in_partitions(
        rows, skew, time, order, {SLICE_COLUMN: slice_start(rows, keys, time, width)}
    )


def dedup_for_lookup(
    rows: DataFrame, keys: Sequence[str], time: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and time, partitioning the result for a join with a dimension too large to broadcast."""
    skew = _detect_skew(rows, keys, time)
    return _dedup_in_partitions(skew.noted(rows), skew, time, order, skew.salt(time))


def dedup_in_time_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    period: timedelta = DAY,
) -> DataFrame:
    """Deduplicate by key and time, partitioning the result into balanced time ranges for writing by `period`."""
    ranges = TimeRanges.sampled(rows, keys, time, period)
    if ranges.has_flood:
        rows = keep_greatest(rows, [*keys, time], order)
    # The leading sort column is a number that is nearly unique per key, so the sort rarely compares ids.
    return keep_greatest(
        ranges.partition(rows), [*RANGE_COLUMNS, *keys, time], order
    ).drop(*RANGE_COLUMNS)


def _detect_skew(rows: DataFrame, keys: Sequence[str], time: str) -> Skew:
    return Skew(keys) if is_small(rows) else Skew.sampled(rows, keys, time)


def _dedup_in_partitions(
    rows: DataFrame,
    skew: Skew,
    time: str,
    order: Sequence[str],
    partition_exprs: Mapping[str, str],
) -> DataFrame:
    """Deduplicate in one shuffle by the keys and `partition_exprs`, which must evaluate equally for duplicates.

    Spark tracks partitioning by expression, so downstream operators can reuse it after those columns are dropped.
    """
    if skew.has_flood:
        return keep_greatest(rows, [*skew.keys, time], order)
    partitioned = rows.repartition(
        *skew.keys, *map(F.expr, partition_exprs.values())
    ).select("*", *aliased_columns(**partition_exprs))
    next_time = f"lead({quoted(time)}) {over_clause([*skew.keys, *partition_exprs], column_list([time, *order]))}"
    flagged = partitioned.select(
        "*", *aliased_columns(_is_beaten=f"{next_time} <=> {quoted(time)}")
    )
    return flagged.filter("NOT _is_beaten").drop("_is_beaten", *partition_exprs)
