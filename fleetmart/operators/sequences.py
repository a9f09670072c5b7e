"""Skew-tolerant window operations over each key's rows in time order.

A plain window would send all rows of a hot key to one task. These operators partition by time slice,
process each slice independently, and then reconcile the boundaries using a few rows per slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause, quoted
from fleetmart.functions.instants import DAY, exceeds_duration, period_start
from fleetmart.operators.merge import null_safe_equal
from fleetmart.operators.sizes import repartition_by, slice_width
from fleetmart.operators.skew import Skew
from fleetmart.sources.locations import materialize

SLICE_COLUMN = "_slice"

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def slice_start(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta | None = None
) -> str:
    """Return SQL for the start of a row's time slice. The default `width` is a day, narrowed only for hot keys."""
    default_start = period_start(quoted(time_col), width or DAY)
    if width or (hot_key_width := slice_width(df)) == DAY:
        return default_start
    return Skew.of(df, keys).choose(
        period_start(quoted(time_col), hot_key_width), default_start
    )


def repartition_by_slice(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add `SLICE_COLUMN` and repartition by key and slice, for aggregations or windows on key, slice and time.

    Shuffling by key and exact timestamp would scatter a key's rows. Slicing keeps consecutive rows together,
    so their repeated values compress well.
    """
    return repartition_by(
        df.select("*", *aliased_columns(_slice=slice_start(df, keys, time_col))),
        [*keys, SLICE_COLUMN],
    )


def with_lead_columns(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta | None = None
) -> DataFrame:
    """Add `next_<column>` for each non-key column: its value in the key's next row, or null for the last row.

    Timestamps must be unique within a key.
    """
    order_sql = quoted(time_col)
    is_last = f"{quoted(f'next_{time_col}')} IS NULL"
    lead_sources = {
        f"next_{name}": quoted(name) for name in df.columns if name not in keys
    }
    slice_window = over_clause([*keys, SLICE_COLUMN], order_sql)
    group_window = over_clause([*keys, "_group"], order_sql)
    lead_df = df.select(
        "*", *aliased_columns(_slice=slice_start(df, keys, time_col, width))
    ).select(
        "*",
        *aliased_columns(
            **{
                name: f"lead({source}) {slice_window}"
                for name, source in lead_sources.items()
            }
        ),
        *aliased_columns(_is_first=f"lag({order_sql}) {slice_window} IS NULL"),
    )
    # Rows at slice boundaries share the null group. Interior rows are already resolved and stay partitioned by slice.
    grouped_df = lead_df.select(
        "*", *aliased_columns(_group=f"if(_is_first OR {is_last}, NULL, _slice)")
    )
    resolved_leads = {
        name: f"if({is_last}, lead({source}) {group_window}, {quoted(name)})"
        for name, source in lead_sources.items()
    }
    return grouped_df.select(*df.columns, *aliased_columns(**resolved_leads))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_sql: str,
    max_gap: timedelta | None = None,
    keep: str = "true",
    width: timedelta | None = None,
) -> DataFrame:
    """Return one row per session: a maximal run of a key's consecutive rows with the same `state_sql` value.

    State comparison is null-safe, a gap longer than `max_gap` ends a session, and timestamps must be unique
    within a key. The output has the keys, `state`, `first_at`, `last_at` and `length`, plus `next_at` and
    `next_state` from the following row. `keep` is a SQL predicate on these columns. It is applied as soon as
    a session is complete, so most rejected sessions are dropped before the second shuffle.
    """
    time_sql = quoted(time_col)
    row_segments = df.select(
        *keys,
        *aliased_columns(
            _slice=slice_start(df, keys, time_col, width), state=state_sql
        ),
        *aliased_columns(
            first_at=time_sql,
            last_at=time_sql,
            length="1L",
            next_at="NULL",
            next_state="NULL",
        ),
    )
    same_session = "state <=> _then_state"
    if max_gap is not None:
        same_session += f" AND NOT {exceeds_duration('last_at', '_then_at', max_gap)}"
    segments = _merge_adjacent_segments(row_segments, keys, SLICE_COLUMN, same_session)
    # Segments at slice boundaries share the null group. Interior segments are complete and stay partitioned by slice.
    grouped_df = segments.select(
        "*", *aliased_columns(_group="if(_is_first OR next_at IS NULL, NULL, _slice)")
    )
    candidates = grouped_df.filter(f"_group IS NULL OR ({keep})")
    sessions = _merge_adjacent_segments(
        candidates, keys, "_group", f"{same_session} AND _slice <> _then_slice"
    )
    return sessions.filter(keep).drop(SLICE_COLUMN, "_is_first")


def _merge_adjacent_segments(
    segments: DataFrame, keys: Sequence[str], group_col: str, condition: str
) -> DataFrame:
    """Within each key and group, merge each segment with the next one where `condition` holds."""
    group_window = over_clause([*keys, group_col], "last_at")
    cumulative_window = over_clause([*keys, group_col], "last_at", _CUMULATIVE_FRAME)
    lead_df = segments.select(
        "*",
        *aliased_columns(
            _then_at=f"lead(first_at) {group_window}",
            _then_state=f"lead(state) {group_window}",
            _then_slice=f"lead(_slice) {group_window}",
            _group_start=f"min(first_at) {cumulative_window}",
            _rows_so_far=f"sum(length) {cumulative_window}",
        ),
    )
    return lead_df.filter(f"_then_at IS NULL OR NOT ({condition})").select(
        *keys,
        SLICE_COLUMN,
        "state",
        *aliased_columns(
            first_at=f"coalesce(lag(_then_at) {group_window}, _group_start)",
            last_at="last_at",
            length=f"_rows_so_far - lag(_rows_so_far, 1, 0) {group_window}",
            _is_first=f"lag(_rows_so_far) {group_window} IS NULL",
            next_state="if(next_at IS NULL, _then_state, next_state)",
            next_at="coalesce(next_at, _then_at)",
        ),
    )


def aggregate_time_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> DataFrame:
    """Compute `first_at`, `last_at` and `length` per key and tumbling window of size `width`.

    Partial aggregation reduces a hot key to one row per window before the shuffle.
    """
    time_sql = quoted(time_col)
    blocks = df.groupBy(*keys, *aliased_columns(_period=period_start(time_sql, width)))
    return blocks.agg(
        *aliased_columns(
            first_at=f"min({time_sql})", last_at=f"max({time_sql})", length="count(*)"
        )
    ).drop("_period")


def merge_time_blocks(
    blocks: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's blocks from `aggregate_time_blocks` that overlap or are at most `max_gap` apart.

    All columns other than the keys, `first_at` and `last_at` are summed.
    """
    sum_exprs = {
        name: f"sum({quoted(name)})"
        for name in blocks.columns
        if name not in (*keys, "first_at", "last_at")
    }
    running_max_df = blocks.select(
        "*",
        *aliased_columns(
            _reach=f"max(last_at) {over_clause(keys, 'first_at', _PRECEDING_FRAME)}"
        ),
    )
    start_sql = f"if(_reach IS NULL OR {exceeds_duration('_reach', 'first_at', max_gap)}, first_at, NULL)"
    labelled_df = running_max_df.select(
        "*",
        *aliased_columns(_opened=f"max({start_sql}) {over_clause(keys, 'first_at')}"),
    )
    merged_df = labelled_df.groupBy(*keys, "_opened").agg(
        *aliased_columns(last_at="max(last_at)", **sum_exprs)
    )
    return merged_df.withColumnRenamed("_opened", "first_at")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the zero-based row number within each key by `order_col`, for any value distribution.

    Range partitioning relies on sampling, so the ranges are materialized to keep them stable for downstream steps.
    """
    partitioned_df = df.repartitionByRange(*keys, order_col).select(
        "*", *aliased_columns(_range="spark_partition_id()")
    )
    return with_preceding_sum(
        materialize(partitioned_df, "ranges"),
        keys,
        order_col,
        "_range",
        "1L",
        output_col,
    ).drop("_range")


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_sql: str,
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum of `value_sql` over the key's preceding rows by `order_col`, or 0 for the first row.

    `block_sql` must split `order_col` into consecutive ranges, such as the date of a timestamp.
    """
    partials_df = _with_preceding_block_aggregate(
        df, keys, order_col, block_sql, "sum", value_sql
    )
    return partials_df.select(
        *df.columns,
        *aliased_columns(
            **{output_col: "coalesce(_in_block, 0) + coalesce(_in_earlier_blocks, 0)"}
        ),
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_sql: str,
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Like `with_preceding_sum`, but add the maximum preceding value, or null for the first row."""
    partials_df = _with_preceding_block_aggregate(
        df, keys, order_col, block_sql, "max", value_sql
    )
    return partials_df.select(
        *df.columns,
        *aliased_columns(**{output_col: "greatest(_in_block, _in_earlier_blocks)"}),
    )


def _with_preceding_block_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_sql: str,
    agg_func: str,
    value_sql: str,
) -> DataFrame:
    block_keys = [*keys, "_block"]
    block_df = df.select("*", *aliased_columns(_block=block_sql))
    block_totals = block_df.groupBy(*block_keys).agg(
        *aliased_columns(_total=f"{agg_func}({value_sql})")
    )
    preceding_totals = block_totals.select(
        *block_keys,
        *aliased_columns(
            _in_earlier_blocks=f"{agg_func}(_total) {over_clause(keys, '_block', _PRECEDING_FRAME)}"
        ),
    )
    within_block_df = block_df.select(
        "*",
        *aliased_columns(
            _in_block=f"{agg_func}({value_sql}) {over_clause(block_keys, quoted(order_col), _PRECEDING_FRAME)}"
        ),
    )
    joined_df = within_block_df.alias("own").join(
        preceding_totals.alias("carried"), null_safe_equal("own", "carried", block_keys)
    )
    return joined_df.select("own.*", "_in_earlier_blocks")
