"""Size estimates for choosing between execution plans. They affect performance only, never results."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame

from fleetmart.functions.instants import DAY, HOUR, MINUTE
from fleetmart.session import SMALL_SCAN_PARTITION_BYTES
from fleetmart.sources.locations import materialize

# An input of this size fits in a single task, so key skew does not matter.
SMALL_INPUT_BYTES = 16 * 2**20
# Up to this size, one task can process a full day of even the hottest key.
DAILY_SLICES_UP_TO_BYTES = 2**30
# Status rows expand about 30x in memory, so a task can sort this much input without spilling.
SORTED_BYTES_PER_TASK = 4 * 2**20

# Up to this many partitions, shuffle writes bypass the map-side sort. Above it, only small scan partitions avoid spill.
_STREAMED_PARTITIONS = 200
# Caps the task count for inputs of unknown size. The session config may still set a higher value.
_MAX_CHOSEN_PARTITIONS = 2_000
_SLICE_WIDTHS = (DAY, 6 * HOUR, HOUR, 10 * MINUTE, MINUTE)


def input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table in the query plan. Unknown sizes are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether every source table of `rows` is at most `SMALL_INPUT_BYTES`."""
    return input_bytes(rows) <= SMALL_INPUT_BYTES


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count, increased if partitions would be too large to sort in memory."""
    required_partitions = ceil(input_bytes(rows) / SORTED_BYTES_PER_TASK)
    scan_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    max_partitions = (
        _MAX_CHOSEN_PARTITIONS
        if scan_bytes <= SMALL_SCAN_PARTITION_BYTES
        else _STREAMED_PARTITIONS
    )
    return max(min(required_partitions, max_partitions), shuffle_partitions(rows))


def repartition_by(
    rows: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by `columns`, pinning `num_partitions` (default: the session's) unless the input is small.

    Adaptive query execution (AQE) coalesces partitions by compressed size. Rows clustered by key compress
    so well that a coalesced partition would not fit in memory.
    """
    if is_small(rows):
        return rows.repartition(*columns)
    return rows.repartition(num_partitions or shuffle_partitions(rows), *columns)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's estimate from the file sizes is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def measured(rows: DataFrame) -> DataFrame:
    """Materialize a join input if the optimizer estimates that it is too large to broadcast.

    The estimate ignores how much an aggregation reduces its input. Writing to files exposes the actual size.
    """
    return rows if fits_broadcast(rows) else materialize(rows, "measured")


def slice_width(rows: DataFrame) -> timedelta:
    """Return the time slice width for hot keys: a day, narrowing to a minute as the input grows."""
    max_width = DAY * (
        DAILY_SLICES_UP_TO_BYTES / max(input_bytes(rows), DAILY_SLICES_UP_TO_BYTES)
    )
    return next((width for width in _SLICE_WIDTHS if width <= max_width), MINUTE)
