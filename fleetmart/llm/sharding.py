"""Split a corpus into shuffled, stratified shards that each preserve the overall source distribution.

Rows are shuffled by a seeded hash and ranked within their source. Dividing the rank by the source's size
spreads every source evenly from 0 to 1, so sorting by that fractional rank interleaves them proportionally.

Neither sort runs in a single partition. Each is split into ranges that are numbered independently, and a small
table of counts provides each range's row offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import (
    column_list,
    aliased_columns,
    over_clause,
    quoted,
)
from fleetmart.llm.corpus import WHOLE_ROW
from fleetmart.operators.sieve import Sieve
from fleetmart.operators.sizes import shuffle_partitions
from fleetmart.sources.locations import materialize

# Fixed-point resolution of fractional ranks, which is also the maximum number of ranges.
_RANK_STEPS = 2**20
_COPIES_PER_BATCH = 1_000
# A string cast conflates NULL with "null", and JSON drops microseconds. Together they distinguish all rows.
_CONTENT_HASH = "xxhash64(string(row), to_json(row))"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add or replace `shard` and `slot`, the row's consecutive position within its shard. Both are zero-based.

    Shard sizes differ by at most one row, and any contiguous range of slots approximates the overall
    distribution of `stratum_col`. Null is its own stratum. The shuffle hashes `seed` and the `key` columns, so
    it does not depend on partitioning. Rows with equal hashes, including duplicates, are distributed like any
    others. Null, empty and long texts each count as one row, and all other columns are passed through. With
    fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    num_ranges = min(2 ** shuffle_partitions(df).bit_length(), _RANK_STEPS)
    hashed_rows = df.select(
        *aliased_columns(
            row=WHOLE_ROW,
            stratum=f"xxhash64({seed}, {quoted(stratum_col)})",
            draw=f"xxhash64({seed}, {column_list(key)})",
        )
    )
    block_cols = aliased_columns(
        block=f"shiftright(draw, {65 - num_ranges.bit_length()})"
    )
    hashed_rows, sort_keys = (
        table.select("*", *block_cols) for table in _break_ties(hashed_rows)
    )
    block_offsets = materialize(
        _with_row_offsets(
            sort_keys.groupBy("stratum", "block").count(), ["stratum"], "block"
        ),
        "blocks",
    )
    strata = block_offsets.filter("rows_before = 0")
    total_rows = strata.selectExpr("coalesce(sum(size), 1)").first()[0]

    shuffle_window = over_clause(["stratum", "block"], "draw, xxhash64(string(row))")
    ranked = hashed_rows.join(block_offsets, ["stratum", "block"]).select(
        "row",
        "stratum",
        "size",
        *aliased_columns(rank=f"rows_before + row_number() {shuffle_window} - 1"),
    )
    with_fractional_rank = ranked.select(
        "row",
        "stratum",
        *aliased_columns(
            fraction=f"{_scaled_rank('rank')} / size",
            range=_range_id("rank", num_ranges),
        ),
    )
    range_offsets = F.broadcast(
        _with_row_offsets(_range_counts(strata, num_ranges), [], "range").select(
            "range", "rows_before"
        )
    )
    interleaved = with_fractional_rank.repartitionById(num_ranges, "range").join(
        range_offsets, "range"
    )
    with_position = interleaved.select(
        "row",
        *aliased_columns(
            position=f"rows_before + row_number() {over_clause(['range'], 'fraction, stratum')} - 1"
        ),
    )
    shard_expr = f"position * {num_shards} DIV {total_rows}"
    shard_start_expr = (
        f"(({shard_expr}) * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return with_position.select(
        "row.*",
        *aliased_columns(
            shard=f"int({shard_expr})", slot=f"position - {shard_start_expr}"
        ),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet table partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields the slots in order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _break_ties(hashed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with tied sort keys (`draw`) rehashed, and a projection of just `stratum` and `draw`."""
    sort_keys = materialize(hashed_rows.drop("row"), "draws")
    ties = materialize(
        sort_keys.groupBy("draw")
        .agg(*aliased_columns(is_tied="count(*) > 1"))
        .filter("is_tied"),
        "ties",
    )
    if ties.isEmpty():
        return hashed_rows, sort_keys
    tie_filter = Sieve(ties, "draw")
    rehashed_rows = materialize(
        _rehash_tied_rows(tie_filter.suspects(hashed_rows), ties), "redrawn"
    )
    return tie_filter.cleared(hashed_rows).union(rehashed_rows), tie_filter.cleared(
        sort_keys
    ).union(rehashed_rows.drop("row"))


def _rehash_tied_rows(hashed_rows: DataFrame, ties: DataFrame) -> DataFrame:
    """Salt each tied row's `draw` with its content hash and its index among identical rows.

    Duplicates are counted before the shuffle and expanded in batches after it, to avoid skewed tasks.
    """
    grouped_by_content = hashed_rows.groupBy(
        "stratum", "draw", *aliased_columns(content=_CONTENT_HASH)
    )
    batches = (
        materialize(
            grouped_by_content.agg(
                *aliased_columns(row="first(row)", copies="count(*)")
            ),
            "copies",
        )
        .join(ties, "draw", "left")
        .selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BATCH})) AS start"
        )
        .repartition(shuffle_partitions(hashed_rows), "content", "start")
    )
    copy_index_expr = (
        f"explode(sequence(start, least(start + {_COPIES_PER_BATCH}, copies) - 1))"
    )
    return batches.select("*", *aliased_columns(number=copy_index_expr)).select(
        "row",
        "stratum",
        *aliased_columns(draw="if(is_tied, xxhash64(draw, content, number), draw)"),
    )


def _scaled_rank(rank_expr: str) -> str:
    """Return SQL for a fixed-point rank. A hashed offset keeps single-row strata from all landing at the midpoint."""
    return f"({rank_expr} * {_RANK_STEPS} + pmod(stratum, {_RANK_STEPS}))"


def _range_id(rank_expr: str, num_ranges: int) -> str:
    return f"int({_scaled_rank(rank_expr)} DIV (size * {_RANK_STEPS // num_ranges}))"


def _range_counts(strata: DataFrame, num_ranges: int) -> DataFrame:
    """Compute the row count of each fractional rank range from the stratum sizes alone."""

    def first_rank_expr(range_expr: str) -> str:
        return f"(({range_expr}) * size * {_RANK_STEPS // num_ranges} - {_scaled_rank('0')} + {_RANK_STEPS - 1}) DIV {_RANK_STEPS}"

    numbered = strata.selectExpr(
        "stratum",
        "size",
        f"explode(sequence(0, least(size, {num_ranges}) - 1)) AS number",
    )
    stratum_ranges = numbered.select(
        "*",
        *aliased_columns(
            range=f"if(size < {num_ranges}, {_range_id('number', num_ranges)}, int(number))"
        ),
    )
    return stratum_ranges.groupBy("range").agg(
        *aliased_columns(
            count=f"sum({first_rank_expr('range + 1')} - {first_rank_expr('range')})"
        )
    )


def _with_row_offsets(
    counts: DataFrame, partition_cols: Sequence[str], order_by: str
) -> DataFrame:
    return counts.select(
        "*",
        *aliased_columns(
            rows_before=f"sum(count) {over_clause(partition_cols, order_by)} - count",
            size=f"sum(count) {over_clause(partition_cols)}",
        ),
    )
