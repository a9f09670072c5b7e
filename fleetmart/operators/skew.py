"""Sample-based skew detection, salting and range partitioning. Sampling affects performance only, never results."""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import column_list, aliased_columns, quoted
from fleetmart.functions.instants import DAY, SECOND
from fleetmart.operators.sizes import (
    is_small,
    shuffle_partitions,
    repartition_by,
    sort_partitions,
)

# A key with more rows than this should not be sent to a single task without being reduced first.
HOT_KEY_ROWS = 100_000
SAMPLED_SHARE = 0.001
RANGE_COLUMNS = ("_moment", "_range")

# Only the hottest keys are inlined in the query plan. AQE skew join handling covers the rest.
_MAX_HOT_KEYS = 1_000
_SPLITS_PER_TASK = 8
_HOT_KEYS_TAG = "hot keys"


@dataclass(frozen=True)
class Skew:
    """Skew statistics for the `keys` columns. `pieces` maps each hot key's hash to its number of salt buckets.

    `has_flood` is true if a key has enough duplicates at a single timestamp to exceed the hot key threshold.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int] = field(default_factory=dict)
    has_flood: bool = False

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], time: str | None = None
    ) -> "Skew":
        """Detect hot keys by sampling only the key columns. Pass `time` to also compute `has_flood`."""
        columns = [*keys, time] if time else list(keys)
        threshold = HOT_KEY_ROWS * SAMPLED_SHARE
        sample_counts = (
            rows.select(*columns)
            .sample(SAMPLED_SHARE, seed=0)
            .groupBy(*columns)
            .agg(*aliased_columns(_copies="count(*)"))
        )
        key_counts = sample_counts.groupBy(*aliased_columns(key=_key_hash(keys))).agg(
            *aliased_columns(rows="sum(_copies)", copies="max(_copies)")
        )
        hot_keys = (
            key_counts.filter(f"rows > {threshold}")
            .orderBy("rows", "key", ascending=False)
            .head(_MAX_HOT_KEYS)
        )
        num_partitions = shuffle_partitions(rows)
        salt_buckets = {
            row.key: ceil(_SPLITS_PER_TASK * min(row.rows / threshold, num_partitions))
            for row in hot_keys
        }
        return cls(
            keys,
            salt_buckets,
            has_flood=bool(time) and any(row.copies > threshold for row in hot_keys),
        )

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Skew":
        """Read the statistics that `noted` stored in column metadata for these keys or a prefix of them.

        Falls back to sampling if there are none, which recomputes `rows`.
        """
        for key_prefix in (keys[:length] for length in range(len(keys), 0, -1)):
            if stats_json := rows.schema[keys[0]].metadata.get(
                f"{_HOT_KEYS_TAG} {column_list(key_prefix)}"
            ):
                return cls(key_prefix, dict(json.loads(stats_json)))
        return cls.sampled(rows, keys)

    def noted(self, rows: DataFrame) -> DataFrame:
        """Store the hot key statistics in the first key column's metadata, which downstream steps inherit."""
        return rows.withMetadata(
            self.keys[0],
            {
                f"{_HOT_KEYS_TAG} {column_list(self.keys)}": json.dumps(
                    list(self.pieces.items())
                )
            },
        )

    def choose(self, if_hot: str, otherwise: str) -> str:
        """Return SQL that evaluates to `if_hot` for hot keys and to `otherwise` for the rest."""
        if not self.pieces:
            return otherwise
        return f"if({_key_hash(self.keys)} IN ({', '.join(f'{key}L' for key in self.pieces)}), {if_hot}, {otherwise})"

    def salt(self, spread_by: str) -> dict[str, str]:
        """Return the `_salt` expression that assigns rows to salt buckets, or an empty dict if no key is hot."""
        return (
            {"_salt": f"int(pmod(xxhash64({quoted(spread_by)}), {self._piece_count}))"}
            if self.pieces
            else {}
        )

    def every_salt(self) -> dict[str, str]:
        """Return the `_salt` expression that replicates a row per salt bucket, or an empty dict if no key is hot."""
        return (
            {"_salt": f"explode(sequence(0, {self._piece_count} - 1))"}
            if self.pieces
            else {}
        )

    @property
    def _piece_count(self) -> str:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.pieces.items())
        return self.choose(f"map({entries})[{_key_hash(self.keys)}]", "1")


@dataclass(frozen=True)
class TimeRanges:
    """Balanced time series ranges, with boundaries `starts` on the sort key `place` (period, key hash, second).

    This clusters a key's rows within each period, so the key column compresses well at any cardinality.
    """

    place: str
    starts: Sequence[float]
    has_flood: bool

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], time: str, period: timedelta = DAY
    ) -> "TimeRanges":
        """Estimate range boundaries in one narrow scan. Repeated quantiles indicate heavy duplication (`has_flood`)."""
        epoch_seconds = f"coalesce(unix_seconds({quoted(time)}), 0)"
        period_seconds = period // SECOND
        offset = f"pmod({epoch_seconds}, {period_seconds})"
        key_bucket = f"pmod(xxhash64({column_list(keys)}), {2**20})"
        sort_key = f"({epoch_seconds} - {offset}) * {2**20}D + {key_bucket} * {period_seconds} + {offset}"
        num_partitions = shuffle_partitions(rows)
        num_quantiles = _SPLITS_PER_TASK * num_partitions
        probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
        sample_df = rows.selectExpr(f"{sort_key} AS place").sample(
            SAMPLED_SHARE, seed=0
        )
        sample_size, quantiles = sample_df.selectExpr(
            "count(*)",
            f"coalesce(percentile_approx(place, array({probabilities}), {10 * num_quantiles}), array())",
        ).first()
        estimated_tasks = sample_size / SAMPLED_SHARE / HOT_KEY_ROWS
        num_ranges = min(ceil(estimated_tasks), num_partitions)
        max_repeats = max(Counter(quantiles).values(), default=1) - 1
        boundaries = sorted(
            {quantiles[i * num_quantiles // num_ranges] for i in range(1, num_ranges)}
        )
        return cls(
            sort_key,
            boundaries,
            has_flood=estimated_tasks * max_repeats / num_quantiles > 1,
        )

    def partition(self, rows: DataFrame) -> DataFrame:
        """Create one partition per range and add `RANGE_COLUMNS`: the sort key and range index (by binary search)."""
        boundaries_sql = f"CAST(array({', '.join(f'{start!r}D' for start in self.starts)}) AS ARRAY<DOUBLE>)"
        indexed_df = rows.select("*", *aliased_columns(_moment=self.place, _range="0"))
        for step in (
            2**power for power in reversed(range(len(self.starts).bit_length()))
        ):
            next_range_sql = f"if(get({boundaries_sql}, _range + {step - 1}) <= _moment, _range + {step}, _range)"
            indexed_df = indexed_df.selectExpr(
                "* EXCEPT (_range)", f"{next_range_sql} AS _range"
            )
        # The sort key does not compress, so recomputing it is cheaper than shuffling it.
        partitioned_df = indexed_df.drop("_moment").repartitionById(
            len(self.starts) + 1, "_range"
        )
        return partitioned_df.select("*", *aliased_columns(_moment=self.place))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is estimated to exceed `HOT_KEY_ROWS` rows. Always false for small inputs."""
    return not is_small(rows) and bool(Skew.sampled(rows, keys).pieces)


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by key, first reducing the rows of hot keys with `reduce_fn`, which must preserve the columns."""
    if not is_small(rows) and (skew := Skew.sampled(rows, keys)).pieces:
        is_hot = skew.choose("true", "false")
        rows = rows.filter(f"NOT {is_hot}").unionByName(reduce_fn(rows.filter(is_hot)))
    return repartition_by(rows, keys, sort_partitions(rows))


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys as strings, so both sides of a join match even if their types differ in width."""
    return f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"
