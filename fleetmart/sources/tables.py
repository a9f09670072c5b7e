"""Parquet tables with atomic writes.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails
mid-write can lose history. Here every write goes to a new directory and is then committed by a small
manifest file listing the directories that make up the table. Stored data is never modified or deleted.
A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetmart.functions.expressions import aliased_columns, quoted, text
from fleetmart.functions.instants import utc_date, utc_hour
from fleetmart.operators.latest import max_timestamp
from fleetmart.operators.lookup import prefilter_by_keys, split_by_prefilter
from fleetmart.operators.merge import require_unique, anti_join, merge_schemas
from fleetmart.operators.sizes import fits_broadcast, is_small
from fleetmart.session import (
    get_compression_codec,
    use_microsecond_timestamps,
    use_unsorted_writes,
)
from fleetmart.sources.locations import Location, unique_name

_SINGLE_PARTITION = "all"
# Keys compress so well on disk that a file size check alone would allow broadcasting millions of them.
_MAX_BROADCAST_KEYS = 250_000


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its schema, the directory of each partition, and the writer's metadata."""

    number: int
    schema: StructType
    parts: Mapping[str, str]
    notes: Mapping[str, str] = field(default_factory=dict)


class BaseTable:
    """Base class for stored tables that resolves, publishes and reads snapshots."""

    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark
        self.name = location.path.rpartition("/")[2]

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty one numbered 0 if the table was never written."""
        # Versions are consecutive, so an exponential search needs few probes even after years of hourly commits.
        version, step = 0, 1
        while step:
            version, step = (
                (version + step, 2 * step)
                if self._pointer(version + step).exists()
                else (version, step // 2)
            )
        if not version:
            return Snapshot(0, StructType(), {})
        manifest = json.loads(self._pointer(version).read_text())
        return Snapshot(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        """Return whether any snapshot has been published, even an empty one."""
        return self._pointer(1).exists()

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a staged snapshot as the current version. Fails if another was published since staging began."""
        manifest_json = json.dumps(
            vars(snapshot) | {"schema": snapshot.schema.jsonValue()}
        )
        self._pointer(snapshot.number).create_text(manifest_json)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the current one. Later writes do not affect the result."""
        snapshot = snapshot or self.current()
        return self._read_parts(snapshot, snapshot.parts)

    def superseded(self) -> list[str]:
        """List directories not referenced by the current snapshot, for a retention job to expire between runs."""
        active_paths = set(self.current().parts.values())
        active_write_dirs = {path.partition("/")[0] for path in active_paths}
        unreferenced_paths = []
        for write_dir in self.location.names():
            if write_dir.startswith("write-") and write_dir not in active_write_dirs:
                unreferenced_paths.append(write_dir)
            elif write_dir in active_write_dirs:
                unreferenced_paths += [
                    path
                    for path in self._parts_in(write_dir).values()
                    if path not in active_paths
                ]
        return [(self.location / name).path for name in unreferenced_paths]

    def _pointer(self, version: int) -> Location:
        return self.location / f"_editions/{version:010d}.json"

    def _read_parts(self, snapshot: Snapshot, partitions: Iterable[str]) -> DataFrame:
        if not snapshot.number:
            raise FileNotFoundError(
                f"no table has been published at {self.location.path}"
            )
        paths = [
            (self.location / snapshot.parts[name]).path
            for name in partitions
            if name in snapshot.parts
        ]
        return self.spark.read.schema(snapshot.schema).parquet(*paths)

    def _parts_in(self, write_dir: str) -> dict[str, str]:
        partition_dirs = [
            name for name in (self.location / write_dir).names() if "=" in name
        ]
        return {
            name.partition("=")[2]: f"{write_dir}/{name}" for name in partition_dirs
        }

    @staticmethod
    def _new_write(version: int) -> str:
        return unique_name(f"write-{version:06d}")


class Table(BaseTable):
    """A table whose data and schema are fully overwritten on each write."""

    def stage(self, df: DataFrame, **notes: str) -> Snapshot:
        """Write `df` as an unpublished snapshot, so that it can be validated before `publish`."""
        version = self.current().number + 1
        return Snapshot(
            version, df.schema, self._write(df, self._new_write(version)), notes
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from this table, and return the stored result."""
        snapshot = self.stage(df)
        self.publish(snapshot)
        return self.read(snapshot)

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        with use_microsecond_timestamps(df.sparkSession):
            df.write.parquet(
                (self.location / write_dir).path,
                compression=get_compression_codec(self.spark),
            )
        return {_SINGLE_PARTITION: write_dir}


class PartitionedTable(Table):
    """A table partitioned by the SQL expression `partition_expr`, with one `<label>=<value>` directory per value.

    Rows are shuffled by partition before writing; otherwise each task would leave a small file in every
    directory. Set `prearranged` to skip that shuffle when writers already limit each task to a few partitions.
    """

    def __init__(
        self,
        location: Location,
        label: str,
        partition_expr: str,
        prearranged: bool = False,
    ):
        super().__init__(location)
        self.label = label
        self.part = partition_expr
        self.prearranged = prearranged

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        return self._read_parts(self.current(), partitions)

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        self._add(df, write_dir, rebalance=not self.prearranged)
        return self._parts_in(write_dir)

    def _add(self, df: DataFrame, write_dir: str, rebalance: bool) -> None:
        output_df = self._arranged(
            df.select("*", *aliased_columns(**{self.label: self.part})), rebalance
        )
        with use_microsecond_timestamps(df.sparkSession), use_unsorted_writes(
            df.sparkSession
        ):
            writer = output_df.write.partitionBy(self.label).mode("append")
            writer.parquet(
                (self.location / write_dir).path,
                compression=get_compression_codec(self.spark),
            )

    def _arranged(self, df: DataFrame, rebalance: bool) -> DataFrame:
        """Optionally rebalance `df`, which splits large partitions and coalesces small ones."""
        return df.hint("rebalance", self.label) if rebalance else df


class TimedTable(PartitionedTable):
    """A table partitioned by periods of the `time` column, so that a merge rewrites only the affected partitions.

    Values of the SQL expression `period_expr` must start with the ISO date. The `time` column must not be null.
    """

    def __init__(
        self,
        location: Location,
        time: str,
        label: str,
        period_expr: str,
        prearranged: bool,
    ):
        partition_expr = (
            f"coalesce({period_expr}, raise_error({text(f'a row has no {time}')}))"
        )
        super().__init__(location, label, partition_expr, prearranged)
        self.time = time

    def read_from(self, start_time: datetime | None) -> DataFrame:
        """Read all partitions from the UTC date of `start_time` onward, or the whole table if it is None."""
        return self.read_parts(self.periods_from(start_time))

    def periods_from(self, start_time: datetime | None) -> list[str]:
        """Return the names of the partitions that `read_from` reads."""
        start_date = start_time.astimezone(UTC).date().isoformat() if start_time else ""
        return [period for period in self.current().parts if period >= start_date]

    def high_water(self) -> datetime | None:
        """Return the maximum stored timestamp, scanning only the latest partition, or None if the table is empty."""
        snapshot = self.current()
        return (
            max_timestamp(self._read_parts(snapshot, [max(snapshot.parts)]), self.time)
            if snapshot.parts
            else None
        )

    def derive(
        self,
        source: "TimedTable",
        transform: Callable[[DataFrame], DataFrame],
        rules: str = "",
    ) -> None:
        """Incrementally refresh this table to `transform(source)`, recomputing only partitions rewritten upstream.

        Both tables must have the same partitioning, and `transform` must compute each output partition from the
        matching source partition alone. All partitions are recomputed when the `rules` string changes between runs.
        """
        current = self.current()
        upstream = source.current()
        rules_hash = sha256(rules.encode()).hexdigest()[:16]
        fingerprints = {
            period: f"{path} {rules_hash}" for period, path in upstream.parts.items()
        }
        if current.number and current.notes == fingerprints:
            return
        unchanged = {
            period
            for period, fingerprint in fingerprints.items()
            if current.notes.get(period) == fingerprint
        }
        recomputed_df = transform(
            source._read_parts(upstream, upstream.parts.keys() - unchanged)
        )
        partitions = {
            period: path
            for period, path in current.parts.items()
            if period in unchanged
        }
        schema = (
            merge_schemas(current.schema, recomputed_df.schema)
            if partitions
            else recomputed_df.schema
        )
        partitions |= self._write(recomputed_df, self._new_write(current.number + 1))
        self.publish(
            Snapshot(current.number + 1, schema, partitions, notes=fingerprints)
        )

    def absorb(
        self,
        df: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `resolve(df + existing rows with matching keys)`. `resolve` must return one row per key.

        If `resolve` is order-independent and idempotent, as deduplication is, then so is this merge.
        """
        current = self.current()
        if current.parts:
            # Safe to collect: the partition count is bounded by the time range, not the data volume.
            affected_periods = (
                df.selectExpr(f"string({self.part})").distinct().collect()
            )
            if overlapping_periods := [
                period for (period,) in affected_periods if period in current.parts
            ]:
                existing_df = prefilter_by_keys(
                    self._read_parts(current, overlapping_periods), df, keys
                )
                df = existing_df.unionByName(df, allowMissingColumns=True)
        self.upsert(resolve(df), keys, check_keys=False)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], check_keys: bool = True
    ) -> None:
        """Replace existing rows that match `updates_df` on `keys`, and insert the remaining updates.

        Key matching is null-safe, and nothing is deleted. New columns extend the schema and are null in
        older rows. Updates with duplicate keys are rejected; a caller that has just deduplicated
        them can skip that scan with `check_keys=False`.

        The updates are evaluated only once: they are written first, and the unmatched existing rows
        are then appended to the same directories before the snapshot is published.
        """
        if self.time not in keys:
            raise ValueError(
                f"the keys must include {self.time}, or a row could change its period"
            )
        current = self.current()
        schema = merge_schemas(current.schema, updates_df.schema)
        write_dir = self._new_write(current.number + 1)
        staged = Snapshot(
            current.number + 1, schema, self._write(updates_df, write_dir)
        )
        if check_keys:
            require_unique(self.read(staged), keys)
        if overlapping_periods := [
            period for period in staged.parts if period in current.parts
        ]:
            update_keys_df = self._read_parts(staged, overlapping_periods).select(*keys)
            self._add_standing(
                self._read_parts(current, overlapping_periods),
                update_keys_df,
                write_dir,
            )
        self.publish(Snapshot(staged.number, schema, {**current.parts, **staged.parts}))

    def _add_standing(
        self, existing_df: DataFrame, update_keys_df: DataFrame, write_dir: str
    ) -> None:
        """Copy the existing rows that match no update. Only the prefilter's candidate matches are shuffled."""
        keys = update_keys_df.columns
        if (
            fits_broadcast(update_keys_df)
            and update_keys_df.count() <= _MAX_BROADCAST_KEYS
        ):
            self._add(
                anti_join(existing_df, update_keys_df, keys), write_dir, rebalance=False
            )
        else:
            candidates_df, unmatched_df = split_by_prefilter(
                existing_df, update_keys_df, keys
            )
            self._add(unmatched_df, write_dir, rebalance=False)
            self._add(
                anti_join(candidates_df, update_keys_df.hint("merge"), keys),
                write_dir,
                rebalance=True,
            )


class DailyTable(TimedTable):
    """A table partitioned by UTC date, such as `2025-03-03`."""

    def __init__(self, location: Location, time: str, prearranged: bool = False):
        super().__init__(location, time, "utc_day", utc_date(quoted(time)), prearranged)


class HourlyTable(TimedTable):
    """A table partitioned by UTC hour, such as `2025-03-03T07`, for data written many times a day."""

    def __init__(self, location: Location, time: str, prearranged: bool = False):
        hour_expr = f"concat({utc_date(quoted(time))}, 'T', lpad({utc_hour(quoted(time))}, 2, '0'))"
        super().__init__(location, time, "utc_hour", hour_expr, prearranged)

    def _arranged(self, df: DataFrame, rebalance: bool) -> DataFrame:
        """Repartition small inputs across all cores: they can span hundreds of hours, so opening files dominates."""
        if is_small(df):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.label
            )
        return super()._arranged(df, rebalance)
