"""SCD Type 2 history: one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

A snapshot is a full extract of the keys at one point in time. A version opens when a key appears or its
tracked values change, and closes when they change again or the key is missing from a snapshot. All
comparisons are exact and null-safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import (
    column_list,
    aliased_columns,
    over_clause,
    quoted,
)
from fleetmart.functions.instants import DAY, EPOCH, timestamp_literal
from fleetmart.operators.dedup import keep_greatest
from fleetmart.operators.merge import null_safe_equal
from fleetmart.operators.sequences import with_lead_columns
from fleetmart.operators.sizes import measured
from fleetmart.operators.skew import has_hot_key


@dataclass(frozen=True)
class VersioningSpec:
    """SCD Type 2 configuration: the key column, the change-tracked columns and the snapshot time column."""

    key: str
    tracked: Sequence[str]
    time: str

    @property
    def columns(self) -> list[str]:
        """The column names of the history table."""
        return [self.key, *self.tracked, "valid_from", "valid_to"]

    def listings(self, snapshots: DataFrame) -> DataFrame:
        """Drop null keys and deduplicate by key and snapshot, keeping the greatest row by the tracked columns."""
        keyed_df = snapshots.filter(f"{quoted(self.key)} IS NOT NULL").select(
            self.key, *self.tracked, self.time
        )
        if not has_hot_key(keyed_df, [self.key]):
            # All downstream steps operate per key, so they can reuse this partitioning.
            keyed_df = keyed_df.repartition(self.key)
        return keep_greatest(keyed_df, [self.key, self.time], self.tracked)

    def build(self, snapshots: DataFrame) -> DataFrame:
        """Build the full history in a single pass, as if `snapshots` were applied in chronological order."""
        return self._join_spans(self._spans(snapshots))

    def extend(
        self, history: DataFrame, snapshots: DataFrame, since: datetime
    ) -> DataFrame:
        """Roll a consistent history back to just before `since`, then replay all snapshots from that time on.

        Replaying previously applied snapshots is idempotent, and late-arriving snapshots are applied
        in chronological order.
        """
        since_sql = timestamp_literal(since)
        prior_versions = history.filter(f"valid_from < {since_sql}").select(
            *self.columns
        )
        open_at_cutoff = prior_versions.filter(
            f"valid_to IS NULL OR valid_to >= {since_sql}"
        ).select(
            self.key, *self.tracked, "valid_from", *aliased_columns(valid_to=since_sql)
        )
        intervals = open_at_cutoff.unionByName(
            self._spans(snapshots.filter(f"{quoted(self.time)} >= {since_sql}"))
        )
        return prior_versions.filter(f"valid_to < {since_sql}").unionByName(
            self._join_spans(intervals)
        )

    def apply(
        self,
        history: DataFrame,
        snapshots: DataFrame,
        as_of: datetime,
        close_missing: bool = True,
    ) -> DataFrame:
        """Apply the snapshot at `as_of` to a possibly inconsistent history, leaving closed versions unchanged.

        Each open version that started before `as_of` is compared independently, even if a key has
        several. With `close_missing=False`, keys missing from the snapshot stay open.
        """
        as_of_sql = timestamp_literal(as_of)
        snapshot = self.listings(snapshots.filter(f"{quoted(self.time)} = {as_of_sql}"))
        is_candidate = f"valid_to IS NULL AND valid_from < {as_of_sql}"
        stored_df = history.select(*self.columns)
        joined_df = (
            stored_df.filter(is_candidate)
            .alias("stored")
            .join(snapshot.alias("load"), self.key, "left")
        )
        flagged_df = joined_df.withColumn(
            "is_same", null_safe_equal("stored", "load", self.tracked)
        )
        should_close = f"if({quoted(self.time)} IS NULL, {close_missing}, NOT is_same)"
        reconciled_df = flagged_df.selectExpr(
            quoted(self.key),
            *(f"stored.{quoted(name)}" for name in self.tracked),
            "valid_from",
            f"if({should_close}, {as_of_sql}, NULL) AS valid_to",
        )
        updated_df = stored_df.filter(f"NOT ({is_candidate})").unionByName(
            reconciled_df
        )
        open_keys = updated_df.filter("valid_to IS NULL").select(self.key).distinct()
        new_versions = snapshot.join(
            open_keys, self.key, "left_anti"
        ).withColumnRenamed(self.time, "valid_from")
        return updated_df.unionByName(new_versions, allowMissingColumns=True)

    def number(self, history: DataFrame) -> DataFrame:
        """Add `version_number` and `is_current`, and backdate each key's first version to the epoch.

        Backdating lets facts older than the first snapshot match a version. `opened_at` keeps the original time.
        """
        row_number_sql = f"row_number() {over_clause([self.key], 'valid_from')}"
        numbered_df = history.select(
            "*",
            *aliased_columns(
                version_number=row_number_sql, is_current="valid_to IS NULL"
            ),
        )
        return numbered_df.withColumnRenamed("valid_from", "opened_at").select(
            "*",
            *aliased_columns(
                valid_from=f"if(version_number = 1, {timestamp_literal(EPOCH)}, opened_at)"
            ),
        )

    def _spans(self, snapshots: DataFrame) -> DataFrame:
        """Make each deduplicated row valid until the next snapshot, via a lookup with one row per snapshot."""
        snapshot_times = with_lead_columns(
            snapshots.select(self.time).distinct(), [], self.time, width=DAY
        )
        intervals = snapshot_times.toDF(self.time, "valid_to")
        return (
            self.listings(snapshots)
            .join(measured(intervals), self.time)
            .withColumnRenamed(self.time, "valid_from")
        )

    def _join_spans(self, intervals: DataFrame) -> DataFrame:
        """Merge a key's adjacent intervals with equal tracked values. Expects at most one per key and snapshot."""
        key_window = over_clause([self.key], "valid_from")
        full_window = over_clause(
            [self.key],
            "valid_from",
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        )
        tracked_struct = f"struct({column_list(self.tracked)})"
        flagged_df = intervals.select(
            "*",
            *aliased_columns(
                previous_end=f"lag(valid_to) {key_window}",
                final_end=f"last_value(valid_to) {full_window}",
                is_same=f"lag({tracked_struct}) {key_window} <=> {tracked_struct}",
            ),
        )
        version_starts = flagged_df.filter(
            "NOT (is_same AND previous_end <=> valid_from)"
        )
        valid_to_sql = f"if(lead(valid_from) {key_window} IS NULL, final_end, lead(previous_end) {key_window})"
        return version_starts.select(
            self.key,
            *self.tracked,
            "valid_from",
            *aliased_columns(valid_to=valid_to_sql),
        )
