"""Live tables that consume the raw stream and accept arbitrarily late data.

Rows can arrive days after their capture. A watermark would drop them, and without one Spark's state
store would grow unbounded. State is therefore kept in stored tables, and each micro-batch is merged by
an order-independent, idempotent operation. The result is the same regardless of batch boundaries,
arrival order or restarts.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import column_list, aliased_columns, over_clause
from fleetmart.functions.instants import (
    HOUR,
    MICROSECOND,
    exceeds_duration,
    to_micros,
    micros_between,
    period_start,
    seconds_between,
    utc_date,
)
from fleetmart.models.events import (
    FAULT_RULES,
    STATION_STATE,
    label_events,
    filter_event_rows,
)
from fleetmart.models.facts import availability_facts, with_station_version
from fleetmart.models.marts import system_hourly
from fleetmart.models.status import (
    COUNTERS,
    FLAGS,
    STATUS_KEY,
    LINEAGE_COLUMNS,
    MAX_REPORT_GAP,
    DEDUP_ORDER,
    drop_null_station_ids,
    cast_status,
)
from fleetmart.operators.dedup import dedup_in_time_ranges, keep_greatest
from fleetmart.operators.lookup import prefilter_by_keys
from fleetmart.operators.sequences import merge_time_blocks, aggregate_time_blocks
from fleetmart.sources.locations import Location
from fleetmart.sources.logs import apply_stream
from fleetmart.sources.tables import DailyTable, HourlyTable, Table

# Minimum outage duration that triggers a maintenance alert.
ALERT_AFTER = 6 * HOUR

# Casting loses values needed to break ties between duplicates, so stored rows keep them in `_as_reported`.
_STORED_PRECEDENCE = (
    "_ingested_at",
    "_source_file",
    *COUNTERS,
    "_as_reported",
    "_rescued_data",
)


def _cast_for_merge(raw: DataFrame) -> DataFrame:
    as_reported = aliased_columns(
        _as_reported=f"struct({column_list(FLAGS)}, last_reported)"
    )
    return cast_status(raw.select("*", *as_reported), carry=["_as_reported"])


def _deduplicate_status(typed: DataFrame) -> DataFrame:
    """Deduplicate status rows, shuffling only the raw columns and recomputing the derived ones afterwards."""
    raw = typed.select(*STATUS_KEY, *COUNTERS, "_as_reported.*", *LINEAGE_COLUMNS)
    return _cast_for_merge(
        dedup_in_time_ranges(raw, ["station_id"], "captured_at", DEDUP_ORDER, HOUR)
    )


class LiveTable(ABC):
    """Base class for streaming tables that keep their output, state and checkpoint under one directory."""

    def __init__(self, root: Location):
        self.tables = root / "tables"
        self.checkpoint = root / "checkpoint"

    def follow(self, raw: DataFrame) -> DataFrame:
        """Process all new data in the raw stream, then stop and return the result."""
        apply_stream(raw, self.apply, self.tables, self.checkpoint)
        return self.read()

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of raw rows into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


class LiveStatus(LiveTable):
    """The status table without a lookback limit. Each batch rewrites only the affected hourly partitions."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.status = HourlyTable(
            self.tables / "status", "captured_at", prearranged=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.status.absorb(_cast_for_merge(batch_df), STATUS_KEY, _deduplicate_status)

    def read(self) -> DataFrame:
        return self.status.read().drop("_as_reported")


class LiveHourlyOccupancy(LiveStatus):
    """The hourly mart derived from the live status table. Late rows and corrections update the affected hours."""

    def __init__(self, root: Location, stations: DataFrame):
        super().__init__(root)
        self.stations = stations
        self.hourly = HourlyTable(self.tables / "hourly", "hour_start")

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(batch_df)
        self.hourly.derive(self.status, self._summarise)

    def read(self) -> DataFrame:
        return self.hourly.read()

    def _summarise(self, status: DataFrame) -> DataFrame:
        return system_hourly(
            availability_facts(status, self.stations), prearranged=False
        )


class LiveLatestState(LiveTable):
    """The latest state of each station. A late-arriving older capture never overwrites a newer one."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.board = Table(self.tables / "board")

    def apply(self, batch_df: DataFrame) -> None:
        # Aggregating the latest capture time per station avoids a sort and leaves few full rows to rank.
        latest_keys_df = (
            drop_null_station_ids(batch_df)
            .groupBy("station_id")
            .agg(*aliased_columns(captured_at="max(captured_at)"))
        )
        candidates_df = _cast_for_merge(
            prefilter_by_keys(
                drop_null_station_ids(batch_df), latest_keys_df, STATUS_KEY
            )
        )
        if self.board.exists():
            candidates_df = self.board.read().unionByName(candidates_df)
        self.board.replace(
            keep_greatest(
                candidates_df, ["station_id"], ["captured_at", *_STORED_PRECEDENCE]
            )
        )

    def read(self) -> DataFrame:
        return self.board.read().selectExpr(
            *STATUS_KEY,
            "num_bikes_available",
            "num_ebikes_available",
            "num_docks_available",
            "total_docks",
            "is_operational",
            f"{STATION_STATE} AS station_state",
        )


class LiveOutageAlerts(LiveTable):
    """One alert per sustained outage: a session of service faults less than `MAX_REPORT_GAP` apart.

    Distinct faults and their per-day sessions are stored in daily partitions. Outages are built from the
    daily sessions alone, so a late fault can extend or merge outages without rescanning historical faults.
    """

    _LONGEST_PAUSE = MAX_REPORT_GAP - MICROSECOND

    def __init__(self, root: Location):
        super().__init__(root)
        self.faults = DailyTable(self.tables / "faults", "captured_at")
        self.daily_spells = DailyTable(self.tables / "daily-spells", "first_at")
        self.alerts = Table(self.tables / "alerts")

    def apply(self, batch_df: DataFrame) -> None:
        self.faults.absorb(
            filter_event_rows(drop_null_station_ids(batch_df), FAULT_RULES).select(
                *STATUS_KEY
            ),
            STATUS_KEY,
            _distinct,
        )
        self.daily_spells.derive(self.faults, self._spells_within_days)
        outages_df = merge_time_blocks(
            self.daily_spells.read(), ["station_id"], self._LONGEST_PAUSE
        )
        long_outages_df = outages_df.filter(
            f"{micros_between('first_at', 'last_at')} >= {to_micros(ALERT_AFTER)}L"
        )
        self.alerts.replace(
            long_outages_df.select(
                "station_id",
                *aliased_columns(
                    started_at="first_at", last_fault_at="last_at", faults="length"
                ),
            )
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _spells_within_days(self, faults: DataFrame) -> DataFrame:
        dated_df = faults.select("*", *aliased_columns(day=utc_date("captured_at")))
        keys = ["station_id", "day"]
        blocks_df = aggregate_time_blocks(
            dated_df, keys, "captured_at", self._LONGEST_PAUSE
        )
        return merge_time_blocks(blocks_df, keys, self._LONGEST_PAUSE).drop("day")


class LiveCaptureGaps(LiveTable):
    """Per-station capture gaps longer than `MAX_REPORT_GAP`, which the stall alert cannot detect.

    The state holds each station's reporting intervals rather than individual captures, so it is about as
    large as the result. An ongoing gap is measured up to the latest capture time across all rows.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        self.heard = Table(self.tables / "heard")
        self.silences = Table(self.tables / "silences")

    def apply(self, batch_df: DataFrame) -> None:
        blocks_df = aggregate_time_blocks(
            batch_df, ["station_id"], "captured_at", MAX_REPORT_GAP
        ).drop("length")
        if self.heard.exists():
            blocks_df = self.heard.read().unionByName(blocks_df)
        intervals_df = self.heard.replace(
            merge_time_blocks(blocks_df, ["station_id"], MAX_REPORT_GAP)
        )
        gaps_df = drop_null_station_ids(intervals_df).select(
            "station_id",
            *aliased_columns(
                silent_from="last_at",
                resumed_at=f"lead(first_at) {over_clause(['station_id'], 'first_at')}",
            ),
        )
        bounded_gaps_df = gaps_df.withColumn(
            "until",
            F.coalesce("resumed_at", intervals_df.select(F.max("last_at")).scalar()),
        )
        long_gaps_df = bounded_gaps_df.filter(
            exceeds_duration("silent_from", "until", MAX_REPORT_GAP)
        )
        self.silences.replace(
            long_gaps_df.select(
                *gaps_df.columns,
                *aliased_columns(
                    silent_seconds=seconds_between("silent_from", "until")
                ),
            )
        )

    def read(self) -> DataFrame:
        return self.silences.read()


class LiveRegionEvents(LiveTable):
    """Distinct event counts per hour, region and type. Replays count once; duplicates of another type count too."""

    def __init__(self, root: Location, stations: DataFrame):
        super().__init__(root)
        self.stations = stations
        self.events = HourlyTable(self.tables / "events", "captured_at")
        self.counts = HourlyTable(self.tables / "counts", "hour_start")

    def apply(self, batch_df: DataFrame) -> None:
        events_df = label_events(batch_df).select(*STATUS_KEY, "event_type")
        self.events.absorb(events_df, events_df.columns, _distinct)
        self.counts.derive(self.events, self._count)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _count(self, events_df: DataFrame) -> DataFrame:
        return (
            with_station_version(events_df, self.stations, ["region_id", "region_name"])
            .groupBy(
                *aliased_columns(hour_start=period_start("captured_at", HOUR)),
                "region_id",
                "region_name",
                "event_type",
            )
            .agg(
                *aliased_columns(
                    event_count="count(*)", last_event_at="max(captured_at)"
                )
            )
        )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()
