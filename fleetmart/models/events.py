"""The event log: one row per observation of a station that is faulty, empty or full."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import first_matching_label

# Flags are cast to bigint so that the rules work on both raw and typed rows.
FAULT_RULES = {
    "OUT_OF_SERVICE": "bigint(is_installed) = 0",
    "DISABLED": "bigint(is_renting) = 0 AND bigint(is_returning) = 0",
    "NOT_RENTING": "bigint(is_renting) = 0",
    "NOT_RETURNING": "bigint(is_returning) = 0",
}
SHORTAGE_RULES = {
    "NO_BIKES": "num_bikes_available = 0",
    "NO_DOCKS": "num_docks_available = 0",
}

# Faults take precedence: an out-of-service station also reports zero bikes, which does not indicate demand.
EVENT_RULES = FAULT_RULES | SHORTAGE_RULES

NORMAL = "NORMAL"
STATION_STATE = first_matching_label(EVENT_RULES, otherwise=NORMAL)


def filter_event_rows(
    raw: DataFrame, rules: Mapping[str, str] = EVENT_RULES
) -> DataFrame:
    """Keep rows that match any rule. The predicate is simple enough to be pushed down to the Parquet scan."""
    return raw.filter(" OR ".join(f"({condition})" for condition in rules.values()))


def label_events(raw: DataFrame, rules: Mapping[str, str] = EVENT_RULES) -> DataFrame:
    """Convert matching rows, in batch or streaming, into events labelled by the first matching rule.

    Rows are not deduplicated, so a replayed row produces a duplicate event.
    """
    return filter_event_rows(raw, rules).selectExpr(
        "station_id",
        "captured_at",
        f"{first_matching_label(rules)} AS event_type",
        "num_bikes_available",
        "num_docks_available",
        "_ingested_at",
    )
