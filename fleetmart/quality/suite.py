"""The 44 data quality checks for the models.

An error blocks all downstream models. Three checks only warn, because they flag source data issues
that the models cannot fix and that do not distort any published metric.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import text
from fleetmart.models.dimensions import UNKNOWN_KEY
from fleetmart.models.events import EVENT_RULES
from fleetmart.models.marts import HEALTH_RULES, HEALTHY
from fleetmart.models.status import STATUS_KEY
from fleetmart.operators.checks import (
    WARN,
    Check,
    accepted_values,
    in_range,
    not_null,
    relationship,
    build_report,
    unique,
    unique_combination,
    unique_in_time,
)

REQUIRED_STATUS = not_null(
    *STATUS_KEY, "num_bikes_available", "num_docks_available", "is_operational"
)
COUNTS_NOT_NEGATIVE = [
    in_range("num_bikes_available", low=0),
    in_range("num_docks_available", low=0),
]
# Non-operational stations report zero docks and a stale timestamp, so they are exempt from these bounds.
MAX_DOCKS = 200
DOCK_TOTAL = in_range("total_docks", 1, MAX_DOCKS, where="is_operational")
REPORT_LAG = in_range(
    "report_lag_seconds", -60, 86_400, where="is_operational", severity=WARN
)
NO_SCHEMA_DRIFT = Check("_rescued_data", "schema_drift", "_rescued_data IS NOT NULL")
FILL_RATE = in_range("bike_fill_rate", 0, 1)
ONE_OPEN_VERSION = Check(
    "station_id", "open_versions", "count_if(is_current) > 1", per=("station_id",)
)

IS_ORPHAN = f"station_key = {text(UNKNOWN_KEY)}"
HAS_IMPLAUSIBLE_CAPACITY = "is_operational AND capacity < total_docks / 2"

_CHECKS = {
    "silver_station_status": [
        *REQUIRED_STATUS,
        *COUNTS_NOT_NEGATIVE,
        DOCK_TOTAL,
        REPORT_LAG,
        unique_in_time(*STATUS_KEY),
        NO_SCHEMA_DRIFT,
    ],
    "silver_station_events": [
        *not_null(*STATUS_KEY, "event_type"),
        accepted_values("event_type", EVENT_RULES),
    ],
    "snap_station_information": [],
    "dim_region": [*not_null("region_id", "region_name"), unique("region_id")],
    "dim_station": [
        *not_null("station_key", "station_id", "valid_from", "region_name"),
        unique("station_key"),
        ONE_OPEN_VERSION,
    ],
    "fct_station_availability": [
        *not_null(*STATUS_KEY, "station_key"),
        unique_in_time(*STATUS_KEY),
        FILL_RATE,
        Check(
            "station_key",
            "orphan_facts",
            f"any({IS_ORPHAN})",
            per=("station_id",),
            severity=WARN,
        ),
        Check(
            "capacity",
            "plausible_capacity",
            f"any({HAS_IMPLAUSIBLE_CAPACITY})",
            per=("station_id",),
            severity=WARN,
        ),
    ],
    "agg_system_hourly": [
        *not_null("hour_start", "region_name"),
        unique_combination("hour_start", "region_id"),
        *(
            in_range(rate, 0, 1)
            for rate in ("avg_fill_rate", "empty_rate", "downtime_rate")
        ),
    ],
    "mart_station_health": [
        *not_null("station_id", "station_name", "health_status", "is_chronic"),
        unique("station_id"),
        accepted_values("health_status", [*HEALTH_RULES, HEALTHY]),
    ],
}


def checks_for(model: str, stations: DataFrame | None = None) -> list[Check]:
    """Return a model's checks. The fact table requires the station dimension for its foreign key check."""
    if model != "fct_station_availability":
        return _CHECKS[model]
    if stations is None:
        raise ValueError(f"{model} is checked against the station dimension")
    return [*_CHECKS[model], relationship("station_key", stations)]


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks on `models`, keyed by name, without stopping on failure. Returns one row per check."""
    stations = models.get("dim_station")
    return reduce(
        DataFrame.union,
        [
            build_report(name, df, checks_for(name, stations))
            for name, df in models.items()
        ],
    )
