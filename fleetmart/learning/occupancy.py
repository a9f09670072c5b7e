"""Forecast each station's fill rate and risk of being empty three hours ahead.

Both models use a seasonal baseline: the station's historical mean by local hour and weekday or weekend.
A regression then learns how much of the current deviation from that baseline persists.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause
from fleetmart.functions.instants import (
    EPOCH,
    HOUR,
    timestamp_literal,
    period_number,
    period_start,
    to_local_time,
)
from fleetmart.learning.backtest import (
    PROBABILITY_STEP,
    VALUE_STEP,
    BacktestResult,
    Split,
    fit_logistic_regression,
    fit_linear_regression,
    evaluate_risk_predictions,
)
from fleetmart.models.status import (
    DETAIL_COLUMN_TYPES,
    LOCAL_ZONE,
    latest_status_per_period,
    with_fill_rate,
)
from fleetmart.operators.latest import max_timestamp
from fleetmart.quality.suite import MAX_DOCKS
from fleetmart.session import use_small_scan_partitions

HORIZON_HOURS = 3
TEST_HOURS = 72

_CLAMPED_FILL_RATE = "least(greatest(bike_fill_rate, 0), 1)"


def forecast_fill(raw: DataFrame) -> BacktestResult:
    """Forecast each station's fill rate for the test period and compare it with a no-change baseline."""
    features = {
        "now": "origin.fill",
        "usual then": "usual_fill",
        "usual now": "origin.usual_fill",
        "usual change from here": "least(greatest(origin.fill + usual_fill - origin.usual_fill, 0), 1)",
    }
    with use_small_scan_partitions(raw.sparkSession):
        readings = (
            _latest_hourly_readings(raw)
            .filter("bike_fill_rate IS NOT NULL")
            .select("*", *aliased_columns(fill=_CLAMPED_FILL_RATE))
        )
        examples = _build_examples(
            readings, habits={"fill": 0.5}, carried=["bike_fill_rate"]
        )
        split = Split.stored(examples, features, "fill", VALUE_STEP)
    forecast = fit_linear_regression(
        split.training, split.features, "fill", fallback="origin.fill"
    )
    predictions = split.test.select(
        "station_id",
        "target_hour",
        *aliased_columns(
            origin_fill="origin.bike_fill_rate",
            actual_fill="bike_fill_rate",
            predicted_fill=f"least(greatest({forecast}, 0D), 1D)",
        ),
    )
    metrics = aliased_columns(
        predictions="count(*)",
        root_mean_squared_error="sqrt(avg(pow(predicted_fill - actual_fill, 2)))",
        no_change_root_mean_squared_error="sqrt(avg(pow(origin_fill - actual_fill, 2)))",
    )
    return BacktestResult(predictions, predictions.agg(*metrics))


def predict_emptying(raw: DataFrame) -> BacktestResult:
    """Predict the probability that a non-empty station is empty three hours later, for the test period."""
    measures = aliased_columns(
        empty="double(is_empty)",
        bikes=f"double(least(greatest(num_bikes_available, 0), {MAX_DOCKS}))",
    )
    features = {
        "bikes now": "log1p(origin.bikes)",
        "usual bikes then": "log1p(usual_bikes)",
        "usual bikes now": "log1p(origin.usual_bikes)",
        "bikes after the usual change": "asinh(origin.bikes + usual_bikes - origin.usual_bikes)",
        "usual odds of being empty then": "ln((usual_empty + 0.01) / (1.01 - usual_empty))",
        "usually empty now": "origin.usual_empty",
    }
    with use_small_scan_partitions(raw.sparkSession):
        readings = (
            _latest_hourly_readings(raw)
            .filter("is_empty IS NOT NULL")
            .select("*", *measures)
        )
        examples = _build_examples(
            readings,
            habits={"empty": 0.05, "bikes": 10},
            carried=["is_empty", "num_bikes_available"],
        )
        at_risk = examples.filter("NOT origin.is_empty")
        split = Split.stored(at_risk, features, "is_empty", PROBABILITY_STEP)
    risk = fit_logistic_regression(split.training, split.features, "is_empty")
    predictions = split.test.select(
        "station_id",
        "target_hour",
        *aliased_columns(
            origin_bikes="origin.num_bikes_available",
            became_empty="is_empty",
            risk=risk,
        ),
    )
    return BacktestResult(
        predictions, evaluate_risk_predictions(predictions, "became_empty")
    )


def _latest_hourly_readings(raw: DataFrame) -> DataFrame:
    """Return the latest row per station and UTC hour, which bounds a station's row count by the time range."""
    latest_hour = period_number(
        timestamp_literal(max_timestamp(raw, "captured_at") or EPOCH), HOUR
    )
    local_time = to_local_time("captured_at", LOCAL_ZONE)
    return with_fill_rate(
        latest_status_per_period(
            raw.drop(*DETAIL_COLUMN_TYPES),
            hour_number=period_number("captured_at", HOUR),
        )
    ).select(
        "*",
        *aliased_columns(
            target_hour=period_start("captured_at", HOUR),
            is_past=f"hour_number <= {latest_hour} - {TEST_HOURS}",
            slot=f"hour({local_time}) + if(weekday({local_time}) < 5, 0, 24)",
        ),
    )


def _build_examples(
    readings: DataFrame, habits: Mapping[str, float], carried: list[str]
) -> DataFrame:
    """Pair each reading with its `origin`, the station's reading one horizon earlier, dropping those without one.

    `habits` maps each measure to its prior for a station with no history. `usual_<measure>` is the
    leave-one-out training mean per station and time slot, shrunk towards the station mean in sparse slots.
    """

    def leave_one_out_mean(measure: str, keys: list[str], prior: str) -> str:
        value = f"if(is_past, {measure}, 0)"
        weight = "int(is_past)"
        return f"(sum({value}) {over_clause(keys)} - {value} + {prior} / 2) / (sum({weight}) {over_clause(keys)} - {weight} + 0.5D)"

    station_key = ["station_id"]
    station_means = {
        f"mean_{name}": leave_one_out_mean(name, station_key, f"{prior}D")
        for name, prior in habits.items()
    }
    slot_means = {
        f"usual_{name}": leave_one_out_mean(
            name, [*station_key, "slot"], f"mean_{name}"
        )
        for name in habits
    }
    origin_window = over_clause(
        station_key,
        "hour_number",
        f"RANGE BETWEEN {HORIZON_HOURS} PRECEDING AND {HORIZON_HOURS} PRECEDING",
    )
    origin = (
        f"first(struct({', '.join([*habits, *slot_means, *carried])})) {origin_window}"
    )
    with_means = readings.select("*", *aliased_columns(**station_means)).select(
        "*", *aliased_columns(**slot_means)
    )
    with_origin = with_means.select(
        "station_id",
        "target_hour",
        "is_past",
        *habits,
        *slot_means,
        *carried,
        *aliased_columns(origin=origin),
    )
    return with_origin.filter("origin IS NOT NULL")
