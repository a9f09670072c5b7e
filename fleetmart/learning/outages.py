"""Predict next-day service faults at operational stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, over_clause
from fleetmart.functions.instants import utc_date
from fleetmart.learning.backtest import (
    BacktestResult,
    fit_logistic_regression,
    evaluate_risk_predictions,
)
from fleetmart.models.status import drop_null_station_ids
from fleetmart.sources.locations import materialize

TEST_DAYS = 3

_FEATURES = {
    "share of earlier days with a fault": "ln((eve.fault_days + 0.3) / (eve.days + 3))",
    "fault on the day before": "int(eve.had_fault)",
    "disabled bikes at the end of the day before": "log1p(eve.last_bikes_disabled)",
    "disabled bikes through the day before": "log1p(eve.bikes_disabled)",
    "disabled bikes as a rule": "log1p(eve.usual_bikes_disabled)",
    "disabled docks through the day before": "log1p(eve.docks_disabled)",
}


def predict_faults(status: DataFrame) -> BacktestResult:
    """Predict fault risk on the last `TEST_DAYS` dates for stations that ended the previous day in service."""
    bikes_disabled = "greatest(num_bikes_disabled, 0)"
    docks_disabled = "greatest(num_docks_disabled, 0)"
    by_day = drop_null_station_ids(status).groupBy(
        "station_id", *aliased_columns(target_date=utc_date("captured_at"))
    )
    daily_stats = by_day.agg(
        *aliased_columns(
            had_fault="count_if(NOT is_operational) > 0",
            ends_in_service="max_by(is_operational, captured_at)",
            last_bikes_disabled=f"max_by({bikes_disabled}, captured_at)",
            bikes_disabled=f"avg({bikes_disabled})",
            docks_disabled=f"avg({docks_disabled})",
        )
    )
    station_window = over_clause(["station_id"], "target_date")
    running_stats = daily_stats.select(
        "*",
        *aliased_columns(
            days=f"count(*) {station_window}",
            fault_days=f"count_if(had_fault) {station_window}",
            usual_bikes_disabled=f"avg(bikes_disabled) {station_window}",
        ),
    )
    previous_day = aliased_columns(
        eve=f"lag(struct(* EXCEPT (station_id))) {station_window}"
    )
    lagged = materialize(
        running_stats.select("station_id", "target_date", "had_fault", *previous_day),
        "examples",
    )
    with_last_date = lagged.withColumn(
        "last_date", lagged.select(F.max("target_date")).scalar()
    )
    examples = with_last_date.filter(
        "eve.ends_in_service AND eve.target_date = target_date - 1"
    )
    is_training = f"target_date <= last_date - {TEST_DAYS}"
    risk = fit_logistic_regression(examples.filter(is_training), _FEATURES, "had_fault")
    predictions = examples.filter(f"NOT ({is_training})").select(
        "station_id", "target_date", "had_fault", *aliased_columns(risk=risk)
    )
    return BacktestResult(
        predictions, evaluate_risk_predictions(predictions, "had_fault")
    )
