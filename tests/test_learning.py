"""Backtest the models on held-out days: expected rows, performance against baselines, and no data leakage."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from fleetmart.catalogue import build_standalone_sql
from fleetmart.learning import queries
from fleetmart.learning.backtest import VALUE_STEP, Split, fit_linear_regression
from fleetmart.learning.clusters import cluster_profiles, daily_profiles
from fleetmart.learning.occupancy import forecast_fill, predict_emptying
from fleetmart.learning.outages import predict_faults
from fleetmart.models.star import read_status
from fleetmart.models.status import station_status
from tests.builders import at, make_df, raw_status_row, records, star, values
from tests.comparison import assert_same_table, run_plain_sql
from tests.rough_data import make_messy_status


@pytest.fixture(scope="module")
def status(sample_dir):
    return (
        run_plain_sql(build_standalone_sql("rated_status"), sample_dir)
        .sort_by("captured_at")
        .to_pylist()
    )


def held_out_pairs(status, column):
    """Return the (origin, target) readings of the test set, keyed by station and target hour."""
    latest = {
        (
            row["station_id"],
            row["captured_at"].replace(minute=0, second=0, microsecond=0),
        ): row
        for row in status
    }
    first_hour = max(hour for _, hour in latest) - timedelta(hours=71)
    readings = {
        key: row
        for key, row in latest.items()
        if key[0] is not None and row[column] is not None
    }
    return {
        (station, hour): (origin, row)
        for (station, hour), row in readings.items()
        if hour >= first_hour
        and (origin := readings.get((station, hour - timedelta(hours=3))))
    }


def test_fill_forecast_beats_persistence_baseline(spark, sample_dir, status):
    rows = values(queries.fill_rate_forecast(spark, sample_dir))
    pairs = held_out_pairs(status, "bike_fill_rate")
    assert [row[:4] for row in rows] == sorted(
        (*key, *(row["bike_fill_rate"] for row in pairs[key])) for key in pairs
    )
    origin, actual, predicted = np.array([row[2:] for row in rows]).T
    assert 0 <= predicted.min() <= predicted.max() <= 1
    assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(origin - actual)


def test_empty_risk_beats_best_constant_baseline(spark, sample_dir, status):
    rows = values(queries.empty_risk_model(spark, sample_dir))
    assert [row[:4] for row in rows] == sorted(
        (*key, origin["num_bikes_available"], target["is_empty"])
        for key, (origin, target) in held_out_pairs(status, "is_empty").items()
        if not origin["is_empty"]
    )
    labels, risk = np.array([row[3:] for row in rows], dtype=float).T
    assert 0 <= risk.min() <= risk.max() <= 1
    assert np.mean((risk - labels) ** 2) < 0.8 * labels.var()


def test_outage_risk_ranks_faulty_days_higher_and_reports_auc(
    spark, sample_dir, status
):
    daily_states = defaultdict(list)
    for row in status:
        if row["station_id"] is not None:
            daily_states[row["station_id"], row["captured_at"].date()].append(
                row["is_operational"]
            )
    first_day = max(day for _, day in daily_states) - timedelta(2)
    backtest = predict_faults(read_status(spark, sample_dir))
    rows = values(backtest.predictions)
    assert [row[:3] for row in rows] == sorted(
        (station, day, False in states)
        for (station, day), states in daily_states.items()
        if day >= first_day
        and daily_states.get((station, day - timedelta(1)), [None])[-1]
    )
    positives, negatives = (
        np.array([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.65
    assert values(backtest.quality, "area_under_roc") == [pytest.approx(auc, abs=0.01)]


@pytest.mark.parametrize(
    ("predict", "key", "score", "last_unaffected"),
    [
        (forecast_fill, "target_hour", "predicted_fill", at(194)),
        (predict_emptying, "target_hour", "risk", at(194)),
        (
            lambda raw_df: predict_faults(station_status(raw_df)),
            "target_date",
            "risk",
            at(192).date(),
        ),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, predict, key, score, last_unaffected
):
    rows = make_messy_status(Random(8))
    overrides = {
        "num_bikes_available": 1,
        "num_docks_available": 3,
        "num_bikes_disabled": 9,
        "is_renting": 1,
    }
    modified_rows = [
        row | overrides if row["captured_at"] >= at(192) else row for row in rows
    ]
    before, after = (
        {
            (row["station_id"], row[key]): row[score]
            for row in records(
                predict(make_df(spark, "station_status_raw", raw)).predictions
            )
        }
        for raw in (rows, modified_rows)
    )
    assert all(0 <= value <= 1 for value in before.values())
    changed = {
        row_key[1]
        for row_key in before.keys() & after.keys()
        if abs(before[row_key] - after[row_key]) > 1e-6
    }
    assert last_unaffected in {row_key[1] for row_key in before.keys() & after.keys()}
    assert changed and min(changed) > last_unaffected


def test_predictions_use_fallback_without_training_data(spark):
    models = star(spark, [raw_status_row("new", hour) for hour in (21, 24)])
    assert values(forecast_fill(models.sources.raw).predictions, "predicted_fill") == [
        0.25
    ]
    assert values(predict_emptying(models.sources.raw).predictions, "risk") == [0.5]
    assert values(predict_faults(models.status).predictions, "risk") == [0.5]


def test_forecast_deduplicates_captures_by_precedence(spark):
    duplicates = {
        "load": [
            {"bikes": 5, "loaded": 4},
            {"bikes": 15, "_source_file": "later file"},
        ],
        "file": [{"bikes": 5, "_source_file": "later file"}, {"bikes": 15}],
        "e-bikes": [
            {"docks": 15, "num_ebikes_available": 1},
            {"docks": 45, "last_reported": 2**40},
        ],
        "details": [{"last_reported": None}, {"_rescued_data": "{}"}],
    }
    raw = [
        raw_status_row(station, 3, **overrides)
        for station in duplicates
        for overrides in duplicates[station]
    ]
    origins = [raw_status_row(station, 0) for station in duplicates]
    predictions = forecast_fill(
        make_df(spark, "station_status_raw", origins + raw)
    ).predictions
    assert values(predictions, "station_id", "actual_fill") == [
        (station, 0.25) for station in sorted(duplicates)
    ]


def test_fit_on_materialized_split_matches_direct_fit(spark):
    examples = spark.range(600).selectExpr(
        "id", "id < 500 AS is_past", "id % 97 / 97D AS x", "sqrt(x) AS y"
    )
    features = {"as it is": "x", "squared": "x * x"}
    direct_fit = fit_linear_regression(
        examples.filter("is_past"), features, "y", fallback="0"
    )
    split = Split.stored(examples, features, "y", VALUE_STEP)
    actual = values(
        split.test,
        fit_linear_regression(split.training, split.features, "y", fallback="0"),
    )
    assert actual == pytest.approx(
        values(examples.filter("NOT is_past"), direct_fit), abs=1e-9
    )


def lloyd_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 4, replace=False)
    ]
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_clustering_converges_to_low_cost_and_is_deterministic(
    spark, awkward_spark, sample_dir, status
):
    fill_rates = defaultdict(lambda: defaultdict(list))
    for row in status:
        if row["station_id"] is not None and row["bike_fill_rate"] is not None:
            fill_rates[row["station_id"]][row["captured_at"].hour].append(
                row["bike_fill_rate"]
            )
    complete_stations = sorted(
        station for station, hours in fill_rates.items() if len(hours) == 24
    )
    means = np.array(
        [
            [np.mean(fill_rates[station][hour]) for hour in range(24)]
            for station in complete_stations
        ]
    )
    points = means - means.mean(axis=1, keepdims=True)

    result = queries.station_usage_clusters(spark, sample_dir)
    stations, mean_fill, fill_range, cluster, distance = map(
        np.array, zip(*values(result))
    )
    assert (list(stations), set(cluster)) == (complete_stations, {0, 1, 2, 3})
    assert (mean_fill, fill_range) == (
        pytest.approx(means.mean(axis=1)),
        pytest.approx(np.ptp(means, axis=1)),
    )
    centroids = [points[cluster == cluster_id].mean(axis=0) for cluster_id in range(4)]
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distance == pytest.approx(
        distances[np.arange(len(complete_stations)), cluster]
    )
    assert np.mean(distances.argmin(axis=1) == cluster) >= 0.98
    assert (distance**2).sum() <= 1.05 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )
    assert_same_table(queries.station_usage_clusters(awkward_spark, sample_dir), result)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    peaks = {"a": 3, "b": 3, "c": 9}
    raw = [
        raw_status_row(name, hour, bikes=15 if hour == peaks[name] else 5)
        for name in peaks
        for hour in range(24)
    ]
    clustering = cluster_profiles(
        daily_profiles(star(spark, [*raw, raw_status_row("partial", 0)]).status)
    )
    assert values(clustering.clusters, "stations") == [1, 2]
    assert set(values(clustering.stations, "cluster_id", "distance")) == {
        (0, 0.0),
        (1, 0.0),
    }
