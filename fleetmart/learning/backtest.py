"""Backtesting helpers: train on historical data and evaluate on the most recent days."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, quoted
from fleetmart.sources.locations import materialize
from fleetmart.sources.tables import Table

log = logging.getLogger(__name__)

# Feature quantization steps for linear regression (proportions) and logistic regression (log scale).
VALUE_STEP, PROBABILITY_STEP = 0.02, 0.25

# Just enough L2 regularization for a unique solution under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class BacktestResult:
    """Predictions for the test period, and one row of metrics comparing them with a naive baseline."""

    predictions: DataFrame
    quality: DataFrame

    def record(self, table: Table) -> DataFrame:
        """Write the metrics to `table`, log them, and return the predictions."""
        log.info("%s: %s", table.name, table.replace(self.quality).first().asDict())
        return self.predictions


@dataclass(frozen=True)
class Split:
    """A train/test split, with SQL expressions that select the `features` from either set."""

    training: DataFrame
    test: DataFrame
    features: Mapping[str, str]

    @classmethod
    def stored(
        cls, examples: DataFrame, features: Mapping[str, str], label: str, step: float
    ) -> "Split":
        """Materialize the examples and split them on `is_past`.

        Training rows keep only the label and the features, quantized to the fit's `step` so they compress well.
        """
        quantized = ", ".join(
            f"{_round_to_step(sql, step)} AS {quoted(name)}"
            for name, sql in features.items()
        )
        split_columns = aliased_columns(
            training=f"if(is_past, struct({quantized}, {label}), NULL)",
            test="if(is_past, NULL, struct(*))",
        )
        materialized = materialize(
            examples.select("is_past", *split_columns), "examples", compact=True
        )
        return cls(
            training=materialized.filter("is_past").select("training.*"),
            test=materialized.filter("NOT is_past")
            .select("test.*")
            .select("*", *aliased_columns(**features)),
            features={name: quoted(name) for name in features},
        )


def fit_linear_regression(
    training: DataFrame, features: Mapping[str, str], label: str, fallback: str
) -> str:
    """Fit a linear regression on proportions and return it as SQL, or `fallback` if `training` is empty."""
    bins = _cells(training, features, label, VALUE_STEP)
    if bins.isEmpty():
        return fallback
    estimator = GeneralizedLinearRegression(
        family="gaussian", regParam=_RIDGE_PENALTY, weightCol="examples"
    )
    return _linear_score(estimator.fit(bins), features)


def fit_logistic_regression(
    training: DataFrame, features: Mapping[str, str], label: str
) -> str:
    """Fit a logistic regression on log-scale features and return SQL for the predicted probability.

    Fall back to the Laplace-smoothed positive rate unless both classes are present.
    """
    bins = _cells(training, features, label, PROBABILITY_STEP)
    positive_count, total_count = bins.selectExpr(
        "coalesce(sum(label * examples), 0)", "coalesce(sum(examples), 0)"
    ).first()
    if positive_count in (0, total_count):
        return f"double({(positive_count + 1) / (total_count + 2)!r})"
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, weightCol="examples", tol=1e-2
    )
    return f"1 / (1 + exp(-{_linear_score(estimator.fit(bins), features)}))"


def _cells(
    examples: DataFrame, features: Mapping[str, str], label: str, step: float
) -> DataFrame:
    """Bin examples by their features quantized to `step`, returning each bin's count and mean label.

    All examples are aggregated in one pass. The fit then iterates over bins, whose number barely grows with the data.
    """
    quantized = {
        f"x{index}": _round_to_step(sql, step)
        for index, sql in enumerate(features.values())
    }
    bins = examples.groupBy(*aliased_columns(**quantized)).agg(
        *aliased_columns(label=f"avg(double({label}))", examples="count(*)")
    )
    return materialize(bins, "cells").withColumn(
        "features", array_to_vector(F.array(*quantized))
    )


def _round_to_step(feature: str, step: float) -> str:
    return f"rint(({feature}) / {step}D) * {step}D"


def _linear_score(
    model: GeneralizedLinearRegressionModel, features: Mapping[str, str]
) -> str:
    terms = [
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients, features.values())
    ]
    return f"({model.intercept!r}D + {' + '.join(terms)})"


def evaluate_risk_predictions(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the Brier score of `risk`, that of the best constant baseline, and the ROC AUC.

    The AUC is computed from counts in risk buckets of width 0.001, to avoid sorting the predictions.
    """
    buckets = predictions.groupBy(*aliased_columns(band="floor(risk * 1000)")).agg(
        *aliased_columns(
            positives=f"double(count_if({label}))",
            negatives=f"double(count_if(NOT {label}))",
            squared_error=f"sum(pow(risk - int({label}), 2))",
        )
    )
    ranked = buckets.selectExpr(
        "*", "sum(negatives) OVER (ORDER BY band) - negatives / 2 AS outranked"
    )
    total = "sum(positives + negatives)"
    return ranked.agg(
        *aliased_columns(
            predictions=f"bigint(coalesce({total}, 0))",
            mean_squared_error=f"sum(squared_error) / {total}",
            constant_mean_squared_error=f"sum(positives) * sum(negatives) / pow({total}, 2)",
            area_under_roc="try_divide(sum(positives * outranked), sum(positives) * sum(negatives))",
        )
    )
