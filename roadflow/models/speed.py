"""Forecasts of a station's mean speed in the window that starts five minutes later.

The model predicts the speed change from recent changes. Its weights are shared across all
stations, so it also applies to stations not seen in training.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, sqrt

from roadflow.models.features import SPEED_FEATURES, with_features_and_targets
from roadflow.models.linear import LinearModel, fit_least_squares
from roadflow.operators.cleaning import MAX_VALID_SPEED
from roadflow.session import materialize

HORIZON_MINUTES = 5


def build_speed_examples(windows: DataFrame) -> DataFrame:
    """Return each window's features and its target, ``actual_speed``."""
    target = col(f"speed_in_{HORIZON_MINUTES}").alias("actual_speed")
    return materialize(
        with_features_and_targets(windows, [HORIZON_MINUTES]).select(
            "station_id", "window_start", *SPEED_FEATURES, target
        )
    )


def train_speed_model(
    examples: DataFrame, before: datetime | None = None
) -> LinearModel:
    """Train on the examples whose window and target both start before the ``before`` cutoff, or on all by default."""
    if before:
        examples = examples.filter(
            col("window_start") < before - timedelta(minutes=HORIZON_MINUTES)
        )
    return fit_least_squares(
        examples, SPEED_FEATURES, col("actual_speed") - col("avg_speed")
    )


def predicted_speed(model: LinearModel) -> Column:
    """Return the speed predicted from a window's feature columns, clamped to [0, ``MAX_VALID_SPEED``]."""
    raw_prediction = col("avg_speed") + model.score()
    return least(greatest(raw_prediction, lit(0.0)), lit(MAX_VALID_SPEED)).alias(
        "predicted_speed"
    )


def evaluate_speed_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the root mean squared error of the forecasts and of a no-change baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_speed"), 2)))

    return forecasts.agg(
        count("actual_speed").alias("targets"),
        rmse("predicted_speed").alias("model_error"),
        rmse("avg_speed").alias("no_change_error"),
    )
