"""Batch jobs that train a model, save it to a folder and evaluate the saved model on later windows.

Input windows must be deduplicated. Forecast jobs write their error metrics to ``report.json`` in the folder.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, struct, to_json

from roadflow.models.clusters import (
    PATTERN_FEATURES,
    fit_centroids,
    station_patterns,
    with_cluster,
)
from roadflow.models.features import JAM_FEATURES
from roadflow.models.jams import (
    NEIGHBOUR_FEATURES,
    JamModel,
    evaluate_jam_forecasts,
    build_jam_examples,
    with_neighbour_features,
)
from roadflow.models.linear import LinearModel
from roadflow.models.speed import (
    predicted_speed,
    evaluate_speed_forecasts,
    build_speed_examples,
    train_speed_model,
)
from roadflow.session import materialize, stash, materialize_result
from roadflow.sources import files
from roadflow.sources.tables import Table

log = logging.getLogger(__name__)

_CENTROID_SCHEMA = ", ".join(
    ["cluster int", *(f"{name} double" for name in PATTERN_FEATURES)]
)


def _report_errors(metrics: DataFrame, folder: str) -> None:
    """Save and log the forecast error metrics, one row per horizon."""
    lines = "".join(
        f"{line}\n" for (line,) in metrics.select(to_json(struct("*"))).collect()
    )
    files.write_note(metrics.sparkSession, f"{folder}/report.json", lines)
    log.info("forecast errors on held-out windows: %s", lines.strip())


def speed_model_path(folder: str) -> str:
    """Return the path of the speed model within a model folder."""
    return f"{folder}/speed.json"


def train_and_save_speed_model(windows: DataFrame, folder: str) -> None:
    """Train the speed model on all windows and save it for streaming inference."""
    train_speed_model(build_speed_examples(windows)).save(
        windows.sparkSession, speed_model_path(folder)
    )


def forecast_speeds(windows: DataFrame, folder: str, split_at: datetime) -> DataFrame:
    """Train on the windows before ``split_at`` and forecast the speed for each held-out window."""
    spark = windows.sparkSession
    examples = build_speed_examples(windows)
    train_speed_model(examples, before=split_at).save(spark, speed_model_path(folder))
    model = LinearModel.load(spark, speed_model_path(folder))
    forecasts = examples.filter(col("window_start") >= split_at).select(
        "station_id",
        "window_start",
        "avg_speed",
        "actual_speed",
        predicted_speed(model),
    )
    _report_errors(evaluate_speed_forecasts(forecasts), folder)
    return forecasts


def forecast_jams(
    windows: DataFrame,
    folder: str,
    split_at: datetime,
    horizons: Sequence[int] = (10,),
    stations: DataFrame | None = None,
) -> DataFrame:
    """Train on the windows before ``split_at`` and forecast jams ``horizons`` minutes ahead for the rest.

    If ``stations`` is given, the model also uses features of neighbouring stations, which capture jams
    propagating along the road. The intermediate features of the full history are deleted after forecasting.
    """
    spark = windows.sparkSession

    def train_and_predict() -> DataFrame:
        examples = build_jam_examples(windows, horizons)
        features = JAM_FEATURES
        if stations is not None:
            examples = with_neighbour_features(examples, stations)
            features = JAM_FEATURES + NEIGHBOUR_FEATURES
        examples = stash(examples)
        JamModel.train(examples, features, horizons, before=split_at).save(folder)
        return JamModel.load(spark, folder, horizons).predict(
            examples.filter(col("window_start") >= split_at)
        )

    forecasts = materialize_result(spark, train_and_predict)
    _report_errors(evaluate_jam_forecasts(forecasts), folder)
    return forecasts


def cluster_stations(
    windows: DataFrame, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster stations by congestion pattern and write the centroids to the ``centres`` table."""
    spark = windows.sparkSession
    patterns = materialize(station_patterns(windows))
    centroids = fit_centroids(patterns, num_clusters)
    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    centroid_rows = spark.range(1, numPartitions=1).select(
        posexplode(centroid_array).alias("cluster", "centre")
    )
    feature_cols = (
        col("centre")[i].alias(name) for i, name in enumerate(PATTERN_FEATURES)
    )
    Table(spark, f"{folder}/centres", _CENTROID_SCHEMA).overwrite(
        centroid_rows.select("cluster", *feature_cols)
    )
    return with_cluster(patterns, centroids)
