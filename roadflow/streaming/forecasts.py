"""Streaming speed forecasts for closed windows from the readings topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import add_seconds
from roadflow.models.features import LOOKBACK, with_features_and_targets
from roadflow.models.linear import LinearModel
from roadflow.models.speed import predicted_speed
from roadflow.operators.windows import DEFAULT_SETTINGS, WINDOW_COLUMNS, WINDOW_KEY
from roadflow.schemas import WINDOW
from roadflow.sources.tables import TimePartitioning, Table, cached
from roadflow.sources.topics import StartPosition, Topic
from roadflow.streaming.consumers import stream_congestion_windows
from roadflow.streaming.runs import Run


def forecast_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``forecast_closed_windows`` appends to."""
    by_hour = TimePartitioning(
        "window_hour", "window_start", hourly=True, in_order=True
    )
    return Table(spark, path, f"{WINDOW}, predicted_speed double", by_hour)


def forecast_closed_windows(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    table_path: str,
    run: Run,
    start: StartPosition = "latest",
) -> StreamingQuery:
    """Append each closed window to a table, with a saved model's five-minute-ahead forecast.

    Windows close in order, so the history needed for lag features is either in the batch or in the
    table's most recent hourly partitions. Windows already in the table are skipped.
    """
    model = LinearModel.load(spark, model_path)

    def process_batch(closed_windows: DataFrame, _: int) -> None:
        forecasts = forecast_table(closed_windows.sparkSession, table_path)
        with cached(closed_windows):
            lookback_bounds = explode(
                array("window_start", add_seconds("window_start", -LOOKBACK))
            ).alias("window_start")
            partitions = forecasts.partitions_of(closed_windows.select(lookback_bounds))
            if not partitions:
                return
            existing_windows = forecasts.read_partitions(partitions).select(
                *WINDOW_COLUMNS
            )
            new_windows = closed_windows.join(
                existing_windows, list(WINDOW_KEY), "left_anti"
            )
            features = with_features_and_targets(
                existing_windows.unionByName(new_windows)
            ).join(existing_windows, list(WINDOW_KEY), "left_anti")
            forecasts.append(features.select("*", predicted_speed(model)))

    return run.for_each_batch(
        stream_congestion_windows(spark, topic, run, start, DEFAULT_SETTINGS),
        process_batch,
    )
