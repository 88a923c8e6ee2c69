"""Approximate aggregation and ML queries, whose results have a tolerance rather than an exact value."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs import learning
from roadflow.jobs.readings import write_activity_sketches
from roadflow.operators import sketches
from roadflow.plans.dataset import Dataset
from roadflow.session import new_scratch_path
from roadflow.streaming.forecasts import forecast_closed_windows, forecast_table
from roadflow.streaming.runs import await_queries

# Train/test split: models train on windows before this time and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 10, 25, tzinfo=UTC)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily speed percentiles per station and for the whole network.

    Network-wide rows have a null station. The relative rank error is below 1%.
    """
    return sketches.estimate_speed_percentiles(Dataset(spark, data_dir).speeds())


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct station, sensor and measurement counts.

    Returns one row per hour, one per day and a grand total. The daily and total counts are computed
    from the sketches alone.
    """
    return sketches.estimate_distinct_counts(
        write_activity_sketches(
            Dataset(spark, data_dir).readings(), new_scratch_path(spark)
        ).read()
    )


def approx_dominant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter stations, which cause hot keys on the topic.

    Includes every station with at least 2% of a day's readings and none with less than 1%.
    """
    return sketches.find_heavy_hitter_stations(Dataset(spark, data_dir).readings())


def speed_forecast(
    spark: SparkSession, data_dir: str, split_at: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast the speed five minutes ahead for each holdout window.

    The model is trained on windows before ``split_at``. ``actual_speed`` is the observed value, if
    available.
    """
    return learning.forecast_speeds(
        Dataset(spark, data_dir).windows(), new_scratch_path(spark), split_at
    )


def jam_forecast(
    spark: SparkSession, data_dir: str, split_at: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast the jam probability ten minutes ahead for each holdout window.

    The model is trained on windows before ``split_at``. ``jammed_later`` is the observed outcome, if
    available.
    """
    return learning.forecast_jams(
        Dataset(spark, data_dir).windows(), new_scratch_path(spark), split_at
    ).drop("horizon_minutes")


def network_jam_forecast(
    spark: SparkSession, data_dir: str, split_at: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast jams 10, 20 and 30 minutes ahead from the recent history of each station and its neighbours.

    Returns one row per holdout window and horizon, with the jam ``probability`` and the observed outcome.
    """
    dataset = Dataset(spark, data_dir)
    return learning.forecast_jams(
        dataset.windows(),
        new_scratch_path(spark),
        split_at,
        (10, 20, 30),
        dataset.stations(),
    )


def stream_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a speed model on the window store, then score each window from the topic as it closes.

    Returns one row per closed window, with the predicted speed for the window starting five minutes later.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark)
    learning.train_and_save_speed_model(dataset.windows(), output_dir)
    model_path = learning.speed_model_path(output_dir)
    run = dataset.run_over("reading_messages")
    await_queries(
        forecast_closed_windows(
            spark,
            dataset.readings_topic(),
            model_path,
            f"{output_dir}/table",
            run,
            "earliest",
        )
    )
    return (
        forecast_table(spark, f"{output_dir}/table")
        .read()
        .drop("window_end", "congestion_state")
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by morning speed, afternoon speed and jam rate.

    Returns one row per station. Cluster 0 has the lowest jam rate. The centroids are written to a table.
    """
    return learning.cluster_stations(
        Dataset(spark, data_dir).windows(), new_scratch_path(spark)
    )
