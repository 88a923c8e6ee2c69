"""Streaming queries that maintain tables alongside the main job."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.windows import WINDOW_COLUMNS
from roadflow.plans.dataset import Dataset
from roadflow.schemas import STORED_WINDOW
from roadflow.session import new_scratch_path
from roadflow.sources.files import stream_parquet
from roadflow.sources.tables import Table
from roadflow.sources.topics import FolderTopic
from roadflow.streaming import alerts, current, readings, totals
from roadflow.streaming.replay import assign_batches_by_midpoint, replay
from roadflow.streaming.runs import await_queries


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate speed measurements repeated by polls and retries.

    The deduplication key is station, sensor, event time and value.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    await_queries(
        readings.deduplicate_measurements(
            dataset.reading_stream(), table_path, dataset.run_over("sensor_readings")
        )
    )
    return readings.measurement_table(spark, table_path).read()


def stream_provisional_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and update provisional results for open windows, replaying the topic in two batches.

    The final table contains every window, including the latest, and counts all late-arriving
    readings.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    messages = dataset.readings_topic().read(spark)
    run = dataset.run_over("reading_messages", backlog=False)
    replay(
        messages,
        assign_batches_by_midpoint(messages, "published_at"),
        lambda input_dir: totals.publish_provisional_windows(
            spark, FolderTopic(input_dir), table_path, run, "earliest"
        ),
    )
    return totals.provisional_table(spark, table_path).read().select(*WINDOW_COLUMNS)


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's latest closed window, position and colour directly from the topic.

    Returns one row per station. A station that stops reporting retains its last window.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    run = dataset.run_over("reading_messages")
    await_queries(
        current.track_live_map(
            spark,
            dataset.readings_topic(),
            dataset.station_store(),
            table_path,
            run,
            "earliest",
        )
    )
    return current.marker_table(spark, table_path).read()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a jam starts or clears, replaying the window store in two batches.

    A state change requires three consecutive windows, so alerts for a borderline station do not flap.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    stored_windows = dataset.stored_windows()
    run = dataset.run_over("stored_windows", backlog=False)
    replay(
        stored_windows,
        assign_batches_by_midpoint(stored_windows, "window_start"),
        lambda input_dir: alerts.write_jam_alerts(
            stream_parquet(spark, input_dir, STORED_WINDOW), table_path, run
        ),
    )
    return Table(spark, table_path, alerts.JAM_ALERT).read()


def stream_latest_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid speed for each sensor, regardless of arrival order.

    Readings timestamped more than five minutes after arrival are ignored, as they would block later updates.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    await_queries(
        current.track_sensor_values(
            dataset.reading_stream(), table_path, dataset.run_over("sensor_readings")
        )
    )
    return current.sensor_table(spark, table_path).read()


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station that has sent no valid speed for three minutes, with its expired session.

    Returns one row per session, emitted once the watermark passes its ``silent_at``.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    await_queries(
        alerts.write_silence_alerts(
            dataset.reading_stream(), table_path, dataset.run_over("sensor_readings")
        )
    )
    return Table(spark, table_path, alerts.SILENCE_ALERT).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, malformed, valid and stale messages per minute on the readings topic.

    A valid reading is ``stale`` if it was more than two minutes old when it was published.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark)
    await_queries(
        totals.monitor_feed(
            spark,
            dataset.readings_topic(),
            output_dir,
            dataset.run_over("reading_messages"),
        )
    )
    return totals.health_table(spark, output_dir).read()


def stream_readings_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each speed reading with its station's position, using an as-of join of the two topics.

    Returns one row per valid message. The position is null if none had been published for the station yet.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    run = dataset.run_over("reading_messages")
    await_queries(
        readings.enrich_readings_with_location(
            spark, dataset.readings_topic(), dataset.stations_topic(), table_path, run
        )
    )
    return Table(spark, table_path, readings.LOCATED_READING).read()
