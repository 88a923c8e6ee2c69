"""Consumers that write the two topics to the append-only stores and the readings archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.cleaning import decode_valid_speeds
from roadflow.operators.records import decode_records
from roadflow.operators.windows import (
    DEFAULT_SETTINGS,
    WindowSettings,
    compute_finalized_windows,
)
from roadflow.schemas import MESSAGE, POLL_POSITION, READING, STATION, column_names
from roadflow.sources.archive import archive_sink
from roadflow.sources.files import parquet_sink
from roadflow.sources.stores import Store
from roadflow.sources.topics import FolderTopic, StartPosition, Topic
from roadflow.streaming.runs import Run

DELIVERED_READING = (
    f"{POLL_POSITION}, message_id bigint, published_at timestamp, {READING}"
)


def stream_congestion_windows(
    spark: SparkSession,
    topic: Topic,
    run: Run,
    start: StartPosition,
    settings: WindowSettings,
) -> DataFrame:
    """Stream congestion windows from the readings topic as they close."""
    return compute_finalized_windows(
        decode_valid_speeds(topic.subscribe(spark, start, run.checkpoint)), settings
    )


def store_congestion(
    spark: SparkSession,
    topic: Topic,
    store: Store,
    run: Run,
    start: StartPosition = "latest",
    settings: WindowSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append each closed, labelled window from the readings topic to the window store.

    Malformed payloads and invalid readings are dropped and cannot advance the watermark.
    """
    windows = stream_congestion_windows(spark, topic, run, start, settings)
    return run.start(store.window_sink(windows, run.checkpoint, settings.length))


def store_stations(
    spark: SparkSession,
    topic: Topic,
    store: Store,
    run: Run,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Append every message from the stations topic to the station store, writing malformed ones as nulls.

    Stations are published only when a collector starts, so a new run reads from the earliest position.
    """
    return run.start(
        store.station_sink(
            decode_records(topic.subscribe(spark, start, run.checkpoint), STATION)
        )
    )


def archive_readings(
    spark: SparkSession,
    topic: Topic,
    archive_path: str,
    run: Run,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Append every message from the readings topic, decoded but not cleaned, to a date-partitioned table."""
    return run.start(
        archive_sink(
            decode_records(topic.subscribe(spark, start, run.checkpoint), READING),
            archive_path,
        )
    )


def deliver_readings(
    spark: SparkSession,
    topic: FolderTopic,
    table_path: str,
    run: Run,
    start: StartPosition = "latest",
) -> StreamingQuery:
    """Append each received record to the subscriber's table exactly once, with its message ID and poll position."""
    messages = topic.subscribe(
        spark, start, run.checkpoint, f"{MESSAGE}, {POLL_POSITION}"
    )
    return run.start(
        parquet_sink(
            decode_records(messages, READING).select(*column_names(DELIVERED_READING)),
            table_path,
        )
    )
