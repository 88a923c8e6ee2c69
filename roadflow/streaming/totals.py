"""Streaming aggregations that have no watermark by default, so late data is not dropped.

Running totals are kept in Spark's state store. After each micro-batch, changed rows are upserted into a plain
Parquet table partitioned by hour. Rows hold totals rather than deltas, so retrying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.cleaning import decode_valid_speeds
from roadflow.operators.feed_quality import (
    HEALTH_COUNTS,
    aggregate_health_per_minute,
    compute_message_health,
)
from roadflow.operators.windows import (
    DEFAULT_SETTINGS,
    WINDOW_KEY,
    WindowSettings,
    compute_provisional_windows,
)
from roadflow.schemas import WINDOW
from roadflow.sources.tables import TimePartitioning, Table, cached
from roadflow.sources.topics import StartPosition, Topic
from roadflow.streaming.runs import Run

_HEALTH = "minute_start timestamp, " + ", ".join(
    f"{name} bigint" for name in HEALTH_COUNTS
)
_BY_HOUR = TimePartitioning("hour", "minute_start", hourly=True)


def provisional_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``publish_provisional_windows``."""
    return Table(
        spark,
        path,
        WINDOW,
        TimePartitioning("window_hour", "window_start", hourly=True),
    )


def publish_provisional_windows(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    run: Run,
    start_position: StartPosition = "latest",
    settings: WindowSettings = DEFAULT_SETTINGS,
    horizon: int | None = None,
) -> StreamingQuery:
    """Publish each window on its first reading and update it as more readings arrive.

    The state has one row per window. ``horizon`` is an optional watermark delay in seconds: windows that ended that
    long before the latest reading are finalized and evicted from state, and further readings for them count as late.
    """
    windows_df = compute_provisional_windows(
        decode_valid_speeds(topic.subscribe(spark, start_position, run.checkpoint)),
        settings,
        horizon,
    )
    return run.with_state(
        windows_df,
        lambda batch_df, _: provisional_table(batch_df.sparkSession, table_path).upsert(
            batch_df, WINDOW_KEY
        ),
    )


def health_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``monitor_feed``."""
    return Table(spark, path, f"{_HEALTH}, stations bigint", _BY_HOUR)


def monitor_feed(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    run: Run,
    start_position: StartPosition = "earliest",
    horizon: int | None = None,
) -> StreamingQuery:
    """Maintain counts of total, malformed, valid and stale messages, and of distinct stations, per arrival minute.

    Distinct counts are not additive, so counts are also stored per station and minute in ``<table_path>.stations``.
    ``horizon`` is an optional watermark delay in seconds; minutes that end before the watermark are evicted from state.
    """
    messages_df = topic.subscribe(spark, start_position, run.checkpoint).select(
        "published_at", "message_value"
    )
    if horizon is not None:
        messages_df = messages_df.withWatermark("published_at", f"{horizon} seconds")

    def upsert_batch(counts_df: DataFrame, _: int) -> None:
        station_table = Table(
            counts_df.sparkSession,
            f"{table_path}.stations",
            f"{_HEALTH}, station_id bigint",
            _BY_HOUR,
        )
        with cached(counts_df):
            affected_partitions = station_table.partitions_of(counts_df)
            station_table.upsert(counts_df, ["minute_start", "station_id"])
        health_table(counts_df.sparkSession, table_path).overwrite(
            aggregate_health_per_minute(
                station_table.read_partitions(affected_partitions)
            )
        )

    return run.with_state(compute_message_health(messages_df), upsert_batch)
