"""Batch jobs that build and maintain tables of congestion windows, all partitioned by UTC date."""

from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, xxhash64

from roadflow.operators.cleaning import speed_readings
from roadflow.operators.window_store import (
    compacted_windows,
    deduplicate_windows,
    max_window_duration,
    merged_windows,
)
from roadflow.operators.windows import (
    DEFAULT_SETTINGS,
    WINDOW_KEY,
    WindowSettings,
    merge_window_totals,
    compute_congestion_windows,
    compute_window_totals,
)
from roadflow.schemas import WINDOW, WINDOW_WITH_TOTALS
from roadflow.sources.stores import FolderStore
from roadflow.sources.tables import BY_WINDOW_DATE, Table

_EPOCH = datetime.fromtimestamp(0, UTC)


def backfill(
    readings: DataFrame, path: str, settings: WindowSettings = DEFAULT_SETTINGS
) -> Table:
    """Compute and write all windows for the readings, overwriting only the affected date partitions."""
    table = Table(readings.sparkSession, path, WINDOW, BY_WINDOW_DATE)
    with _track_window_length(table, settings.length):
        table.overwrite(compute_congestion_windows(speed_readings(readings), settings))
    return table


def open_refreshed_table(spark: SparkSession, path: str) -> Table:
    """Open the table maintained by ``refresh``. ``refreshed_until`` is the cutoff of a row's last update."""
    return Table(
        spark, path, f"{WINDOW_WITH_TOTALS}, refreshed_until timestamp", BY_WINDOW_DATE
    )


def refresh(
    readings: DataFrame,
    path: str,
    until: datetime | None = None,
    settings: WindowSettings = DEFAULT_SETTINGS,
) -> datetime | None:
    """Incrementally update a window table with the readings received before ``until`` (default: all).

    Only readings received since the last cutoff are read. They are added to each window's stored totals
    however late they arrive, so the result matches a full backfill. The cutoff is committed with the rows
    as the high-water mark, and returned. If readings are still being written, choose a cutoff earlier
    than any that could still be in flight.
    """
    table = open_refreshed_table(readings.sparkSession, path)
    checkpoint = table.progress()
    if not checkpoint and not table.read().isEmpty():
        raise ValueError(
            f"{path} was not built by a refresh, so it is unknown which readings it holds"
        )
    since = datetime.fromisoformat(checkpoint) if checkpoint else None
    received_at = col("received_at")
    new_readings = readings.filter(received_at >= since) if since else readings
    if since and "received_date" in readings.columns:
        new_readings = new_readings.filter(
            col("received_date") >= since.astimezone(UTC).date()
        )
    if until is None:
        (max_received_micros,) = new_readings.agg(
            unix_micros(F.max(received_at))
        ).first()
        until = (
            since
            if max_received_micros is None
            else _EPOCH + timedelta(microseconds=max_received_micros + 1)
        )
    elif until.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    if until is None or (since and until <= since):
        return since
    speeds = speed_readings(new_readings.filter(received_at < until))
    totals = compute_window_totals(speeds, settings).withColumn(
        "refreshed_until", lit(until)
    )
    with _track_window_length(table, settings.length):
        table.merge(
            totals,
            lambda existing, updates: merge_window_totals(
                existing, updates, settings.rule
            ),
            until.isoformat(),
        )
    return until


def compact(stored_windows: DataFrame, path: str) -> Table:
    """Deduplicate a window store into another table, verifying that no window is lost.

    Before the commit, the compacted rows are reconciled against the source by row count and by
    a checksum of their keys.
    """
    key_hash = xxhash64(*WINDOW_KEY).cast("decimal(20, 0)")
    control_totals = F.sum("copies"), F.sum(
        key_hash * col("copies").cast("decimal(17, 0)")
    )
    max_duration, *expected = (
        stored_windows.withColumn("copies", lit(1))
        .agg(max_window_duration(), *control_totals)
        .first()
    )

    def validate_control_totals(written: DataFrame) -> None:
        if (actual := list(written.agg(*control_totals).first())) != expected:
            raise RuntimeError(
                f"the compacted windows stand for {actual[0]} rows, but not for the {expected[0]} stored ones"
            )

    table = Table(
        stored_windows.sparkSession,
        path,
        f"{WINDOW}, copies bigint, conflicting boolean",
        BY_WINDOW_DATE,
    )
    with _track_window_length(table, max_duration):
        table.commit(compacted_windows(stored_windows), check=validate_control_totals)
    return table


def open_merged_table(spark: SparkSession, path: str) -> Table:
    """Open the merged table, which has one row per window and records the ``origin`` of its values."""
    return Table(spark, path, f"{WINDOW}, origin string", BY_WINDOW_DATE)


def init_merged_table(stored_windows: DataFrame, path: str) -> None:
    """Initialise the merged table with the latest record of each window in an append-only store."""
    table = open_merged_table(stored_windows.sparkSession, path)
    with _track_window_length(
        table, stored_windows.agg(max_window_duration()).first()[0]
    ):
        table.overwrite(
            deduplicate_windows(stored_windows).withColumn("origin", lit("kept"))
        )


def upsert_recomputed_windows(
    readings: DataFrame, path: str, settings: WindowSettings = DEFAULT_SETTINGS
) -> None:
    """Upsert the windows computed from the readings into the merged table, rewriting only the affected partitions."""
    table = open_merged_table(readings.sparkSession, path)
    with _track_window_length(table, settings.length):
        table.merge(
            compute_congestion_windows(speed_readings(readings), settings),
            merged_windows,
        )


def _track_window_length(
    table: Table, length: int | None
) -> AbstractContextManager[None]:
    """Track the maximum window length, which lookups need when they read the table as a store."""
    return FolderStore(table.path).taking_windows(table.spark, length)
