"""Sensor inventory, latest readings and fault detection.

A sensor is identified by ``station_id`` and ``entry_id``, as entry ids are not unique across stations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    session_window,
    struct,
    when,
)

from roadflow.functions.times import HOUR, MINUTE, seconds_between
from roadflow.operators.sequences import runs

SENSOR_KEY = ("station_id", "entry_id")

# Sort columns that determine a sensor's latest speed reading.
SPEED_RECENCY_COLUMNS = ("event_ts", "received_at", "value")


def sensor_inventory(readings: DataFrame) -> DataFrame:
    """List each sensor with its most frequent name and unit across all readings, including invalid ones."""
    metadata_counts = (
        readings.dropna(subset=list(SENSOR_KEY))
        .groupBy(*SENSOR_KEY, "sensor_name", "unit")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    grouping_sets = [[*SENSOR_KEY, "sensor_name"], [*SENSOR_KEY, "unit"]]
    by_name_or_unit = metadata_counts.groupingSets(
        grouping_sets, *SENSOR_KEY, "sensor_name", "unit"
    ).agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        grouping("unit").alias("by_name"),
    )

    def most_frequent(col_name: str) -> Column:
        return F.min(when(isnotnull(col_name), struct(-col("n"), col_name)))[
            col_name
        ].alias(col_name)

    return by_name_or_unit.groupBy(*SENSOR_KEY).agg(
        most_frequent("sensor_name"),
        most_frequent("unit"),
        count("sensor_name").alias("name_variants"),
        F.sum(col("n") * col("by_name")).alias("readings"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )


def find_stuck_runs(
    speeds: DataFrame, min_measurements: int = 10, max_gap: int = 10 * MINUTE
) -> DataFrame:
    """Find runs where a sensor reports a constant value for at least ``min_measurements`` event times.

    Resent readings are deduplicated by event time, keeping the maximum value.
    """
    stuck_runs = runs(
        speeds.dropna(subset="entry_id"),
        SENSOR_KEY,
        "event_ts",
        max_gap,
        same=["value"],
        min_length=min_measurements,
        block_seconds=6 * HOUR,
        per_time={"value": F.max},
    )
    return stuck_runs.select(
        *SENSOR_KEY, "first_at", "last_at", "value", col("length").alias("measurements")
    )


def filter_plausible_speeds(
    speeds: DataFrame, max_clock_skew: int = 5 * MINUTE
) -> DataFrame:
    """Keep speeds eligible to be a sensor's latest reading. Far-future timestamps would outrank all valid ones."""
    return speeds.dropna(subset="entry_id").filter(
        seconds_between("received_at", "event_ts") <= max_clock_skew
    )


def sessions(speeds: DataFrame, gap_seconds: int = 3 * MINUTE) -> DataFrame:
    """Group each station's speeds into session windows that close after more than ``gap_seconds`` of inactivity.

    On a stream with a watermark, a session is emitted once the watermark reaches ``silent_at``.
    """
    return (
        speeds.groupBy(
            "station_id", session_window("event_ts", f"{gap_seconds} seconds")
        )
        .agg(F.max("event_ts").alias("last_at"), count("*").alias("readings"))
        .select(
            "station_id",
            col("session_window.start").alias("first_at"),
            "last_at",
            col("session_window.end").alias("silent_at"),
            "readings",
        )
    )
