"""Streaming jobs that maintain the latest row per station or sensor in a plain Parquet table.

A stateful aggregation emits the rows each batch changes, which are upserted immediately. Both steps keep the
greatest row per key under a fixed ordering. The result is therefore independent of arrival order and batch
boundaries, and neither a replayed batch nor a new checkpoint can overwrite a row with stale data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.cleaning import speed_readings
from roadflow.operators.maps import with_color
from roadflow.operators.records import decode_records
from roadflow.operators.sensors import (
    SENSOR_KEY,
    SPEED_RECENCY_COLUMNS,
    filter_plausible_speeds,
)
from roadflow.operators.sequences import max_per_key, latest_per_key
from roadflow.operators.stations import (
    filter_valid_stations,
    with_position,
    with_sequence,
)
from roadflow.operators.windows import DEFAULT_SETTINGS, WindowSettings
from roadflow.schemas import STATION, WINDOW, column_names
from roadflow.sources.stores import Store
from roadflow.sources.tables import HashPartitioning, Table
from roadflow.sources.topics import StartPosition, Topic
from roadflow.streaming.consumers import stream_congestion_windows
from roadflow.streaming.runs import Run

CURRENT_STATION = (
    f"{STATION}, updated_at timestamp, from_topic boolean, sequence bigint"
)
SENSOR_VALUE = "station_id bigint, entry_id bigint, event_ts timestamp, value double, received_at timestamp"
LIVE_MARKER = f"{WINDOW}, longitude double, latitude double, color string"

_BY_STATION = HashPartitioning("station_id")
_RECENCY_COLUMNS = ("updated_at", "from_topic", "sequence")


def station_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``track_stations``."""
    return Table(spark, path, CURRENT_STATION, _BY_STATION)


def sensor_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``track_sensor_values``."""
    return Table(spark, path, SENSOR_VALUE, _BY_STATION)


def marker_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``track_live_map``."""
    return Table(spark, path, LIVE_MARKER, _BY_STATION)


@dataclass(frozen=True)
class CurrentStations:
    """Adapter exposing the ``track_stations`` table as a station store. Unlike the store, it does not grow over time."""

    path: str

    def stations(self, spark: SparkSession) -> DataFrame:
        """Return one record per station."""
        rows = station_table(spark, self.path).read()
        return rows.select(
            lit(0).alias("record_id"),
            col("updated_at").alias("stored_at"),
            *column_names(STATION),
        )


def _to_station_updates(
    records: DataFrame, time_column: str, from_topic: bool
) -> DataFrame:
    recency_columns = {"updated_at": col(time_column), "from_topic": lit(from_topic)}
    return (
        with_sequence(filter_valid_stations(records))
        .withColumns(recency_columns)
        .select(*column_names(CURRENT_STATION))
    )


def _upsert_stations(path: str, updates: DataFrame) -> None:
    station_table(updates.sparkSession, path).upsert(
        updates, ["station_id"], _RECENCY_COLUMNS
    )


def seed_current_stations(spark: SparkSession, store: Store, table_path: str) -> None:
    """Upsert the records from a station store into the current stations table."""
    _upsert_stations(
        table_path,
        _to_station_updates(store.stations(spark), "stored_at", from_topic=False),
    )


def track_stations(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    run: Run,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Maintain the latest valid record per station. On timestamp ties, messages take precedence over store records."""
    records = decode_records(topic.subscribe(spark, start, run.checkpoint), STATION)
    latest_stations = max_per_key(
        _to_station_updates(records, "published_at", from_topic=True),
        ["station_id"],
        _RECENCY_COLUMNS,
    )
    return run.with_state(
        latest_stations, lambda updates, _: _upsert_stations(table_path, updates)
    )


def track_sensor_values(
    readings: DataFrame, table_path: str, run: Run
) -> StreamingQuery:
    """Maintain the latest valid speed per sensor from a stream of readings."""

    def upsert_batch(updates: DataFrame, _: int) -> None:
        sensor_table(updates.sparkSession, table_path).upsert(
            updates, SENSOR_KEY, SPEED_RECENCY_COLUMNS
        )

    speeds = filter_plausible_speeds(speed_readings(readings)).select(
        *column_names(SENSOR_VALUE)
    )
    return run.with_state(
        max_per_key(speeds, SENSOR_KEY, SPEED_RECENCY_COLUMNS), upsert_batch
    )


def track_live_map(
    spark: SparkSession,
    topic: Topic,
    station_store: Store | CurrentStations,
    table_path: str,
    run: Run,
    start: StartPosition = "latest",
    settings: WindowSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain the latest closed window per station, with its colour and the station's position when it closed."""

    def upsert_batch(closed_windows: DataFrame, _: int) -> None:
        batch_spark = closed_windows.sparkSession
        latest_windows = latest_per_key(
            closed_windows, ["station_id"], ["window_start"]
        )
        markers = with_color(
            with_position(latest_windows, station_store.stations(batch_spark))
        )
        marker_table(batch_spark, table_path).upsert(
            markers, ["station_id"], ["window_start"]
        )

    return run.with_state(
        stream_congestion_windows(spark, topic, run, start, settings),
        upsert_batch,
        "append",
    )
