"""Access to a dataset folder, which stores each application table as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.operators.cleaning import speed_readings
from roadflow.operators.window_store import deduplicate_windows
from roadflow.session import new_scratch_path, shuffle_partitions
from roadflow.sources import files
from roadflow.sources.documents import DocumentTable
from roadflow.sources.stores import FolderStore
from roadflow.sources.topics import FolderTopic
from roadflow.streaming.runs import IMMEDIATE_INTERVAL, Run

# Minimum input per task (small, as compressed JSON is slow to parse) and the size at which Spark splits input itself.
_MIN_BYTES_PER_TASK = 128 * 1024
_BYTES_PER_SPLIT = 8 * 1024 * 1024


@dataclass(frozen=True)
class Dataset:
    """Accessors for the tables in a dataset folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path to a table's file or folder."""
        return f"{self.folder}/{table_name}.parquet"

    def polls(self) -> DocumentTable:
        """Return ``sensor_snapshots``, the saved responses containing all sensor values."""
        return DocumentTable(
            self.path("sensor_snapshots"), self.tasks_for("sensor_snapshots")
        )

    def catalogs(self) -> DocumentTable:
        """Return ``station_catalogs``, the saved responses containing the station list."""
        return DocumentTable(
            self.path("station_catalogs"), self.tasks_for("station_catalogs")
        )

    def readings_topic(self) -> FolderTopic:
        """Return the readings topic, backed by ``reading_messages``."""
        return FolderTopic(
            self.path("reading_messages"), self.tasks_for("reading_messages")
        )

    def stations_topic(self) -> FolderTopic:
        """Return the stations topic, backed by ``station_messages``."""
        return FolderTopic(
            self.path("station_messages"), self.tasks_for("station_messages")
        )

    def window_store(self) -> FolderStore:
        """Return the append-only window store, backed by ``stored_windows``."""
        return FolderStore(self.path("stored_windows"))

    def station_store(self) -> FolderStore:
        """Return the append-only station store, backed by ``stored_stations``."""
        return FolderStore(self.path("stored_stations"))

    def requests(self) -> DataFrame:
        """Read the log of map lookups from ``map_requests``."""
        return files.read_parquet(
            self.spark, self.path("map_requests"), schemas.MAP_REQUEST
        )

    def readings(self) -> DataFrame:
        """Read decoded, uncleaned readings from ``sensor_readings``."""
        return files.read_parquet(
            self.spark, self.path("sensor_readings"), schemas.RECEIVED_READING
        )

    def recent_readings(self) -> DataFrame:
        """Read later readings for the same sensors from ``recent_readings``."""
        return files.read_parquet(
            self.spark, self.path("recent_readings"), schemas.RECEIVED_READING
        )

    def reading_stream(self) -> DataFrame:
        """Read ``sensor_readings`` as a streaming DataFrame."""
        return files.stream_parquet(
            self.spark, self.path("sensor_readings"), schemas.RECEIVED_READING
        )

    def speeds(self) -> DataFrame:
        """Return the valid speed readings."""
        return speed_readings(self.readings())

    def stored_windows(self) -> DataFrame:
        """Return all records in the window store, including duplicates."""
        return self.window_store().windows(self.spark)

    def windows(self) -> DataFrame:
        """Return the latest stored record for each window."""
        return deduplicate_windows(self.stored_windows())

    def stations(self) -> DataFrame:
        """Return all records in the station store."""
        return self.station_store().stations(self.spark)

    def run_over(self, table_name: str, backlog: bool = True) -> Run:
        """Create a streaming run over a table, scaling the number of state partitions to the table's size."""
        partitions = max(
            self._cores,
            files.size_in_bytes(self.spark, self.path(table_name)) // _BYTES_PER_SPLIT,
        )
        return Run(
            new_scratch_path(self.spark),
            backlog,
            IMMEDIATE_INTERVAL,
            min(partitions, shuffle_partitions(self.spark)),
        )

    def tasks_for(self, table_name: str) -> int | None:
        """Return the task count for parsing a table's JSON, or None if one task suffices or splits fill all cores."""
        size_bytes = files.size_in_bytes(self.spark, self.path(table_name))
        num_tasks = min(self._cores, size_bytes // _MIN_BYTES_PER_TASK)
        return (
            num_tasks
            if num_tasks > 1 and size_bytes < self._cores * _BYTES_PER_SPLIT
            else None
        )

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism
