"""Append-only window and station stores, backed by a Parquet directory or a MongoDB collection.

Both backends return ``STORED_WINDOW`` and ``STORED_STATION`` rows, regardless of their storage layout.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    current_timestamp,
    pmod,
    regexp_extract,
    shiftleft,
    struct,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from roadflow.functions.times import DAY
from roadflow.schemas import (
    STATION,
    STORED_STATION,
    STORED_WINDOW,
    WINDOW,
    column_names,
)
from roadflow.sources import files, shares
from roadflow.sources.tables import BY_WINDOW_DATE

_WINDOW_SECONDS_FILE = "_window_seconds"
_EPOCH = date(1970, 1, 1).toordinal()
_STATION_DOCUMENT = f"_id string, {STATION}, message_id bigint"
_WINDOW_DOCUMENT = (
    "_id string, window struct<start timestamp, end timestamp>, station_id bigint, "
    "vehicle_count bigint, avg_speed double, congestion_state string"
)


@dataclass(frozen=True)
class FolderStore:
    """A store backed by a Parquet file or directory. Streams append each row exactly once."""

    path: str

    def windows(
        self, spark: SparkSession, days: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the stored windows, or at least those overlapping ``days`` (UTC epoch days) if given.

        Partitions are pruned to the dates on which an overlapping window could start, based on the store's
        recorded maximum window duration. If none is recorded, all earlier dates are included.
        """
        paths = [self.path] if days is None else self._folders(spark, sorted(days))
        df = (
            spark.read.schema(STORED_WINDOW)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        # Tables written by batch jobs have one row per window and need no record IDs.
        return df.select(
            zeroifnull("record_id").alias("record_id"), *column_names(WINDOW)
        )

    def stations(self, spark: SparkSession) -> DataFrame:
        """Return the stored station records."""
        return files.read_parquet(
            spark, self.path, f"{STORED_STATION}, message_id bigint"
        )

    def window_sink(
        self, windows_df: DataFrame, checkpoint: str, duration: int | None = None
    ) -> DataStreamWriter:
        """Return a stream writer that appends windows of at most ``duration`` seconds, partitioned by date.

        Each row's record ID is its micro-batch timestamp.
        """
        record_id = unix_micros(current_timestamp()).alias("record_id")
        df = windows_df.select(record_id, *column_names(WINDOW), BY_WINDOW_DATE.value())
        with self.taking_windows(windows_df.sparkSession, duration):
            return shares.sink(df, self.path, BY_WINDOW_DATE.name, checkpoint)

    def append_windows(
        self, windows_df: DataFrame, batch_key: str, duration: int | None = None
    ) -> None:
        """Append windows that already have record IDs, e.g. from another store. Idempotent per ``batch_key``."""
        df = windows_df.select(*column_names(STORED_WINDOW), BY_WINDOW_DATE.value())
        with self.taking_windows(windows_df.sparkSession, duration):
            shares.mark_append_only(windows_df.sparkSession, self.path)
            shares.append(df, self.path, BY_WINDOW_DATE.name, batch_key)

    def station_sink(self, stations_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends stations. Insertion order is ``published_at``, then ``message_id``."""
        metadata_cols = unix_micros("published_at").alias("record_id"), col(
            "published_at"
        ).alias("stored_at")
        return files.parquet_sink(
            stations_df.select(*metadata_cols, *column_names(STATION), "message_id"),
            self.path,
        )

    @contextmanager
    def taking_windows(
        self, spark: SparkSession, duration: int | None
    ) -> Iterator[None]:
        """Maintain the recorded maximum duration while appending windows of up to ``duration`` seconds, if known."""
        metadata_path = f"{self.path}/{_WINDOW_SECONDS_FILE}"
        max_duration = self.longest(spark)
        is_new_store = max_duration is None and not self.dates(spark)
        if max_duration is not None and (duration is None or duration > max_duration):
            files.write_note(spark, metadata_path, str(duration or ""))
        yield
        if is_new_store and duration:
            files.write_note(spark, metadata_path, str(duration))

    def longest(self, spark: SparkSession) -> int | None:
        """Return the maximum window duration in seconds, or None if writers have not recorded it."""
        text = files.read_metadata_file(spark, f"{self.path}/{_WINDOW_SECONDS_FILE}")
        return int(text) if text else None

    def dates(self, spark: SparkSession) -> list[date]:
        """List the partition dates, excluding those outside the years 1 to 9999."""
        prefix = f"{BY_WINDOW_DATE.name}="
        dir_names = (
            files.list_subfolders(spark, self.path)
            if files.exists(spark, self.path)
            else []
        )
        partition_values = sorted(
            name.removeprefix(prefix) for name in dir_names if name.startswith(prefix)
        )
        return [
            date.fromisoformat(value)
            for value in partition_values
            if "0001" <= value[:4] <= "9999"
        ]

    def _folders(self, spark: SparkSession, sorted_days: list[int]) -> list[str]:
        """Return the paths whose windows may overlap ``sorted_days``. A commit log requires reading the root path."""
        dates = self.dates(spark)
        if not dates or files.has_commit_log(spark, self.path):
            return [self.path]
        max_duration = self.longest(spark)
        span_days = float("inf") if max_duration is None else -(-max_duration // DAY)
        matching_dates = (
            day
            for day in dates
            if _any_day_in_range(day.toordinal() - _EPOCH, span_days, sorted_days)
        )
        return [f"{self.path}/{BY_WINDOW_DATE.name}={day}" for day in matching_dates]


def _any_day_in_range(start: int, span_days: float, sorted_days: list[int]) -> bool:
    """Return whether any of ``sorted_days`` falls within ``[start, start + span_days]``."""
    index = bisect_left(sorted_days, start)
    return index < len(sorted_days) and sorted_days[index] - start <= span_days


@dataclass(frozen=True)
class MongoStore:
    """A store backed by a MongoDB collection. Requires the ``mongo-spark-connector_2.13`` package.

    A document's ``_id`` combines its timestamp and key, and is stable across batch replays. Writes upsert on
    ``_id``, so each row is stored once. Documents with MongoDB-generated ObjectIds can also be read.
    """

    uri: str
    database: str
    collection: str

    def windows(
        self, spark: SparkSession, days: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the stored windows. ``days`` is unused because filters are pushed down to MongoDB."""
        documents_df = self._documents(spark, _WINDOW_DOCUMENT)
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return documents_df.withColumns(bounds).select(*column_names(STORED_WINDOW))

    def stations(self, spark: SparkSession) -> DataFrame:
        """Return the stored station records."""
        return self._documents(spark, _STATION_DOCUMENT).select(
            *column_names(STORED_STATION), "message_id"
        )

    def window_sink(
        self, windows_df: DataFrame, checkpoint: str, duration: int | None = None
    ) -> DataStreamWriter:
        """Return a stream writer that upserts windows versioned by batch time, with bounds nested in ``window``."""
        bounds = struct(
            col("window_start").alias("start"), col("window_end").alias("end")
        ).alias("window")
        key = _document_id(
            current_timestamp(), col("station_id"), unix_seconds("window_start")
        )
        return self._sink(
            windows_df.select(
                key,
                bounds,
                "station_id",
                "vehicle_count",
                "avg_speed",
                "congestion_state",
            )
        )

    def station_sink(self, stations_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts stations keyed by publish time, message ID and content hash."""
        key = _document_id(
            col("published_at"), col("message_id"), xxhash64(*column_names(STATION))
        )
        return self._sink(stations_df.select(key, *column_names(STATION), "message_id"))

    def longest(self, spark: SparkSession) -> None:
        """Return None, since a collection does not record a maximum window duration."""

    def _options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }

    def _documents(self, spark: SparkSession, schema: str) -> DataFrame:
        # An ObjectId starts with its insertion time in epoch seconds and ends with a counter.
        seconds, counter = (
            conv(substring("_id", *part), 16, 10).try_cast("bigint")
            for part in ((1, 8), (19, 6))
        )
        micros = regexp_extract("_id", r"^(-?\d+):", 1).try_cast("bigint")
        seconds = coalesce(unix_seconds(timestamp_micros(micros)), seconds)
        counter = coalesce(pmod(micros, 1_000_000), counter)
        stored_at = coalesce(timestamp_micros(micros), timestamp_seconds(seconds))
        documents_df = (
            spark.read.format("mongodb")
            .options(**self._options())
            .schema(schema)
            .load()
        )
        return documents_df.withColumns(
            {"record_id": shiftleft(seconds, 24) + counter, "stored_at": stored_at}
        )

    def _sink(self, documents_df: DataFrame) -> DataStreamWriter:
        options = self._options() | {
            "operationType": "replace",
            "upsertDocument": "true",
        }
        return (
            documents_df.writeStream.format("mongodb")
            .options(**options)
            .outputMode("append")
        )


def _document_id(timestamp: Column, *key_cols: Column) -> Column:
    return concat_ws(":", unix_micros(timestamp), *key_cols).alias("_id")


Store = FolderStore | MongoStore
