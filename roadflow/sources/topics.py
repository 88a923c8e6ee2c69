"""Topics of keyed messages, backed by a Parquet directory or Kafka. Both return the ``MESSAGE`` schema."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    shiftleft,
)
from pyspark.sql.streaming import DataStreamWriter

from roadflow.schemas import MESSAGE
from roadflow.sources import files

# Starting position for a subscriber that has no checkpoint yet.
StartPosition = Literal["earliest", "latest"]

_BATCH_DIGITS = 12


def _check_start(start: str) -> None:
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, written by either one streaming ``sink`` or sequential ``publish`` calls.

    Each published batch is a directory ``batch=NUMBER_ID_NAME``: its sequence number, the next available
    message ID, and the publisher's batch name. External programs may add Parquet files alongside these.
    Subscribers track their position by batch and file, never by timestamp, so no message is skipped as too old.
    """

    path: str
    tasks: int | None = None
    max_files_per_batch: int | None = None

    def unlimited(self) -> "FolderTopic":
        """Return a copy of this topic with no repartitioning and no batch size limit."""
        return FolderTopic(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far."""
        return files.spread(files.read_batches(spark, self.path, MESSAGE), self.tasks)

    def subscribe(
        self,
        spark: SparkSession,
        start: StartPosition,
        checkpoint: str,
        schema: str = MESSAGE,
    ) -> DataFrame:
        """Stream the messages. The first call for a checkpoint permanently sets its starting position."""
        _check_start(start)
        start_file = f"{checkpoint}/start"
        if not files.read_metadata_file(spark, start_file):
            if start == "latest":
                self._note_contents(spark, checkpoint)
            files.write_note(spark, start_file, start)
        messages = files.stream_parquet(
            spark, self.path, schema, self.max_files_per_batch
        )
        if files.read_metadata_file(spark, start_file) == "latest":
            messages = _exclude_initial_messages(messages, checkpoint)
        return files.spread(messages, self.tasks)

    def next_id(self, spark: SparkSession) -> int:
        """Return a message ID greater than any in the published batches."""
        return self._end(spark)[1]

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Atomically append a batch of messages. The write is idempotent if ``batch_name`` is given."""
        spark = messages.sparkSession
        files.check_not_stream_output(spark, self.path)
        if batch_name and files.count_matches(
            spark, f"{self.path}/batch=*_{batch_name}"
        ):
            return
        with files.pending_folder(spark, self.path) as staging_path:
            messages.write.parquet(staging_path)
            (max_id,) = (
                files.read_parquet(spark, staging_path, MESSAGE)
                .agg(F.max("message_id"))
                .first()
            )
            last_batch_number, next_id = self._end(spark)
            next_id = next_id if max_id is None else max(next_id, max_id + 1)
            files.rename(
                spark,
                staging_path,
                f"{self.path}/batch={last_batch_number + 1:0{_BATCH_DIGITS}}_{next_id}_{batch_name or ''}",
            )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends messages exactly once."""
        return files.parquet_sink(messages, self.path)

    def _end(self, spark: SparkSession) -> tuple[int, int]:
        """Return the last batch number and the next available message ID."""
        last_batch_dir = (
            files.last_match(spark, f"{self.path}/batch={'[0-9]' * _BATCH_DIGITS}_*")
            or "0_0_"
        )
        batch_number, next_id, _ = last_batch_dir.removeprefix("batch=").split("_", 2)
        return int(batch_number), int(next_id)

    def _note_contents(self, spark: SparkSession, checkpoint: str) -> None:
        """Checkpoint the topic's current position: its last batch number and the paths of any external files."""
        files.write_note(
            spark, f"{checkpoint}/skipped_batches", str(self._end(spark)[0])
        )
        external_messages = files.read_batches(spark, self.path, MESSAGE).filter(
            _batch_number().isNull()
        )
        external_messages.select(_file_path_column()).distinct().write.parquet(
            f"{checkpoint}/skipped_files", mode="overwrite"
        )


def _batch_number() -> Column:
    digits = regexp_extract(
        "_metadata.file_path", rf"/batch=(\d{{{_BATCH_DIGITS}}})_[^/]*/[^/]+$", 1
    )
    return digits.try_cast("bigint")


def _file_path_column() -> Column:
    return regexp_replace("_metadata.file_path", r"^\w+:/+", "").alias("file")


def _exclude_initial_messages(messages: DataFrame, checkpoint: str) -> DataFrame:
    """Filter out messages that predate the subscription. Numbered batches are pruned without being read."""
    spark = messages.sparkSession
    last_skipped_batch = int(
        files.read_metadata_file(spark, f"{checkpoint}/skipped_batches")
    )
    skipped_files = files.read_parquet(
        spark, f"{checkpoint}/skipped_files", "file string"
    )
    filtered = messages.filter(
        coalesce(_batch_number() > last_skipped_batch, lit(True))
    )
    return (
        filtered
        if skipped_files.isEmpty()
        else filtered.select("*", _file_path_column())
        .join(skipped_files, "file", "left_anti")
        .drop("file")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10_2.13`` package.

    ``tasks`` splits a partition skewed by a high-volume station across several read tasks.
    """

    servers: str
    name: str
    tasks: int | None = None
    max_messages_per_batch: int | None = None

    def unlimited(self) -> "KafkaTopic":
        """Return a copy of this topic with no batch size limit."""
        return KafkaTopic(self.servers, self.name, self.tasks)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages still retained by the broker."""
        return _from_kafka(
            spark.read.format("kafka")
            .options(**self._source_options("earliest"))
            .load()
        )

    def subscribe(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream the messages. Spark manages the offsets in the checkpoint."""
        _check_start(start)
        rate_limit = (
            {"maxOffsetsPerTrigger": self.max_messages_per_batch}
            if self.max_messages_per_batch
            else {}
        )
        return _from_kafka(
            spark.readStream.format("kafka")
            .options(**self._source_options(start), **rate_limit)
            .load()
        )

    def next_id(self, spark: SparkSession) -> int:
        """Return 0: the broker assigns offsets, so message IDs only determine the send order."""
        return 0

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Send messages at least once, in ID order per key. Kafka has no named batches, so ``batch_name`` is ignored."""
        sorted_messages = messages.repartition("message_key").sortWithinPartitions(
            "message_id"
        )
        _to_kafka(sorted_messages).write.format("kafka").options(
            **self._sink_options()
        ).mode("append").save()

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that sends messages at least once."""
        return (
            _to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self._sink_options())
        )

    def _source_options(self, start: StartPosition) -> dict[str, str | int]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
        }
        return options | ({"minPartitions": self.tasks} if self.tasks else {})

    def _sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


Topic = FolderTopic | KafkaTopic


def _from_kafka(records: DataFrame) -> DataFrame:
    # A station's messages share a partition, so this ID increases in the order they were sent.
    message_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("published_at"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
    )


def _to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        col("message_key").alias("key"), col("message_value").alias("value")
    )
