"""Helpers to start, await and monitor streaming queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.session import overridden
from roadflow.sources.files import batch_name

log = logging.getLogger(__name__)

# The feed is polled once a minute; a shorter trigger interval would only produce more small files.
FEED_INTERVAL = "60 seconds"
IMMEDIATE_INTERVAL = "0 seconds"

_POLL_SECONDS = 5
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the changes from each micro-batch, regardless of the total state size.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    With ``backlog``, the job processes all available data and stops. Otherwise it runs until stopped,
    triggering a micro-batch every ``interval``, or as fast as possible with ``IMMEDIATE_INTERVAL``.
    ``partitions`` overrides the session's shuffle partition count. The state store writes files for
    each partition in every micro-batch, and the count cannot change after the first start.
    """

    checkpoint: str
    backlog: bool = False
    interval: str = FEED_INTERVAL
    partitions: int | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, resuming from its checkpoint if one exists."""
        trigger = (
            {"availableNow": True}
            if self.backlog
            else {"processingTime": self.interval}
        )
        spark_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with overridden(writer._spark, spark_conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``process_batch``. The last batch may be retried."""
        return self.start(df.writeStream.foreachBatch(process_batch))

    def with_state(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Like ``for_each_batch``, but use the RocksDB state store for state that may not fit in memory.

        By default a batch contains only updated aggregate rows. ``process_batch`` must consume the entire batch.
        """
        with overridden(df.sparkSession, _ROCKSDB_STATE_CONF):
            return self.start(
                df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
            )

    def batch_name(self, spark: SparkSession, batch_id: int) -> str:
        """Return a name for a micro-batch of this run that is stable across retries."""
        return batch_name(spark, self.checkpoint, batch_id)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging their state metrics and dropped late updates.

    If one fails, the others are stopped and its error is raised.
    """
    next_batch_ids = dict.fromkeys(queries, 0)
    try:
        while next_batch_ids:
            next(iter(next_batch_ids)).awaitTermination(_POLL_SECONDS)
            for query in list(next_batch_ids):
                is_terminated = not query.isActive
                next_batch_ids[query] = _log_progress(query, next_batch_ids[query])
                if is_terminated:
                    query.awaitTermination()
                    del next_batch_ids[query]
    finally:
        for query in queries:
            query.stop()


def _log_progress(query: StreamingQuery, next_batch_id: int) -> int:
    """Log state metrics for batches starting at ``next_batch_id`` and return the next batch ID to log."""
    for progress in query.recentProgress:
        if (
            progress.batchId < next_batch_id
            or not progress.numInputRows
            or not progress.stateOperators
        ):
            continue
        state_rows, state_bytes, dropped_count = (
            sum(getattr(operator, metric) for operator in progress.stateOperators)
            for metric in (
                "numRowsTotal",
                "memoryUsedBytes",
                "numRowsDroppedByWatermark",
            )
        )
        log.info(
            "batch %d of query %s left %d state rows, %d bytes in memory",
            progress.batchId,
            query.id,
            state_rows,
            state_bytes,
        )
        if dropped_count:
            log.warning(
                "batch %d of query %s dropped %d updates as late",
                progress.batchId,
                query.id,
                dropped_count,
            )
        next_batch_id = progress.batchId + 1
    return next_batch_id


def dropped_as_late(query: StreamingQuery) -> dict[int, int]:
    """Return the number of late updates dropped by the watermark for each recent batch ID.

    An update is one task's partial aggregate for a station and window, so it may represent many readings.
    """
    dropped_by_batch: dict[int, int] = {}
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        dropped_by_batch[progress.batchId] = (
            dropped_by_batch.get(progress.batchId, 0) + dropped_count
        )
    return dropped_by_batch
