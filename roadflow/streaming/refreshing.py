"""Scheduled refresh of the live map table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.jobs.serving import refresh_live_table
from roadflow.operators.lookup import INTERVAL
from roadflow.session import new_scratch_path
from roadflow.sources.stores import Store
from roadflow.streaming.runs import Run


def start_live_table_refresh(
    spark: SparkSession,
    window_store: Store,
    station_store: Store,
    path: str,
    interval_seconds: int = INTERVAL,
    now: datetime | None = None,
) -> StreamingQuery:
    """Refresh the live table immediately, then at every wall-clock multiple of ``interval_seconds``.

    A failed refresh terminates the query and leaves the previous table intact. There is no state to recover,
    since each refresh re-reads the stores.
    """

    def refresh(tick: DataFrame, _: int) -> None:
        refresh_live_table(spark, window_store, station_store, path, now)

    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return Run(
        new_scratch_path(spark), interval=f"{interval_seconds} seconds"
    ).for_each_batch(ticks, refresh)
