"""Replay historical rows through a streaming job in micro-batches, in their original arrival order.

This shows what a job would have written in a live run, including late data and a restart, before
its settings go into production.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import period_index
from roadflow.operators.windows import DEFAULT_SETTINGS, WindowSettings
from roadflow.session import new_scratch_path
from roadflow.sources import files
from roadflow.sources.stores import Store
from roadflow.sources.topics import FolderTopic
from roadflow.streaming.consumers import store_congestion
from roadflow.streaming.runs import IMMEDIATE_INTERVAL, Run, dropped_as_late

log = logging.getLogger(__name__)


def assign_batches_by_midpoint(df: DataFrame, time_col: str) -> Column:
    """Assign batch ID 0 to rows in the first half of the time range and 1 to the rest."""
    micros = unix_micros(time_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    return (micros > ((min_micros or 0) + (max_micros or 0)) // 2).cast("int")


def replay(
    df: DataFrame, batch_col: Column, start_job: Callable[[str], StreamingQuery]
) -> int:
    """Feed rows to a streaming job in ``batch_col`` order, restarting the job halfway through.

    ``start_job`` receives the input directory and must resume from its checkpoint when called again.
    Each batch is published atomically with a directory rename, so the job never reads a partial
    batch. Returns the number of late updates dropped by the watermark.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark)
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    # Every task writes a part of every batch, so that the job can read each batch with all cores.
    batched_df = df.withColumn("batch", batch_col).repartition(
        spark.sparkContext.defaultParallelism
    )
    batched_df.write.partitionBy("batch").parquet(staging_dir)
    batch_ids = sorted(
        int(name.removeprefix("batch="))
        for name in files.list_subfolders(spark, staging_dir)
    )
    files.make_folder(spark, input_dir)

    dropped_count = 0
    midpoint = (len(batch_ids) + 1) // 2
    for run_batch_ids in (batch_ids[:midpoint], batch_ids[midpoint:]):
        dropped_by_batch: dict[int, int] = {}
        query = start_job(input_dir)
        try:
            for batch_id in run_batch_ids:
                files.rename(
                    spark, f"{staging_dir}/batch={batch_id}", f"{input_dir}/{batch_id}"
                )
                query.processAllAvailable()
                dropped_by_batch |= dropped_as_late(query)
        finally:
            query.stop()
        dropped_count += sum(dropped_by_batch.values())
    return dropped_count


def replay_congestion(
    messages_df: DataFrame,
    store: Store,
    run: Run,
    batch_seconds: int,
    settings: WindowSettings = DEFAULT_SETTINGS,
) -> int:
    """Replay historical messages through the congestion job, with one micro-batch per arrival period.

    Late readings are excluded from closed windows. The number of dropped updates is logged,
    returned, and written to ``dropped_as_late.txt`` in the run's checkpoint directory.
    """
    spark, run = messages_df.sparkSession, replace(run, interval=IMMEDIATE_INTERVAL)
    dropped_count = replay(
        messages_df,
        period_index("published_at", batch_seconds),
        lambda input_dir: store_congestion(
            spark, FolderTopic(input_dir), store, run, "earliest", settings
        ),
    )
    log.info("%d window updates were dropped as late", dropped_count)
    files.write_note(
        spark, f"{run.checkpoint}/dropped_as_late.txt", f"{dropped_count}\n"
    )
    return dropped_count
