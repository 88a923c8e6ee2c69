"""Spark session setup and shared storage for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from roadflow.sources.files import delete_folder

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A snapshot can approach 1 MB, so the default of 4096 rows could use gigabytes per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints from ``materialize`` once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Parquet compresses a reading or window to about six bytes. Sorting and grouping them needs far more memory.
_BYTES_PER_TASK = 4 * 1024 * 1024

# Spark's size estimate for a source with no size statistics.
_UNKNOWN_SIZE = 2**63 - 1

_SETTINGS_LOCK = threading.RLock()
_TEMPORARY: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results are the same without them."""
    builder = SparkSession.builder.appName("roadflow").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it was started with."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's size, estimated from its input files, is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the input file size.

    By default, Spark coalesces partitions by compressed size, so each task sorts or groups millions of rows.
    If any input is not file-based, at least the configured number of shuffle partitions is used.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [_get_input_size_bytes(leaves.apply(i)) for i in range(leaves.size())]
    min_partitions = shuffle_partitions(spark)
    if None not in sizes:
        min_partitions = min(min_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartition(
        max(min_partitions, math.ceil(sum(filter(None, sizes)) / _BYTES_PER_TASK)),
        *keys,
    )


def _get_input_size_bytes(plan) -> int | None:
    size = (
        int(str(plan.stats().sizeInBytes()))
        if plan.nodeName() == "LogicalRelation"
        else _UNKNOWN_SIZE
    )
    return size if size < _UNKNOWN_SIZE else None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder, visible to all executors, that ``spark.checkpoint.dir`` names.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory. It is cleaned up only within ``temporary_scratch``."""
    scratch_dir = f"{shared_folder(spark)}/roadflow-{uuid.uuid4().hex}"
    _TEMPORARY.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete the scratch directories this thread created within the block.

    Nothing else is deleted. DataFrames computed in the block cannot be used after it exits.
    """
    scratch_dirs: list[str] = []
    token = _TEMPORARY.set(scratch_dirs)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for scratch_dir in scratch_dirs:
            delete_folder(spark, scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for smaller files, column pruning and size statistics for joins."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark)
    rows.write.parquet(scratch_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as Parquet and delete its intermediate scratch directories."""
    caller_context = copy_context()
    with temporary_scratch(spark):
        return caller_context.run(stash, compute())
