"""Compaction of the small files created by appends to a window store.

A date partition is closed once the store contains a later date. Its rows are first written as large files to a
staging directory inside the store. The staged copy replaces the partition only if its row count and checksum
match, and it is retained until the rewritten partition passes the same check. An interrupted compaction resumes
from its staged copy plus any data appended since.

The streaming writer can keep running during compaction because it closes windows in order. No other job may
append to a closed partition while compaction runs.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from roadflow.sources import files, shares
from roadflow.sources.stores import FolderStore
from roadflow.sources.tables import BY_WINDOW_DATE

ROWS_PER_FILE = 500_000

_FILES_PER_TASK = 4
_COPIES = "_copies"
# Manifest file. While non-empty, the staged copy is verified and supersedes the shares listed for each partition.
_HOLDS = "_holds"


def compact_closed_partitions(
    spark: SparkSession, store: str, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact closed date partitions as needed and return their directory names. All rows and columns are preserved.

    A partition of n rows is compacted if it has more than ceil(2n / ``rows_per_file``) files or any file exceeds
    ``rows_per_file`` rows. Other partitions keep their files, and those unchanged since the last run are not read.
    """
    if rows_per_file < 1:
        raise ValueError("a file needs at least one row")
    if files.has_commit_log(spark, store):
        raise ValueError(
            f"{store} is read through a commit log, which would not know the merged files"
        )
    attempt, pending_manifest = _find_pending_attempt(spark, store)
    partition_shares = shares.list_shares_by_partition(spark, store)
    closed_dates = [
        f"{BY_WINDOW_DATE.name}={day}" for day in FolderStore(store).dates(spark)[:-1]
    ]
    changed_dates = {
        date
        for date in closed_dates
        if not shares.is_merged(
            spark, store, date, partition_shares[date], rows_per_file
        )
    }
    folders = [f"{store}/{date}" for date in changed_dates - set(pending_manifest)]
    for date, staged_shares in pending_manifest.items():
        folders.append(f"{store}/{_COPIES}/{attempt}/{date}")
        folders += [
            f"{store}/{date}/{share}"
            for share in partition_shares[date] - set(staged_shares)
        ]
        partition_shares[date] |= set(staged_shares)
    if not folders:
        return []

    rows = _read(spark, folders)
    to_compact = {
        date: stats
        for date, stats in _collect_partition_stats(rows).items()
        if date in pending_manifest or not _is_compacted(stats, rows_per_file)
    }
    for date in changed_dates | set(pending_manifest):
        shares.record_merge(
            spark,
            store,
            date,
            partition_shares[date],
            None if date in to_compact else rows_per_file,
        )
    if to_compact:
        _replace(
            rows,
            store,
            to_compact,
            {date: sorted(partition_shares[date]) for date in to_compact},
            rows_per_file,
        )
    for date in to_compact:
        shares.record_merge(spark, store, date, partition_shares[date], rows_per_file)
    return sorted(to_compact)


def _list_attempts(spark: SparkSession, store: str) -> list[int]:
    staging_root = f"{store}/{_COPIES}"
    return (
        sorted(map(int, files.list_subfolders(spark, staging_root)))
        if files.exists(spark, staging_root)
        else []
    )


def _find_pending_attempt(
    spark: SparkSession, store: str
) -> tuple[int | None, dict[str, list[str]]]:
    """Return the latest attempt whose staged copy is verified but possibly uncommitted, along with its manifest."""
    for attempt in reversed(_list_attempts(spark, store)):
        if manifest_json := files.read_metadata_file(
            spark, f"{store}/{_COPIES}/{attempt}/{_HOLDS}"
        ):
            return attempt, json.loads(manifest_json)
    return None, {}


def _replace(
    rows: DataFrame,
    store: str,
    due: dict[str, Row],
    manifest: dict[str, list[str]],
    rows_per_file: int,
) -> None:
    spark = rows.sparkSession
    previous_attempts = _list_attempts(spark, store)
    staging_path = f"{store}/{_COPIES}/{max(previous_attempts, default=0) + 1}"

    def verify_partitions(path: str) -> None:
        written_stats = _collect_partition_stats(
            _read(spark, [f"{path}/{date}" for date in due])
        )
        for date, expected in due.items():
            actual = written_stats.get(date)
            if not actual or (actual.rows, actual.digest) != (
                expected.rows,
                expected.digest,
            ):
                raise RuntimeError(
                    f"the merged files in {path}/{date} do not hold the same rows"
                )

    try:
        _large_files(rows, due, rows_per_file).parquet(staging_path)
        verify_partitions(staging_path)
    except BaseException:
        files.delete_folder(spark, staging_path)
        raise
    files.write_note(spark, f"{staging_path}/{_HOLDS}", json.dumps(manifest))
    for attempt in previous_attempts:
        if files.read_metadata_file(
            spark, stale_manifest_path := f"{store}/{_COPIES}/{attempt}/{_HOLDS}"
        ):
            files.write_note(spark, stale_manifest_path, "")
    writer = _large_files(_read(spark, [staging_path]), due, rows_per_file)
    writer.option("partitionOverwriteMode", "dynamic").parquet(store, mode="overwrite")
    verify_partitions(store)
    files.write_note(spark, f"{staging_path}/{_HOLDS}", "")
    files.delete_folder(spark, staging_path)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        *folders
    )


def _partition_dir_name() -> Column:
    return concat(lit(f"{BY_WINDOW_DATE.name}="), BY_WINDOW_DATE.value().cast("string"))


def _collect_partition_stats(rows: DataFrame) -> dict[str, Row]:
    """Return each partition's ``rows`` and ``files`` counts, checksum (``digest``) and max rows per file (``largest``)."""
    row_hash = xxhash64(*sorted(rows.columns)).cast("decimal(20, 0)")
    file_stats_df = rows.groupBy(
        _partition_dir_name().alias("date"), "_metadata.file_path"
    ).agg(count("*").alias("rows"), F.sum(row_hash).alias("digest"))
    sums = (F.sum(name).alias(name) for name in ("rows", "digest"))
    partition_stats_df = file_stats_df.groupBy("date").agg(
        *sums, count("*").alias("files"), F.max("rows").alias("largest")
    )
    return {stats.date: stats for stats in partition_stats_df.collect()}


def _is_compacted(stats: Row, rows_per_file: int) -> bool:
    return (
        stats.files <= -(-2 * stats.rows // rows_per_file)
        and stats.largest <= rows_per_file
    )


def _large_files(
    rows: DataFrame, due: dict[str, Row], rows_per_file: int
) -> DataFrameWriter:
    """Return a writer that spreads each date evenly over tasks that each write a few files, all full but the last.

    Rows are hashed by source file and row index so that duplicates of one window cannot cause skew. Output is
    sorted by time, which lets lookups skip most files.
    """
    tasks_per_date = {
        date: max(1, stats.rows // (_FILES_PER_TASK * rows_per_file))
        for date, stats in due.items()
    }
    task_offset, task_count = (
        try_element_at(
            map_from_arrays(lit(list(tasks_per_date)), lit(values)),
            _partition_dir_name(),
        )
        for values in (
            [0, *accumulate(tasks_per_date.values())][:-1],
            list(tasks_per_date.values()),
        )
    )
    task_id = task_offset + pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"), task_count
    )
    assigned_df = rows.select(
        "*", BY_WINDOW_DATE.value(), task_id.alias("_task")
    ).filter("_task IS NOT NULL")
    output_df = assigned_df.repartitionById(sum(tasks_per_date.values()), "_task").drop(
        "_task"
    )
    output_df = output_df.sortWithinPartitions(
        BY_WINDOW_DATE.name, "window_start", "station_id"
    )
    return output_df.write.partitionBy(BY_WINDOW_DATE.name).option(
        "maxRecordsPerFile", rows_per_file
    )
