"""Exactly-once batch appends to a partitioned directory, without a commit log.

A commit log lists every file ever written, and every reader loads it in full. Instead, a batch's output for one
partition (a "share") is committed by an atomic rename to ``<partition>/batch-<name>``, so readers can list only the
partitions they need. A replayed batch skips shares that already exist or have been compacted into larger files.
"""

import json
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadflow.sources import files


def mark_append_only(spark: SparkSession, path: str) -> None:
    """Mark a directory as append-only. Raise ValueError if another kind of job has written to it."""
    has_unmanaged_files = not files.is_stream_output(
        spark, path
    ) and files.has_data_files(spark, path)
    if has_unmanaged_files or files.has_commit_log(spark, path):
        raise ValueError(
            f"{path} already holds files of another kind of job, and is left alone"
        )
    files.write_note(spark, f"{path}/{files.STREAMED_NOTE}", "")


def append(df: DataFrame, path: str, partition_by: str, batch_key: str) -> None:
    """Append a named batch to a directory marked append-only, committing partitions in ascending order."""
    spark = df.sparkSession
    batch_dir = f"batch-{batch_key}"
    with files.pending_folder(spark, path) as staging_dir:
        # Even a fully committed batch must be computed, or the streaming state would not advance.
        df.write.partitionBy(partition_by).parquet(staging_dir)
        for partition in sorted(files.list_subfolders(spark, staging_dir)):
            dst_path = f"{path}/{partition}/{batch_dir}"
            if (
                not files.exists(spark, dst_path)
                and batch_dir
                not in _read_merge_metadata(spark, path, partition)["shares"]
            ):
                files.make_folder(spark, f"{path}/{partition}")
                files.rename(spark, f"{staging_dir}/{partition}", dst_path)


def sink(
    df: DataFrame, path: str, partition_by: str, checkpoint: str
) -> DataStreamWriter:
    """Return a stream writer that appends each micro-batch. A query with a new checkpoint adds to existing output."""
    spark = df.sparkSession
    mark_append_only(spark, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append(
            batch_df, path, partition_by, files.batch_name(spark, checkpoint, batch_id)
        )

    return df.writeStream.foreachBatch(write_batch).outputMode("append")


def list_shares_by_partition(
    spark: SparkSession, path: str
) -> defaultdict[str, set[str]]:
    """Return the names of the batch directories remaining in each partition."""
    dirs_by_partition = defaultdict(set)
    for batch_path in files.glob_paths(spark, f"{path}/[^_.]*/batch*"):
        *_, partition, batch_dir = batch_path.split("/")
        dirs_by_partition[partition].add(batch_dir)
    return dirs_by_partition


def is_merged(
    spark: SparkSession,
    path: str,
    partition: str,
    batch_dirs: set[str],
    rows_per_file: int,
) -> bool:
    """Return whether a completed compaction with this ``rows_per_file`` covers all the given batch directories."""
    metadata = _read_merge_metadata(spark, path, partition)
    return metadata["rows_per_file"] == rows_per_file and batch_dirs <= set(
        metadata["shares"]
    )


def record_merge(
    spark: SparkSession,
    path: str,
    partition: str,
    batch_dirs: set[str],
    rows_per_file: int | None,
) -> None:
    """Record a partition's batches, whether or not their directories remain, and ``rows_per_file`` once known."""
    names = sorted(
        {*_read_merge_metadata(spark, path, partition)["shares"], *batch_dirs}
    )
    files.write_note(
        spark,
        _merge_metadata_path(path, partition),
        json.dumps({"rows_per_file": rows_per_file, "shares": names}),
    )


def _read_merge_metadata(spark: SparkSession, path: str, partition: str) -> dict:
    return json.loads(
        files.read_metadata_file(spark, _merge_metadata_path(path, partition))
        or '{"rows_per_file": null, "shares": []}'
    )


def _merge_metadata_path(path: str, partition: str) -> str:
    return f"{path}/_merged/{partition.partition('=')[2]}"
