"""Parquet I/O and file utilities for any Hadoop-compatible file system."""

import json
import posixpath
import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from roadflow.schemas import column_names

# Spark ignores files and directories whose names do not match this glob.
_VISIBLE = "[^_.]*"

# By default a stream silently ignores files a week older than the newest, such as a restored backlog.
_ANY_AGE = "36500d"

STREAMED_NOTE = "_streamed"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str):
    """Return the fully qualified Hadoop ``Path`` (absolute, with a scheme), as it appears in file listings."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_modification_time(spark: SparkSession, pattern: str, second: int) -> None:
    """Set the modification time, in epoch seconds, of all files matching a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    for status in fs.globStatus(hadoop_path):
        fs.setTimes(status.getPath(), second * 1000, -1)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate subdirectories."""
    fs, hadoop_path = locate(spark, path)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def has_commit_log(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has a file sink commit log. If so, readers see only that stream's files."""
    return exists(spark, f"{path}/_spark_metadata")


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Return whether a directory is the output of any streaming query."""
    return has_commit_log(spark, path) or exists(spark, f"{path}/{STREAMED_NOTE}")


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains any file or subdirectory that Spark would read."""
    return count_matches(spark, f"{path}/{_VISIBLE}") > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or None if nothing matches."""
    fs, hadoop_path = locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ValueError unless a path is safe to overwrite: nonexistent, or containing only batch job output."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return
    has_non_part_files = count_matches(spark, f"{path}/{_VISIBLE}") > count_matches(
        spark, f"{path}/part-*"
    )
    if has_non_part_files or fs.isFile(hadoop_path) or is_stream_output(spark, path):
        raise ValueError(
            f"{path} holds something other than the output of an earlier run, and is left alone"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory unless the path already exists."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. Raise OSError if the destination exists or the rename fails."""
    fs, src_path = locate(spark, path)
    _, dst_path = locate(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on working directories the caller created."""
    fs, hadoop_path = locate(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def pending_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path hidden from readers of ``parent``. Anything left there is deleted on exit."""
    staging_dir = f"{parent}/_pending-{secrets.token_hex(8)}"
    try:
        yield f"{staging_dir}/rows"
    finally:
        delete_folder(spark, staging_dir)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it is missing."""
    text = _read_text(spark, path)
    return (_read_text(spark, _backup_path(path)) if text == "" else text) or ""


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file. If the job crashes mid-write, readers see either the old or the new text.

    Overwriting truncates the file, so the text is first written to a hidden backup that readers fall back to.
    """
    existing_text = _read_text(spark, path if text else _backup_path(path))
    if existing_text:
        _write_text(spark, _backup_path(path), text)
    _write_text(spark, path, text)


def _backup_path(path: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(parent, f"_{name}.spare")


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, selecting only the columns in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append a batch of Parquet files to a directory.

    Each write uses a random application attempt ID. With the default ID, Hadoop would also commit
    completed task output left behind by an earlier killed write, producing duplicate rows.
    """
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).parquet(
        path, mode="append"
    )


def check_not_stream_output(spark: SparkSession, folder: str) -> None:
    """Raise ValueError if a streaming sink writes to the directory."""
    if is_stream_output(spark, folder):
        raise ValueError(
            f"a stream publishes to {folder}; its readers would not see other files"
        )


def write_batch_idempotent(df: DataFrame, folder: str, batch_key: str) -> None:
    """Atomically write a named batch to a directory, skipping the write if that batch already exists."""
    spark = df.sparkSession
    check_not_stream_output(spark, folder)
    if not exists(spark, f"{folder}/batch={batch_key}"):
        with pending_folder(spark, folder) as staging_dir:
            df.write.parquet(staging_dir)
            rename(spark, staging_dir, f"{folder}/batch={batch_key}")


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Build a batch name from the query ID, which is stable for the checkpoint's lifetime, and the batch ID."""
    query_id = json.loads(read_metadata_file(spark, f"{checkpoint}/metadata"))["id"]
    return f"{query_id}_{batch_id}"


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory recursively, including output from ``write_batch_idempotent``."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def file_stream(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a recursive stream reader that reads each file once, regardless of age. It retains all seen file names.

    Micro-batches are limited by ``max_files`` if set, otherwise by ``max_bytes``.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=_ANY_AGE)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory."""
    fs, hadoop_path = locate(spark, path)
    if fs.isFile(hadoop_path):
        # The file stream source requires a directory or glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_stream(spark, max_files, max_bytes).schema(schema).parquet(path)


def parquet_sink(df: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Return a stream writer that appends to a Parquet directory exactly once.

    The directory is exclusive to one streaming query and its checkpoint. Read it from the root path so that
    the commit log is used.
    """
    spark = df.sparkSession
    if not has_commit_log(spark, path) and has_data_files(spark, path):
        raise ValueError(
            f"{path} already holds files, which a stream's commit log would hide from readers"
        )
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    return writer.partitionBy(*partition_by) if partition_by else writer


def spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """Repartition into ``tasks`` partitions, if set, to parallelize expensive parsing when there are few files."""
    return df.repartition(tasks) if tasks else df
