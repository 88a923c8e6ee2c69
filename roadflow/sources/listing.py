"""Recursive file listing on the executors. Unlike Spark's file sources, this includes zero-byte files."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros

from roadflow.sources.files import qualify_path

LISTED_FILE = "file string, size bigint, modified_at timestamp"

_LISTING_ENTRY = "file string, size bigint, micros bigint, is_folder boolean"
# Directories at this depth, such as a feed's daily directories, are listed in parallel across tasks.
_SHARED_LEVELS = 2


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List the files under a directory by relative path, excluding those Spark treats as hidden.

    Executors access the directory through PyArrow, so it must be mounted on them or be on a file system that
    PyArrow supports, such as HDFS.
    """
    uri = (
        qualify_path(spark, root_dir)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
    schema = pa.schema(
        {
            "file": pa.string(),
            "size": pa.int64(),
            "micros": pa.int64(),
            "is_folder": pa.bool_(),
        }
    )

    def is_hidden(name: str) -> bool:
        return (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Replace each directory entry with its contents."""
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder).cast(schema)
            for parent in batch["file"].filter(is_folder).to_pylist():
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{parent}", True, recursive)
                )
                relative_entries = (
                    (entry.path[len(root) :].lstrip("/"), entry) for entry in file_infos
                )
                rows = [
                    dict(
                        zip(
                            schema.names,
                            (
                                path,
                                entry.size,
                                (entry.mtime_ns or 0) // 1000,
                                not entry.is_file,
                            ),
                        )
                    )
                    for path, entry in relative_entries
                    if not any(map(is_hidden, path.split("/")))
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    entries_df = spark.sql("VALUES ('', 0L, 0L, true)").toDF(*schema.names)
    for _ in range(_SHARED_LEVELS):
        entries_df = entries_df.mapInArrow(
            partial(expand_dirs, recursive=False), _LISTING_ENTRY
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file"
        )
    listing_df = entries_df.mapInArrow(
        partial(expand_dirs, recursive=True), _LISTING_ENTRY
    ).filter("NOT is_folder")
    return listing_df.select(
        "file", "size", timestamp_micros("micros").alias("modified_at")
    )
