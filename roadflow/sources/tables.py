"""Plain Parquet tables with partition-level overwrite and merge."""

import json
import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from roadflow.functions.times import utc_date, format_utc_hour
from roadflow.operators.sequences import latest_per_key
from roadflow.schemas import column_names
from roadflow.session import shuffle_partitions, spread
from roadflow.sources import files

_PROGRESS_FILE = "_progress"
_READY_MARKER = "_ready"
_PARTITION_COUNT_THRESHOLD = 1000


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by the UTC date or hour of a timestamp column.

    Set ``in_order`` when rows are already roughly ordered by that column, as with arrival times. Each
    task then holds rows for only a few partitions, so they are written without a shuffle.
    """

    name: str
    column: str
    hourly: bool = False
    in_order: bool = False

    def value(self) -> Column:
        """Return the partition column expression."""
        return (
            format_utc_hour(self.column) if self.hourly else utc_date(self.column)
        ).alias(self.name)


@dataclass(frozen=True)
class HashPartitioning:
    """Partitioning by the hash of a key column, for tables without a time dimension.

    Spark replaces a partition only after the new one is complete, so even a single bucket keeps a table readable
    while it is being rewritten.
    """

    column: str
    count: int = 8
    name: str = "bucket"
    in_order: bool = False

    def value(self) -> Column:
        """Return the partition column expression."""
        return pmod(F.hash(self.column), self.count).alias(self.name)


BY_WINDOW_DATE = TimePartitioning("window_date", "window_start")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Blocks lost with an executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Table:
    """A Parquet directory with an explicit schema and a single writer.

    Rows derived from the table itself are first written to a staging directory under ``<path>.staged``, which
    is deleted after publishing. If the job crashes while publishing, the next write or ``progress`` call
    completes the commit but does not delete the crashed job's staging directory.
    """

    spark: SparkSession
    path: str
    schema: str
    split: TimePartitioning | HashPartitioning | None = None

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        return self._read([self.path] if files.exists(self.spark, self.path) else [])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        partition_dirs = {f"{self.split.name}={value}" for value in values}
        if len(partition_dirs) > _PARTITION_COUNT_THRESHOLD and files.exists(
            self.spark, self.path
        ):
            # Bad timestamps can produce arbitrarily many partition values, so keep only those that exist.
            partition_dirs &= set(files.list_subfolders(self.spark, self.path))
        paths = (f"{self.path}/{name}" for name in sorted(partition_dirs))
        return self._read([path for path in paths if files.exists(self.spark, path)])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. Their number is bounded by the time range covered."""
        partition_values = rows.select(self.split.value().cast("string")).distinct()
        return [value for (value,) in partition_values.collect()]

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned."""
        self._replace(self._writer(rows))

    def clear(self, values: Iterable[object]) -> None:
        """Truncate the given partitions, which ``overwrite`` cannot do."""
        for value in values:
            Table(
                self.spark, f"{self.path}/{self.split.name}={value}", self.schema
            ).overwrite(self._read([]))

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        recency_columns: Sequence[str] = (),
        progress: str | None = None,
        bulk: bool = False,
    ) -> None:
        """Upsert changes, keeping the row with the greatest ``recency_columns`` per key. Incoming rows win ties.

        Without ``recency_columns``, the changes must be unique per key, as the output of an aggregation is. They then
        replace matching rows directly, which avoids sorting the rest by key. Key comparison is null-safe.

        Use ``bulk`` for large loads with few rows per key. It repartitions them across enough tasks before
        sorting, since map-side deduplication would remove almost nothing.
        """

        def replace_matching(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return incoming.union(
                existing.join(
                    incoming,
                    [existing[key].eqNullSafe(incoming[key]) for key in keys],
                    "left_anti",
                )
            )

        def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = existing.withColumn("_is_new", lit(False)).union(
                incoming.withColumn("_is_new", lit(True))
            )
            return latest_per_key(
                spread(combined, *keys) if bulk else combined,
                keys,
                [*recency_columns, "_is_new"],
            )

        # Spark cannot cache a micro-batch that reports a sort order. Coalescing drops the ordering without a shuffle.
        unsorted = changes.select(*column_names(self.schema)).coalesce(
            shuffle_partitions(self.spark)
        )
        self.merge(
            unsorted, keep_latest if recency_columns else replace_matching, progress
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        files.append_parquet(self._writer(rows), self.path)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        progress: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing_rows, changes)``.

        The ``progress`` marker is committed together with the rows. A job with additive
        changes can check it first to apply each change exactly once.
        """
        self._publish()
        if not files.exists(self.spark, self.path):
            self.commit(combine(self._read([]), changes), progress)
            return
        with cached(changes):
            affected = self.partitions_of(changes) if self.split else changes.count()
            if affected:
                self.commit(
                    combine(
                        self.read_partitions(affected) if self.split else self.read(),
                        changes,
                    ),
                    progress,
                )
            elif progress is not None:
                self.note_progress(progress)

    def commit(
        self,
        rows: DataFrame,
        progress: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like ``overwrite``, but stage the rows first and publish them only if they pass ``check``."""
        self._publish()
        commit_id = secrets.token_hex(8)
        staging_path = f"{self._staged}/{commit_id}"
        try:
            self._writer(rows).parquet(staging_path)
            if check:
                check(self._read([staging_path]))
            files.write_note(
                self.spark, f"{staging_path}/{_PROGRESS_FILE}", json.dumps(progress)
            )
        except Exception:
            files.delete_folder(self.spark, staging_path)
            raise
        files.write_note(self.spark, f"{self._staged}/{_READY_MARKER}", commit_id)
        self._publish()
        files.delete_folder(self.spark, staging_path)

    def progress(self) -> str | None:
        """Return the last committed progress marker."""
        self._publish()
        return json.loads(
            files.read_metadata_file(self.spark, f"{self.path}/{_PROGRESS_FILE}")
            or "null"
        )

    def note_progress(self, progress: str) -> None:
        """Update the progress marker without changing any rows."""
        files.write_note(
            self.spark, f"{self.path}/{_PROGRESS_FILE}", json.dumps(progress)
        )

    @property
    def _staged(self) -> str:
        return f"{self.path.rstrip('/')}.staged"

    def _publish(self) -> None:
        """Publish any pending commit. The ready marker holds its ID from the end of staging until it is published."""
        commit_id = files.read_metadata_file(
            self.spark, f"{self._staged}/{_READY_MARKER}"
        )
        if not commit_id:
            return
        staging_path = f"{self._staged}/{commit_id}"
        if not files.exists(self.spark, self.path):
            files.rename(self.spark, staging_path, self.path)
        elif progress_json := files.read_metadata_file(
            self.spark, f"{staging_path}/{_PROGRESS_FILE}"
        ):
            self._replace(self._writer(self._read([staging_path]), rebalance=False))
            files.write_note(self.spark, f"{self.path}/{_PROGRESS_FILE}", progress_json)
        files.write_note(self.spark, f"{self._staged}/{_READY_MARKER}", "")

    def _replace(self, writer: DataFrameWriter) -> None:
        if not self.split or files.is_stream_output(self.spark, self.path):
            files.check_replaceable(self.spark, self.path)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        rows = (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*column_names(self.schema))
        )
        return rows if paths else rows.limit(0)

    def _writer(self, rows: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        rows = rows.select(*column_names(self.schema))
        if not self.split:
            return rows.write
        partition_column = self.split.name
        rows = rows.select("*", self.split.value())
        if self.split.in_order:
            return rows.write.partitionBy(partition_column)
        if rebalance:
            # Rebalancing avoids small files while still splitting a large partition across many tasks.
            rows = rows.hint("rebalance", partition_column)
        # Sorting lets lookups skip row groups.
        return rows.sortWithinPartitions(
            partition_column, self.split.column
        ).write.partitionBy(partition_column)
