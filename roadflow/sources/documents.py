"""Sources of raw sensor feed responses: sensor snapshots and station catalogs.

IDs and timestamps may repeat, so each response also has a unique ``origin`` that identifies it during ingestion.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    split_part,
    substr,
    xxhash64,
)

from roadflow.schemas import column_names
from roadflow.sources import files
from roadflow.sources.listing import LISTED_FILE, list_files
from roadflow.sources.tables import cached

# Ingestion caches each batch's parsed responses, so a large backlog is split into batches of this size.
BYTES_PER_BATCH = 8 << 30

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class DocumentTable:
    """Responses stored as rows in a Parquet file or directory, with the ``SNAPSHOT`` or ``CATALOG`` schema.

    A response's origin is its file path and row index. ``max_files_per_batch`` overrides ``max_bytes_per_batch``.
    """

    path: str
    tasks: int | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = BYTES_PER_BATCH

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all existing responses."""
        return files.spread(files.read_parquet(spark, self.path, schema), self.tasks)

    def read_with_origins(self, spark: SparkSession, schema: str) -> DataFrame:
        """Like ``read``, but include the ``origin`` column."""
        return self._with_origins(files.read_parquet(spark, self.path, schema))

    def follow(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream existing and new responses. Callers must pass each micro-batch through ``completed``."""
        limits = self.max_files_per_batch, self.max_bytes_per_batch
        return self._with_origins(
            files.stream_parquet(spark, self.path, schema, *limits)
        )

    def completed(
        self, batch_df: DataFrame, checkpoint: str, batch_id: int
    ) -> DataFrame:
        """Return a micro-batch from ``follow`` unchanged, since a table has a row even for an empty response."""
        return batch_df

    def _with_origins(self, df: DataFrame) -> DataFrame:
        origin = format_string("%s#%010d", "_metadata.file_path", "_metadata.row_index")
        return files.spread(df.withColumn("origin", origin), self.tasks)


@dataclass(frozen=True)
class DocumentFiles:
    """Responses stored one per file, in one directory per feed. The collector must add files by atomic rename.

    A response's origin is its relative path. Its ID is its numeric file name, as in ``north/17.json``, or
    otherwise a hash of that path. Its fetch time is the file's modification time. A zero-byte file has an
    empty body. Spark returns no rows for such files, so they are discovered with ``list_files``.
    """

    path: str
    tasks: int | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = BYTES_PER_BATCH

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all existing responses."""
        return self.read_with_origins(spark, schema).drop("origin")

    def read_with_origins(self, spark: SparkSession, schema: str) -> DataFrame:
        """Like ``read``, but include the ``origin`` column."""
        binary_df = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        responses_df = self._filled(binary_df).union(
            self._empty(list_files(spark, self.path).filter("size = 0"))
        )
        return files.spread(
            responses_df.toDF(*column_names(schema), "origin"), self.tasks
        )

    def follow(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream existing and new responses. Callers must pass each micro-batch through ``completed``."""
        reader = files.file_stream(
            spark, self.max_files_per_batch, self.max_bytes_per_batch
        )
        responses_df = self._filled(
            reader.format("binaryFile").schema(_BINARY_FILE).load(self.path)
        )
        return files.spread(
            responses_df.toDF(*column_names(schema), "origin"), self.tasks
        )

    def completed(
        self, batch_df: DataFrame, checkpoint: str, batch_id: int
    ) -> DataFrame:
        """Add previously unseen zero-byte files to a micro-batch from ``follow``.

        They are recorded in the checkpoint directory, so a replayed batch gets the same files.
        """
        spark = batch_df.sparkSession
        state_dir = f"{checkpoint}/empty_files"
        if files.read_metadata_file(spark, f"{state_dir}/_listed_for") != str(batch_id):
            files.make_folder(spark, state_dir)
            seen_df = files.read_batches(spark, state_dir, LISTED_FILE)
            with cached(
                list_files(spark, self.path)
                .filter("size = 0")
                .join(seen_df, "file", "left_anti")
            ) as new_df:
                if new_df.count():
                    files.write_batch_idempotent(
                        new_df.hint("rebalance"), state_dir, str(batch_id)
                    )
            files.write_note(spark, f"{state_dir}/_listed_for", str(batch_id))
        if not files.exists(spark, batch_dir := f"{state_dir}/batch={batch_id}"):
            return batch_df
        return batch_df.union(
            self._empty(files.read_parquet(spark, batch_dir, LISTED_FILE))
        )

    def _filled(self, binary_df: DataFrame) -> DataFrame:
        root = files.qualify_path(binary_df.sparkSession, self.path).toString()
        rel_path = substr("path", lit(len(root.rstrip("/")) + 2))
        return self._responses(
            binary_df, rel_path, col("modificationTime"), col("content").cast("string")
        )

    def _empty(self, listing_df: DataFrame) -> DataFrame:
        return self._responses(listing_df, col("file"), col("modified_at"), lit(""))

    def _responses(
        self, df: DataFrame, rel_path: Column, fetched_at: Column, body: Column
    ) -> DataFrame:
        root = files.qualify_path(df.sparkSession, self.path).getName()
        feed, name = (
            split_part(concat(lit(f"{root}/"), rel_path), lit("/"), lit(part))
            for part in (-2, -1)
        )
        parsed_id = regexp_extract(name, r"^(-?\d+)(\.[a-zA-Z]\w*)?$", 1).try_cast(
            "bigint"
        )
        return df.select(
            coalesce(parsed_id, xxhash64(rel_path)), feed, fetched_at, body, rel_path
        )


Documents = DocumentTable | DocumentFiles
