"""Archive of decoded, uncleaned readings, partitioned by UTC arrival date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from roadflow.schemas import ARCHIVED_READING, READING, RECEIVED_READING, column_names
from roadflow.sources.files import (
    exists,
    parquet_sink,
    read_parquet,
    stream_parquet,
    write_note,
)
from roadflow.sources.tables import TimePartitioning

_BY_PUBLISHED_DATE = TimePartitioning("published_date", "published_at")

# Marker file that distinguishes an archive, even an empty one, from other readings tables.
_ARCHIVE_MARKER = "_archive"


def archive_sink(decoded_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a stream writer that appends decoded messages to an archive exactly once."""
    write_note(decoded_df.sparkSession, f"{path}/{_ARCHIVE_MARKER}", "")
    df = decoded_df.select(*column_names(ARCHIVED_READING), _BY_PUBLISHED_DATE.value())
    return parquet_sink(df, path, _BY_PUBLISHED_DATE.name)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive, or any other table with the ``RECEIVED_READING`` schema.

    An archive also exposes ``received_date``, which can be filtered on for partition pruning.
    """
    if not exists(spark, f"{path}/{_ARCHIVE_MARKER}"):
        return read_parquet(spark, path, RECEIVED_READING)
    archive_df = read_parquet(
        spark, path, f"{ARCHIVED_READING}, {_BY_PUBLISHED_DATE.name} date"
    )
    return _to_received_readings(
        archive_df, col(_BY_PUBLISHED_DATE.name).alias("received_date")
    )


def stream_readings(spark: SparkSession, path: str) -> DataFrame:
    """Stream an archive, or any other table with the ``RECEIVED_READING`` schema."""
    if not exists(spark, f"{path}/{_ARCHIVE_MARKER}"):
        return stream_parquet(spark, path, RECEIVED_READING)
    return _to_received_readings(stream_parquet(spark, path, ARCHIVED_READING))


def _to_received_readings(archive_df: DataFrame, *extra_cols: Column) -> DataFrame:
    received_at = col("published_at").alias("received_at")
    return archive_df.filter("NOT malformed").select(
        *column_names(READING), received_at, *extra_cols
    )
