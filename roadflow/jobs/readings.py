"""Batch jobs over documents and readings: publishing, quarantining, cleaning and summarising."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from roadflow.operators import documents
from roadflow.operators.cleaning import with_validation_outcome, speed_readings
from roadflow.operators.records import encode_records
from roadflow.operators.sketches import build_hourly_activity_sketches
from roadflow.schemas import (
    CATALOG,
    CATALOG_REJECT,
    READING,
    RECEIVED_READING,
    SNAPSHOT,
    SNAPSHOT_REJECT,
)
from roadflow.session import temporary_scratch
from roadflow.sources.documents import Documents
from roadflow.sources.tables import TimePartitioning, Table
from roadflow.sources.topics import Topic
from roadflow.streaming.ingest import CATALOGS, publish_items

_CLEAN_SPEED_SCHEMA = "station_id bigint, entry_id bigint, sensor_name string, event_ts timestamp, value double, received_at timestamp"
_ACTIVITY_SKETCH_SCHEMA = "hour_start timestamp, readings bigint, stations binary, sensors binary, measurements binary"

_BY_FETCHED_DATE = TimePartitioning("fetched_date", "fetched_at")
_BY_RECEIVED_DATE = TimePartitioning("received_date", "received_at", in_order=True)


def quarantine_snapshots(
    spark: SparkSession, source: Documents, quarantine_path: str
) -> Table:
    """Upsert the saved snapshot records that ingestion rejects, with their raw text, into a quarantine table."""
    return _upsert_quarantine(
        documents.find_snapshot_rejects(source.read(spark, SNAPSHOT)),
        quarantine_path,
        SNAPSHOT_REJECT,
    )


def quarantine_catalogs(
    spark: SparkSession, source: Documents, quarantine_path: str
) -> Table:
    """Upsert the saved catalog records that ingestion rejects, with their raw text, into a quarantine table."""
    return _upsert_quarantine(
        documents.find_catalog_rejects(source.read(spark, CATALOG)),
        quarantine_path,
        CATALOG_REJECT,
    )


def publish_catalogs(
    spark: SparkSession, source: Documents, topic: Topic, quarantine_path: str
) -> None:
    """Publish every station in the saved catalogs and quarantine the rejects. Each run republishes all stations."""
    with temporary_scratch(spark):
        items = CATALOGS.parse(source.read_with_origins(spark, CATALOG))
        publish_items(CATALOGS, items, topic)
        _upsert_quarantine(CATALOGS.rejects(items), quarantine_path, CATALOG_REJECT)


def _upsert_quarantine(rejects: DataFrame, quarantine_path: str, schema: str) -> Table:
    """Upsert rejects by document and path, so that a run neither duplicates nor deletes rows from other runs."""
    merge_keys = [*rejects.columns[:2], "fetched_at"]
    table = Table(rejects.sparkSession, quarantine_path, schema, _BY_FETCHED_DATE)
    table.merge(
        rejects,
        lambda existing, updates: updates.unionByName(
            existing.join(updates, merge_keys, "left_anti")
        ),
    )
    return table


def republish_readings(readings: DataFrame, topic: Topic) -> None:
    """Republish archived readings, including invalid ones, with new ids so that consumers can reprocess them."""
    new_id = monotonically_increasing_id() + topic.next_id(readings.sparkSession)
    topic.publish(encode_records(readings, READING, col("received_at"), new_id))


def clean_readings(
    readings: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[Table, Table]:
    """Write valid speed readings to the clean table and quarantine the rest with the check they failed.

    Both tables are partitioned by received date. A run overwrites only the partitions it has rows for.
    """
    spark = readings.sparkSession
    clean_table = Table(spark, clean_path, _CLEAN_SPEED_SCHEMA, _BY_RECEIVED_DATE)
    clean_table.overwrite(speed_readings(readings))
    quarantine_table = Table(
        spark,
        quarantine_path,
        f"{RECEIVED_READING}, failed_check string",
        _BY_RECEIVED_DATE,
    )
    quarantine_table.overwrite(
        with_validation_outcome(readings)
        .filter("outcome != 'kept'")
        .withColumnRenamed("outcome", "failed_check")
    )
    return clean_table, quarantine_table


def write_activity_sketches(readings: DataFrame, path: str) -> Table:
    """Write hourly sketches that can be merged into estimates for any period. The readings must cover whole days."""
    table = Table(
        readings.sparkSession,
        path,
        _ACTIVITY_SKETCH_SCHEMA,
        TimePartitioning("received_date", "hour_start"),
    )
    table.overwrite(build_hourly_activity_sketches(readings))
    return table
