"""Ingestion queries that publish responses to topics and load topics into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.jobs import readings as jobs
from roadflow.operators.records import decode_records
from roadflow.plans.dataset import Dataset
from roadflow.schemas import ARCHIVED_READING, READING, STATION, column_names
from roadflow.session import new_scratch_path
from roadflow.sources.files import read_parquet, spread
from roadflow.sources.stores import FolderStore
from roadflow.sources.topics import FolderTopic
from roadflow.streaming.consumers import archive_readings, store_stations
from roadflow.streaming.ingest import POLLS, ingest
from roadflow.streaming.runs import await_queries


def _read_decoded_topic(
    spark: SparkSession, topic: FolderTopic, schema: str, *string_columns: str
) -> DataFrame:
    cast_columns = (col(name).cast("string") for name in string_columns)
    return decode_records(topic.read(spark), schema).select(
        *cast_columns, *column_names(schema)
    )


def ingest_sensor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved polls into a readings topic and return the decoded messages.

    Returns one row per sensor object, without cleaning: a poll saved twice produces duplicate readings.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark)
    topic = FolderTopic(f"{output_dir}/topic")
    await_queries(
        ingest(
            spark,
            POLLS,
            dataset.polls(),
            topic,
            f"{output_dir}/quarantine",
            dataset.run_over("sensor_snapshots"),
        )
    )
    return _read_decoded_topic(spark, topic, READING, "message_key")


def ingest_station_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved catalogs to a stations topic and return the decoded messages.

    Returns one row per accepted feature, so a station appears once for each catalog that lists it.
    """
    output_dir = new_scratch_path(spark)
    topic = FolderTopic(f"{output_dir}/topic")
    jobs.publish_catalogs(
        spark, Dataset(spark, data_dir).catalogs(), topic, f"{output_dir}/quarantine"
    )
    return _read_decoded_topic(spark, topic, STATION, "message_key")


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the poll documents, stations and sensors rejected during ingestion.

    Returns one row per rejected item, identified by its JSON ``path``. Its children are not listed separately.
    """
    rejects_table = jobs.quarantine_snapshots(
        spark, Dataset(spark, data_dir).polls(), new_scratch_path(spark)
    )
    return rejects_table.read().drop("offending_text", "fetched_at")


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the catalog documents and features rejected during ingestion.

    Returns one row per rejected item. ``cause`` identifies the invalid element, from the whole document
    down to the coordinates.
    """
    rejects_table = jobs.quarantine_catalogs(
        spark, Dataset(spark, data_dir).catalogs(), new_scratch_path(spark)
    )
    return rejects_table.read().drop("offending_text", "fetched_at")


def station_stream_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stations topic into an empty store, one row per message.

    Messages are not filtered or deduplicated. Malformed payloads are stored as all-null rows.
    """
    dataset = Dataset(spark, data_dir)
    store = FolderStore(new_scratch_path(spark))
    await_queries(
        store_stations(
            spark, dataset.stations_topic(), store, dataset.run_over("station_messages")
        )
    )
    return store.stations(spark).select(*column_names(STATION))


def archive_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings topic into a typed, uncleaned archive, one row per message.

    Backfills read the archive once the topic's retention has expired. Unparseable payloads are kept and
    flagged as ``malformed``.
    """
    dataset = Dataset(spark, data_dir)
    archive_path = new_scratch_path(spark)
    await_queries(
        archive_readings(
            spark,
            dataset.readings_topic(),
            archive_path,
            dataset.run_over("reading_messages"),
        )
    )
    return read_parquet(spark, archive_path, ARCHIVED_READING)


def clean_speed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into a clean table and a quarantine table, and return the valid speeds.

    Every reading, including duplicates, is written to exactly one of the two tables.
    """
    output_dir = new_scratch_path(spark)
    clean_table, _ = jobs.clean_readings(
        Dataset(spark, data_dir).readings(),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )
    return clean_table.read()


def replay_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish all readings to a topic and return each message's raw text and decoded fields.

    This lets consumers reprocess historical data. All values round-trip except NaN and infinity, which
    become null.
    """
    dataset = Dataset(spark, data_dir)
    topic = FolderTopic(new_scratch_path(spark))
    jobs.republish_readings(
        spread(dataset.readings(), dataset.tasks_for("sensor_readings")), topic
    )
    return _read_decoded_topic(spark, topic, READING, "message_key", "message_value")
