"""Queries that run individual pipeline steps over a full table, so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from roadflow.functions.congestion import DEFAULT_RULE
from roadflow.functions.times import HOUR, MINUTE
from roadflow.jobs import serving
from roadflow.operators import cleaning, documents, lookup, maps, records
from roadflow.operators.stations import with_position, with_text_id
from roadflow.operators.windows import (
    DEFAULT_SETTINGS,
    WINDOW_COLUMNS,
    WINDOW_KEY,
    WindowSettings,
    compute_congestion_windows,
)
from roadflow.plans.congestion import (
    congestion_stream_restart,
    congestion_stream_to_store,
)
from roadflow.plans.dataset import Dataset
from roadflow.plans.maps import MORNING_RUSH
from roadflow.schemas import (
    CATALOG,
    READING,
    SNAPSHOT,
    STATION,
    STORED_WINDOW,
    column_names,
)
from roadflow.session import new_scratch_path
from roadflow.sources.files import stream_parquet
from roadflow.sources.stores import FolderStore
from roadflow.sources.topics import FolderTopic
from roadflow.streaming.consumers import store_stations
from roadflow.streaming.replay import assign_batches_by_midpoint, replay
from roadflow.streaming.runs import await_queries


def _hex_encode_messages(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {name: F.hex(name) for name in ("message_key", "message_value")}
    )


def snapshot_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored sensor snapshots."""
    return Dataset(spark, folder).polls().read(spark, SNAPSHOT)


def station_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored station catalogs."""
    return Dataset(spark, folder).catalogs().read(spark, CATALOG)


def flatten_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each snapshot into one reading per sensor."""
    return documents.flatten_readings(snapshot_source(spark, folder))


def flatten_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each catalog into one station record per valid feature."""
    return documents.flatten_stations(station_source(spark, folder))


def split_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longitude, latitude and altitude of each valid feature, keyed by catalog ID and feature index."""
    items = documents.catalog_items(station_source(spark, folder)).filter(
        isnotnull("position") & isnull("cause")
    )
    return items.select(
        "catalog_id",
        col("position").alias("feature"),
        "longitude",
        "latitude",
        "altitude",
    )


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all snapshot and catalog records rejected during ingestion."""
    snapshot_rejects = documents.find_snapshot_rejects(
        snapshot_source(spark, folder)
    ).select(lit("poll"), "snapshot_id", "path", "level")
    catalog_rejects = documents.find_catalog_rejects(
        station_source(spark, folder)
    ).select(lit("catalog"), "catalog_id", "path", "cause")
    return snapshot_rejects.union(catalog_rejects).toDF(
        "kind", "document_id", "path", "fault"
    )


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the stored station records as messages, with keys and values cast to strings."""
    messages = records.encode_records(
        Dataset(spark, folder).stations(), STATION, col("stored_at")
    )
    return messages.select(
        "published_at",
        col("message_key").cast("string"),
        col("message_value").cast("string"),
    )


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reading messages to a new topic and return its messages, hex-encoded."""
    topic = FolderTopic(new_scratch_path(spark))
    topic.publish(Dataset(spark, folder).readings_topic().read(spark))
    return _hex_encode_messages(topic.read(spark))


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the stations topic from the earliest offset and return the messages, hex-encoded."""
    dataset = Dataset(spark, folder)
    sink_topic = FolderTopic(new_scratch_path(spark))
    run = dataset.run_over("station_messages")
    await_queries(
        run.start(
            sink_topic.sink(
                dataset.stations_topic().subscribe(spark, "earliest", run.checkpoint)
            )
        )
    )
    return _hex_encode_messages(sink_topic.read(spark))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message of the readings topic."""
    decoded = records.decode_records(
        Dataset(spark, folder).readings_topic().read(spark), READING
    )
    return decoded.select("message_id", *column_names(READING))


def filter_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to readings in km/h."""
    return Dataset(spark, folder).readings().filter(cleaning.has_unit())


def speed_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each reading's value to the double used by the range check."""
    return (
        Dataset(spark, folder)
        .readings()
        .select(
            "station_id",
            "entry_id",
            "received_at",
            cleaning.numeric_value().alias("value"),
        )
    )


def filter_speed_range(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to readings whose value is within the valid speed range."""
    return Dataset(spark, folder).readings().filter(cleaning.in_speed_range())


def filter_station_match(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to readings where the sensor's station ID matches the reporting station."""
    return Dataset(spark, folder).readings().filter(cleaning.station_matches())


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's raw event time and its parsed timestamp."""
    return cleaning.with_event_ts(Dataset(spark, folder).readings()).select(
        "station_id", "entry_id", "event_time", "event_ts"
    )


def sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid speed reading to its five sliding windows."""
    windowed = (
        Dataset(spark, folder)
        .speeds()
        .select(
            "station_id",
            "entry_id",
            "event_ts",
            DEFAULT_SETTINGS.windows_of("event_ts"),
        )
    )
    return windowed.select(
        "station_id", "entry_id", "event_ts", "window.*"
    ).withColumnsRenamed({"start": "window_start", "end": "window_end"})


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid speed readings with a non-null sensor ID per station and window."""
    return compute_congestion_windows(Dataset(spark, folder).speeds()).select(
        *WINDOW_KEY, "vehicle_count"
    )


def window_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Average the valid speeds per station and window."""
    return compute_congestion_windows(Dataset(spark, folder).speeds()).select(
        *WINDOW_KEY, "avg_speed"
    )


def classify_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Reclassify each stored window using the default congestion rule."""
    label = DEFAULT_RULE.label(col("avg_speed"), col("vehicle_count")).alias(
        "congestion_state"
    )
    return (
        Dataset(spark, folder)
        .stored_windows()
        .select("record_id", "vehicle_count", "avg_speed", label)
    )


def watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job with a ten-minute watermark delay, which leaves more windows open."""
    return congestion_stream_to_store(
        spark, folder, WindowSettings(lateness=10 * MINUTE)
    )


def late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic through the main job in hourly batches, dropping only data late across an hour boundary."""
    return congestion_stream_restart(spark, folder, batch_seconds=HOUR)


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stations topic to a store, restarting from the checkpoint halfway, and return the stored rows."""
    dataset = Dataset(spark, folder)
    store = FolderStore(new_scratch_path(spark))
    messages = dataset.stations_topic().read(spark)
    run = dataset.run_over("station_messages", backlog=False)
    replay(
        messages,
        assign_batches_by_midpoint(messages, "published_at"),
        lambda input_path: store_stations(spark, FolderTopic(input_path), store, run),
    )
    return store.stations(spark).drop("record_id", "message_id")


def store_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored windows into a new store and return its contents."""
    dataset = Dataset(spark, folder)
    store = FolderStore(new_scratch_path(spark))
    windows = stream_parquet(spark, dataset.window_store().path, STORED_WINDOW)
    run = dataset.run_over("stored_windows")
    await_queries(run.start(store.window_sink(windows, run.checkpoint)))
    return store.windows(spark).select(*WINDOW_COLUMNS)


def store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the window store."""
    return Dataset(spark, folder).stored_windows()


def drop_store_id(spark: SparkSession, folder: str) -> DataFrame:
    """Read the station store without its metadata columns."""
    return Dataset(spark, folder).stations().select(*column_names(STATION))


def request_time_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each logged request's lookup time to a UTC timestamp."""
    return lookup.resolve_request_times(Dataset(spark, folder).requests())


def request_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live map's interval at the time each request was received."""
    start, end = lookup.interval_at(col("requested_at"))
    return (
        Dataset(spark, folder)
        .requests()
        .select("request_id", "requested_at", start.alias("lo"), end.alias("hi"))
    )


def filter_overlap(
    spark: SparkSession, folder: str, start: str = MORNING_RUSH
) -> DataFrame:
    """Filter to stored windows that overlap the lookup interval, bounds inclusive."""
    return serving.read_windows_at(
        spark,
        Dataset(spark, folder).window_store(),
        serving.resolve_request_time(spark, start),
    )


def station_key(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each stored window's station ID to a string, the join key for station records."""
    return with_text_id(Dataset(spark, folder).stored_windows()).select(
        "record_id", "station_id"
    )


def distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct station IDs in the window store."""
    return lookup.distinct_stations(Dataset(spark, folder).stored_windows())


def attach_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each stored window to all records for its station."""
    dataset = Dataset(spark, folder)
    return lookup.attach_stations(dataset.stored_windows(), dataset.stations())


def marker_color(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marker colour for each stored window."""
    return maps.with_color(Dataset(spark, folder).stored_windows()).select(
        "record_id", "congestion_state", "color"
    )


def marker_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the popup text for each stored window."""
    return maps.with_label(Dataset(spark, folder).stored_windows()).select(
        "record_id", "label"
    )


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored window and its station's position as JSON for the map."""
    dataset = Dataset(spark, folder)
    return maps.to_map_lines(
        with_position(dataset.stored_windows(), dataset.stations(), altitude=True)
    )
