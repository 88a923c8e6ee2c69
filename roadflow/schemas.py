"""Schema definitions for each pipeline stage, from sensor poll to map."""

# Raw sensor feed responses, one JSON document per row.
SNAPSHOT = "snapshot_id bigint, feed string, fetched_at timestamp, body string"
CATALOG = "catalog_id bigint, feed string, fetched_at timestamp, body string"

# Records rejected during ingestion, and the ingestion outcome of each response.
_REJECT_FIELDS = "offending_text string, fetched_at timestamp"
SNAPSHOT_REJECT = f"snapshot_id bigint, path string, level string, station_id bigint, reason string, {_REJECT_FIELDS}"
CATALOG_REJECT = (
    f"catalog_id bigint, path string, cause string, station_id string, {_REJECT_FIELDS}"
)
LEDGER = (
    "kind string, document_id bigint, feed string, fetched_at timestamp, origin string, "
    "size_bytes bigint, outcome string, published bigint, rejected bigint"
)

# A message on either topic. Ingestion assigns IDs that are unique per topic and increase in publish order.
MESSAGE = "message_id bigint, published_at timestamp, message_key binary, message_value binary"

# On a folder topic, an ingested reading also carries its snapshot ID and zero-based indexes within that snapshot.
POLL_POSITION = "snapshot_id bigint, station_index int, sensor_index int"

# The JSON payloads of the readings topic and the stations topic.
READING = (
    "event_time string, station_id bigint, entry_id bigint, station_id_sensor_value bigint, "
    "sensor_name string, sensor_short_name string, unit string, value double"
)
STATION = "station_id string, longitude double, latitude double, altitude double"

# The reading fields needed for congestion detection. Decoding fewer fields is faster.
SPEED_READING = (
    "event_time string, station_id bigint, entry_id bigint, station_id_sensor_value bigint, "
    "unit string, value double"
)

# Persisted readings: with their arrival time, and as stored in the topic archive.
RECEIVED_READING = f"{READING}, received_at timestamp"
ARCHIVED_READING = (
    f"message_id bigint, published_at timestamp, {READING}, malformed boolean"
)

# vehicle_count counts speed readings that identify their sensor, not vehicles.
WINDOW = (
    "station_id bigint, window_start timestamp, window_end timestamp, "
    "vehicle_count bigint, avg_speed double, congestion_state string"
)

# A window with running totals for incremental aggregation, and its count before the last update.
WINDOW_WITH_TOTALS = (
    f"{WINDOW}, readings bigint, speed_sum double, previous_count bigint"
)

# Aggregates over a station's windows that start in the same period.
WINDOW_SUMMARY = (
    "station_id bigint, period_start timestamp, windows bigint, jammed_windows bigint, "
    "mean_speed double, min_speed double"
)

# The two append-only stores. Within a station, record_id increases in insertion order.
# Streamed station records with the same timestamp share a record_id; an extra message_id column breaks ties.
STORED_WINDOW = f"record_id bigint, {WINDOW}"
STORED_STATION = f"record_id bigint, stored_at timestamp, {STATION}"

MAP_REQUEST = "request_id bigint, requested_at timestamp, start_text string"


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the flat schemas above."""
    return [field.split()[0] for field in schema.split(",")]
