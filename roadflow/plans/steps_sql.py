"""DuckDB reference SQL for the queries in ``steps``."""

from roadflow.plans.shared_sql import (
    DECODED_STATIONS,
    WINDOW_ASSIGNMENTS,
    CATALOGS,
    COMPUTED_WINDOWS,
    DECODED_READINGS,
    IN_MORNING_RUSH,
    POLLS,
    POPUP_TEXT,
    READING_COLUMNS,
    READINGS,
    REQUESTS,
    SPEEDS,
    STORED_WINDOWS,
    TOPIC_SPEEDS,
    WINDOW_COLUMNS,
    color,
    label,
    located,
    build_replay_query,
    to_utc,
)

_HEX_MESSAGE_COLUMNS = f"""message_id, {to_utc('published_at')} AS published_at, hex(message_key) AS message_key,
    hex(message_value) AS message_value"""
_RECEIVED_READINGS = (
    f"WITH {READINGS} SELECT {READING_COLUMNS}, received_at FROM readings"
)

SNAPSHOT_SOURCE = f"SELECT snapshot_id, feed, {to_utc('fetched_at')} AS fetched_at, body FROM sensor_snapshots"

STATION_SOURCE = f"SELECT catalog_id, feed, {to_utc('fetched_at')} AS fetched_at, body FROM station_catalogs"

FLATTEN_READINGS = f"WITH {POLLS} SELECT * FROM flat_readings"

FLATTEN_STATIONS = f"""WITH {CATALOGS} SELECT station_id, longitude, latitude, altitude, fetched_at FROM features
WHERE cause IS NULL"""

SPLIT_COORDINATES = f"""WITH {CATALOGS} SELECT catalog_id, i::INT AS feature, longitude, latitude, altitude
FROM features WHERE cause IS NULL"""

REJECT_MALFORMED = f"""WITH {POLLS}, {CATALOGS}
SELECT 'poll' AS kind, snapshot_id AS document_id, path, level AS fault FROM poll_rejects
UNION ALL SELECT 'catalog', catalog_id, path, cause FROM feature_rejects"""

TOPIC_SINK = f"SELECT {_HEX_MESSAGE_COLUMNS} FROM reading_messages"

TOPIC_SOURCE = f"SELECT {_HEX_MESSAGE_COLUMNS} FROM station_messages"

DECODE_RECORDS = (
    f"WITH {DECODED_READINGS} SELECT message_id, {READING_COLUMNS} FROM decoded"
)

FILTER_UNIT = f"{_RECEIVED_READINGS} WHERE unit = 'km/h'"

SPEED_TO_DOUBLE = f"""WITH {READINGS} SELECT station_id, entry_id, received_at, TRY_CAST(value AS DOUBLE) AS value
FROM readings"""

FILTER_SPEED_RANGE = f"{_RECEIVED_READINGS} WHERE value >= 0 AND value < 150"

FILTER_STATION_MATCH = (
    f"{_RECEIVED_READINGS} WHERE station_id = station_id_sensor_value"
)

PARSE_EVENT_TIME = (
    f"WITH {READINGS} SELECT station_id, entry_id, event_time, event_ts FROM readings"
)

SLIDING_WINDOW = f"""WITH {SPEEDS}, {WINDOW_ASSIGNMENTS} SELECT station_id, entry_id, event_ts, window_start, window_end
FROM assigned"""

WINDOW_COUNT = f"WITH {SPEEDS}, {COMPUTED_WINDOWS} SELECT station_id, window_start, vehicle_count FROM computed"

WINDOW_AVG_SPEED = f"WITH {SPEEDS}, {COMPUTED_WINDOWS} SELECT station_id, window_start, avg_speed FROM computed"

CLASSIFY_CONGESTION = f"""SELECT record_id, vehicle_count, avg_speed,
    {label('avg_speed', 'vehicle_count')} AS congestion_state FROM stored_windows"""

WATERMARK = f"""WITH {TOPIC_SPEEDS}, {COMPUTED_WINDOWS}
SELECT * FROM computed WHERE window_end <= (SELECT max(event_ts) FROM speeds) - INTERVAL 10 MINUTE"""

LATE_DATA = build_replay_query("1 HOUR")

CHECKPOINT_RESUME = f"""WITH {DECODED_STATIONS} SELECT published_at AS stored_at, station_id, longitude, latitude, altitude
FROM announced"""

STORE_SINK = f"WITH {STORED_WINDOWS} SELECT {WINDOW_COLUMNS} FROM stored"

STORE_SCAN = f"WITH {STORED_WINDOWS} SELECT * FROM stored"

DROP_STORE_ID = "SELECT station_id, longitude, latitude, altitude FROM stored_stations"

REQUEST_TIME_UTC = f"WITH {REQUESTS} SELECT request_id, mode, asked_at FROM requests"

REQUEST_INTERVAL = f"""SELECT request_id, requested_at, hi - INTERVAL 5 MINUTE AS lo, hi
FROM (SELECT request_id, {to_utc("requested_at")} AS requested_at,
    time_bucket(INTERVAL 5 MINUTE, {to_utc("requested_at")}) AS hi FROM map_requests)"""

FILTER_OVERLAP = f"WITH {STORED_WINDOWS} SELECT * FROM stored WHERE {IN_MORNING_RUSH}"

STATION_KEY = "SELECT record_id, station_id::VARCHAR AS station_id FROM stored_windows"

DISTINCT_STATIONS = (
    "SELECT DISTINCT station_id::VARCHAR AS station_id FROM stored_windows"
)

ATTACH_STATIONS = f"WITH {STORED_WINDOWS} {located('stored')}"

MARKER_COLOR = f"SELECT record_id, congestion_state, {color('congestion_state')} AS color FROM stored_windows"

MARKER_LABEL = f"SELECT record_id, {POPUP_TEXT} AS label FROM stored_windows"
