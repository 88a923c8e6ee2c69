"""DuckDB reference SQL for the ``ingest`` queries."""

from roadflow.plans.shared_sql import (
    DECODED_STATIONS,
    CATALOGS,
    DECODED_READINGS,
    POLLS,
    READING_COLUMNS,
    SPEEDS,
)

INGEST_SENSOR_SNAPSHOTS = f"""WITH {POLLS} SELECT station_id::VARCHAR AS message_key, {READING_COLUMNS}
FROM flat_readings"""

INGEST_STATION_CATALOGS = f"""WITH {CATALOGS}
SELECT station_id AS message_key, station_id, longitude, latitude, altitude FROM features WHERE cause IS NULL"""

SNAPSHOT_REJECTS = f"WITH {POLLS} SELECT * FROM poll_rejects"

CATALOG_REJECTS = f"WITH {CATALOGS} SELECT * FROM feature_rejects"

STATION_STREAM_TO_STORE = f"WITH {DECODED_STATIONS} SELECT station_id, longitude, latitude, altitude FROM announced"

ARCHIVE_READING_MESSAGES = f"WITH {DECODED_READINGS} SELECT message_id, published_at, {READING_COLUMNS}, malformed FROM decoded"

CLEAN_SPEED_READINGS = f"""WITH {SPEEDS} SELECT station_id, entry_id, sensor_name, event_ts, value, received_at
FROM speeds"""
