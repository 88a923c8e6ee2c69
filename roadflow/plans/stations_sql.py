"""DuckDB reference SQL for the queries in ``stations``."""

from roadflow.plans.shared_sql import (
    DECODED_STATIONS,
    CATALOGS,
    HAS_VALID_COORDINATES,
    STORED_WINDOWS,
    WINDOWS,
    to_utc,
)

_VALID_STATIONS = f"""usable AS (
    SELECT * REPLACE ({to_utc("stored_at")} AS stored_at) FROM stored_stations
    WHERE station_id IS NOT NULL AND {HAS_VALID_COORDINATES})"""

STATION_STORE_UPSERT = f"""WITH {DECODED_STATIONS}, {_VALID_STATIONS}
SELECT station_id, longitude, latitude, altitude, updated_at
FROM (
    SELECT station_id, longitude, latitude, altitude, stored_at AS updated_at, 0 AS source, record_id AS id FROM usable
    UNION ALL
    SELECT station_id, longitude, latitude, altitude, published_at, 1, message_id FROM announced
    WHERE station_id IS NOT NULL AND {HAS_VALID_COORDINATES})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC, source DESC, id DESC) = 1"""

STATION_POSITION_HISTORY = f"""WITH {_VALID_STATIONS},
    marked AS (
        SELECT *, longitude IS DISTINCT FROM lag(longitude) OVER w
            OR latitude IS DISTINCT FROM lag(latitude) OVER w AS moved
        FROM usable WINDOW w AS (PARTITION BY station_id ORDER BY stored_at, record_id)),
    numbered AS (
        SELECT *, (sum(moved::INT) OVER (PARTITION BY station_id ORDER BY stored_at, record_id))::INT AS version
        FROM marked)
SELECT station_id, version, longitude, latitude, min(stored_at) AS valid_from,
    lead(min(stored_at)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to, count(*) AS records
FROM numbered GROUP BY station_id, version, longitude, latitude"""

CATALOG_CHANGES = f"""WITH {CATALOGS},
    steps AS (
        SELECT catalog_id, feed, lag(catalog_id) OVER (PARTITION BY feed ORDER BY fetched_at, catalog_id) AS previous_id
        FROM catalogs WHERE json_type(document, '$.features') = 'ARRAY' QUALIFY previous_id IS NOT NULL),
    listed AS (
        SELECT catalog_id AS id, station_id, longitude, latitude FROM features
        WHERE cause IS NULL AND station_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY catalog_id, station_id ORDER BY i DESC) = 1)
SELECT catalog_id, station_id, feed,
    CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'moved' END AS change,
    earlier.longitude AS old_longitude, earlier.latitude AS old_latitude,
    later.longitude AS new_longitude, later.latitude AS new_latitude
FROM (SELECT * FROM steps JOIN listed ON id = previous_id) earlier
FULL JOIN (SELECT * FROM steps JOIN listed ON id = catalog_id) later USING (catalog_id, station_id, feed)
WHERE earlier.longitude IS DISTINCT FROM later.longitude OR earlier.latitude IS DISTINCT FROM later.latitude"""

STATION_COVERAGE = f"""WITH {STORED_WINDOWS},
    listed AS (
        SELECT station_id, count(*) AS records, bool_or({HAS_VALID_COORDINATES}) AS placed FROM stored_stations
        WHERE station_id IS NOT NULL GROUP BY ALL),
    reporting AS (
        SELECT station_id::VARCHAR AS station_id, count(DISTINCT window_start) AS starts,
            max(window_end) AS last_window_end
        FROM stored GROUP BY ALL)
SELECT station_id,
    CASE WHEN starts IS NULL THEN 'silent' WHEN records IS NULL THEN 'unlisted' WHEN placed THEN 'located'
        ELSE 'no_position' END AS status,
    coalesce(records, 0) AS station_records, coalesce(starts, 0) AS windows, last_window_end
FROM listed FULL JOIN reporting USING (station_id)"""

WINDOWS_WITH_POSITION_ASOF = f"""WITH {WINDOWS}, {_VALID_STATIONS}
SELECT w.station_id, window_start, avg_speed, congestion_state, longitude, latitude, stored_at AS position_at
FROM windows w LEFT JOIN usable s ON s.station_id = w.station_id::VARCHAR AND stored_at <= window_start
QUALIFY row_number() OVER (PARTITION BY w.station_id, window_start ORDER BY stored_at DESC, record_id DESC) = 1"""
