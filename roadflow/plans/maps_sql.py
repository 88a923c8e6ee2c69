"""DuckDB reference SQL for the ``maps`` queries."""

from roadflow.plans.shared_sql import (
    IN_MORNING_RUSH,
    JAMMED,
    POPUP_TEXT,
    POSITIONS,
    REQUESTS,
    STORED_WINDOWS,
    WINDOW_COLUMNS,
    WINDOWS,
    POSITION_JOIN,
    color,
    located,
    overlaps_interval,
)

HISTORICAL_SNAPSHOT = f"WITH {STORED_WINDOWS}, shown AS (SELECT * FROM stored WHERE {IN_MORNING_RUSH}) {located('shown')}"

LIVE_SNAPSHOT = f"""WITH {STORED_WINDOWS},
    shown AS (
        SELECT * FROM stored, (SELECT time_bucket(INTERVAL 5 MINUTE, max(window_end)) AS hi FROM stored)
        WHERE {overlaps_interval("hi")})
{located("shown")}"""

STATIONS_WITH_TRAFFIC = f"""WITH {STORED_WINDOWS}
SELECT station_id, longitude, latitude, altitude FROM stored_stations
WHERE station_id IN (SELECT station_id::VARCHAR FROM stored WHERE {IN_MORNING_RUSH})"""

REQUEST_INTERVALS = f"WITH {REQUESTS} SELECT request_id, mode, hi - INTERVAL 5 MINUTE AS lo, hi FROM requests"

REQUESTED_SNAPSHOTS = f"""WITH {REQUESTS}, {WINDOWS}, {POSITIONS}
SELECT hi, station_id, window_start, requests, vehicle_count, avg_speed, congestion_state, longitude, latitude
FROM (SELECT hi, count(*) AS requests FROM requests GROUP BY hi) JOIN windows ON {overlaps_interval("hi")} {POSITION_JOIN}"""

REQUEST_ANSWER_SUMMARY = f"""WITH {REQUESTS}, {WINDOWS},
    shown AS (
        SELECT hi, count(*) AS windows, count(DISTINCT station_id) AS stations,
            count(DISTINCT station_id) FILTER ({JAMMED}) AS jammed_stations
        FROM (SELECT DISTINCT hi FROM requests) JOIN windows ON {overlaps_interval("hi")} GROUP BY hi)
SELECT request_id, hi, coalesce(windows, 0) AS windows, coalesce(stations, 0) AS stations,
    coalesce(jammed_stations, 0) AS jammed_stations
FROM requests LEFT JOIN shown USING (hi)"""

MAP_MARKERS = f"""WITH {STORED_WINDOWS}
SELECT record_id, station_id, window_start, {color("congestion_state")} AS color, {POPUP_TEXT} AS label FROM stored"""

LATEST_STATION_STATE = f"""WITH {STORED_WINDOWS}, {POSITIONS}
SELECT {WINDOW_COLUMNS}, longitude, latitude, window_end < max(window_end) OVER () - INTERVAL 5 MINUTE AS stale
FROM stored {POSITION_JOIN}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY window_start DESC, record_id DESC) = 1"""

MAP_PLAYBACK_FRAMES = f"""WITH {WINDOWS},
    frames AS (
        SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, window_start) + to_minutes(5 * n) AS frame_at
        FROM windows, range(4) AS steps(n)),
    markers AS (
        SELECT frame_at, station_id, count(*) AS windows, min(avg_speed) AS min_speed,
            CASE WHEN bool_or(congestion_state = 'Full stop') THEN 'Full stop'
                WHEN bool_or(congestion_state = 'Heavy traffic') THEN 'Heavy traffic'
                WHEN bool_or(congestion_state = 'Slightly congested') THEN 'Slightly congested'
                WHEN bool_or(congestion_state = 'Not congested') THEN 'Not congested' END AS worst_state
        FROM frames JOIN windows ON {overlaps_interval("frame_at")} GROUP BY frame_at, station_id)
SELECT *, {color("worst_state")} AS color FROM markers"""

CONGESTION_GRID_HEATMAP = f"""WITH {WINDOWS}, {POSITIONS}
SELECT date_trunc('hour', window_start) AS hour_start, floor(longitude * 8)::INT AS cell_x,
    floor(latitude * 16)::INT AS cell_y, count(DISTINCT station_id) AS stations, count(*) AS windows,
    count(*) FILTER ({JAMMED}) AS jammed_windows, avg(avg_speed) AS mean_speed
FROM windows JOIN positions ON id = station_id::VARCHAR GROUP BY ALL"""
