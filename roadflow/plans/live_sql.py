"""DuckDB reference SQL for the ``live`` queries."""

from roadflow.plans.shared_sql import (
    DECODED_STATIONS,
    CLOSED_WINDOWS,
    COMPUTED_WINDOWS,
    DECODED_READINGS,
    IS_VALID,
    JAMMED,
    HAS_VALID_COORDINATES,
    POSITIONS,
    SPEEDS,
    STORED_WINDOWS,
    TOPIC_SPEEDS,
    WINDOW_COLUMNS,
    POSITION_JOIN,
    color,
)

STREAM_DEDUP_READINGS = (
    f"WITH {SPEEDS} SELECT DISTINCT station_id, entry_id, event_ts, value FROM speeds"
)

STREAM_PROVISIONAL_WINDOWS = (
    f"WITH {TOPIC_SPEEDS}, {COMPUTED_WINDOWS} SELECT * FROM computed"
)

STREAM_LIVE_MAP = f"""WITH {TOPIC_SPEEDS}, {CLOSED_WINDOWS}, {POSITIONS}
SELECT {WINDOW_COLUMNS}, longitude, latitude, {color("congestion_state")} AS color FROM closed {POSITION_JOIN}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY window_start DESC) = 1"""

STREAM_CONGESTION_ALERTS = f"""WITH {STORED_WINDOWS},
    firsts AS (
        SELECT *, {JAMMED} AS jammed FROM stored
        QUALIFY row_number() OVER (PARTITION BY station_id, window_start ORDER BY record_id) = 1),
    settled AS (
        SELECT * FROM firsts WINDOW w AS (PARTITION BY station_id ORDER BY window_start)
        QUALIFY jammed = lag(jammed) OVER w AND jammed = lag(jammed, 2) OVER w)
SELECT station_id, window_start, CASE WHEN jammed THEN 'jam' ELSE 'clear' END AS alert, avg_speed, congestion_state
FROM settled QUALIFY jammed != lag(jammed, 1, false) OVER (PARTITION BY station_id ORDER BY window_start)"""

STREAM_LATEST_SENSOR_VALUES = f"""WITH {SPEEDS}
SELECT station_id, entry_id, event_ts, value, received_at FROM speeds
WHERE entry_id IS NOT NULL AND event_ts <= received_at + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY station_id, entry_id ORDER BY event_ts DESC, received_at DESC, value DESC) = 1"""

STREAM_SILENT_STATIONS = f"""WITH {SPEEDS},
    marked AS (
        SELECT station_id, event_ts, count(*) AS readings,
            CASE WHEN event_ts <= lag(event_ts) OVER (PARTITION BY station_id ORDER BY event_ts) + INTERVAL 3 MINUTE
                THEN 0 ELSE 1 END AS begins
        FROM speeds GROUP BY station_id, event_ts),
    numbered AS (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY event_ts) AS session FROM marked)
SELECT station_id, min(event_ts) AS first_at, max(event_ts) AS last_at, max(event_ts) + INTERVAL 3 MINUTE AS silent_at,
    sum(readings)::BIGINT AS readings
FROM numbered GROUP BY station_id, session HAVING silent_at <= (SELECT max(event_ts) FROM speeds) - INTERVAL 1 MINUTE"""

STREAM_FEED_HEALTH = f"""WITH {DECODED_READINGS}
SELECT date_trunc('minute', published_at) AS minute_start, count(*) AS messages,
    count(*) FILTER (malformed) AS malformed, count(*) FILTER ({IS_VALID}) AS valid,
    count(*) FILTER ({IS_VALID} AND event_ts < published_at - INTERVAL 2 MINUTE) AS stale,
    count(DISTINCT station_id) FILTER ({IS_VALID}) AS stations
FROM decoded GROUP BY minute_start"""

STREAM_READINGS_WITH_POSITIONS = f"""WITH {TOPIC_SPEEDS}, {DECODED_STATIONS}
SELECT r.message_id, r.station_id, event_ts, value, longitude, latitude, s.published_at AS position_at
FROM speeds r LEFT JOIN (SELECT * FROM announced WHERE {HAS_VALID_COORDINATES}) s
    ON s.station_id = r.station_id::VARCHAR AND s.published_at <= r.published_at
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY s.published_at DESC, s.message_id DESC) = 1"""
