"""DuckDB SQL fragments shared by the other ``_sql`` modules.

The statements define each query's expected result, favouring simplicity even if it takes cross joins or recursion.
They read a dataset's tables as views of the same names and return timezone-naive UTC timestamps.
"""

from roadflow.schemas import READING, WINDOW, column_names


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def local(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to Helsinki local time."""
    return f"timezone('Europe/Helsinki', timezone('UTC', {timestamp}))"


def _parse_local_timestamp(text: str, seconds_pattern: str) -> str:
    pattern = (
        rf"\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d{seconds_pattern}(Z|[+-]\d\d:\d\d)?"
    )
    naive_text = rf"regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({naive_text} AS TIMESTAMP) END"


def _parse_utc_offset(text: str) -> str:
    minutes = f"TRY_CAST({text}[-5:-4] AS INT) * 60 + TRY_CAST({text}[-2:] AS INT)"
    return rf"""to_minutes(CASE WHEN regexp_matches({text}, '\+\d\d:\d\d$') THEN {minutes}
        WHEN regexp_matches({text}, '-\d\d:\d\d$') THEN -({minutes}) ELSE 0 END)"""


def json_object(text: str) -> str:
    """Return SQL that yields the text if it is a valid JSON object, otherwise NULL."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_integer(json: str, path: str) -> str:
    """Return SQL that extracts a JSON integer as BIGINT, or NULL for any other type."""
    return f"""CASE WHEN json_type({json}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({json} ->> '{path}' AS BIGINT) END"""


def json_number(json: str, path: str) -> str:
    """Return SQL that extracts a JSON number as DOUBLE, or NULL for any other type."""
    return f"""CASE WHEN json_type({json}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST({json} ->> '{path}' AS DOUBLE) END"""


def label(
    speed: str,
    count: str,
    stop_kmh="5",
    heavy_kmh="15",
    slight_kmh="35",
    slight_count="20",
    heavy_count="50",
    stop_count="100",
) -> str:
    """Return SQL that classifies the congestion state using the given speed and count thresholds."""
    return f"""CASE
        WHEN {speed} <= {stop_kmh} AND {count} > {stop_count} THEN 'Full stop'
        WHEN {speed} > {stop_kmh} AND {speed} <= {heavy_kmh} OR {count} > {heavy_count} AND {count} <= {stop_count} THEN 'Heavy traffic'
        WHEN {speed} > {heavy_kmh} AND {speed} <= {slight_kmh} OR {count} > {slight_count} AND {count} <= {heavy_count} THEN 'Slightly congested'
        ELSE 'Not congested' END"""


def color(state: str) -> str:
    """Return SQL that maps a congestion state to its marker colour."""
    return f"""CASE {state} WHEN 'Full stop' THEN 'black' WHEN 'Heavy traffic' THEN 'red'
        WHEN 'Slightly congested' THEN 'yellow' WHEN 'Not congested' THEN 'green' ELSE 'gray' END"""


def distance(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
            * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


EVENT_TS = f"({_parse_local_timestamp('event_time', r':\d\d(\.\d+)?')} - {_parse_utc_offset('event_time')})"
IS_SPEED = "unit = 'km/h' AND value >= 0 AND value < 150"
IS_VALID = (
    f"{IS_SPEED} AND station_id = station_id_sensor_value AND event_ts IS NOT NULL"
)
HAS_VALID_COORDINATES = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
JAMMED = "congestion_state IN ('Heavy traffic', 'Full stop')"
READING_COLUMNS = ", ".join(column_names(READING))
WINDOW_COLUMNS = ", ".join(column_names(WINDOW))

READINGS = f"""readings AS (
    SELECT {READING_COLUMNS}, {to_utc("received_at")} AS received_at, {EVENT_TS} AS event_ts FROM sensor_readings)"""
SPEEDS = f"{READINGS}, speeds AS (SELECT * FROM readings WHERE {IS_VALID})"


def _select_payloads(table: str) -> str:
    return f"""SELECT message_id, {to_utc("published_at")} AS published_at, {json_object("text")} AS payload
        FROM (SELECT *, TRY(decode(message_value)) AS text FROM {table})"""


DECODED_READINGS = f"""decoded AS (
    SELECT *, {EVENT_TS} AS event_ts FROM (
        SELECT message_id, published_at, payload ->> '$.event_time' AS event_time,
            {json_integer("payload", "$.station_id")} AS station_id,
            {json_integer("payload", "$.entry_id")} AS entry_id,
            {json_integer("payload", "$.station_id_sensor_value")} AS station_id_sensor_value,
            payload ->> '$.sensor_name' AS sensor_name, payload ->> '$.sensor_short_name' AS sensor_short_name,
            payload ->> '$.unit' AS unit, {json_number("payload", "$.value")} AS value, payload IS NULL AS malformed
        FROM ({_select_payloads("reading_messages")})))"""
TOPIC_SPEEDS = f"{DECODED_READINGS}, speeds AS (SELECT * FROM decoded WHERE {IS_VALID})"

DECODED_STATIONS = f"""announced AS (
    SELECT message_id, published_at, payload ->> '$.station_id' AS station_id,
        {json_number("payload", "$.longitude")} AS longitude, {json_number("payload", "$.latitude")} AS latitude,
        {json_number("payload", "$.altitude")} AS altitude
    FROM ({_select_payloads("station_messages")}))"""

# The window CTEs below require a preceding `speeds` CTE.
WINDOW_ASSIGNMENTS = """assigned AS (
    SELECT speeds.*, date_trunc('minute', event_ts) - to_minutes(back) AS window_start,
        date_trunc('minute', event_ts) + to_minutes(5 - back) AS window_end
    FROM speeds, range(5) AS steps(back))"""
WINDOW_AGGREGATES = f"""station_id, window_start, window_end, count(entry_id) AS vehicle_count, avg(value) AS avg_speed,
    {label("avg(value)", "count(entry_id)")} AS congestion_state"""
COMPUTED_WINDOWS = f"""{WINDOW_ASSIGNMENTS}, computed AS (
    SELECT {WINDOW_AGGREGATES} FROM assigned GROUP BY station_id, window_start, window_end)"""
CLOSED_WINDOWS = f"""{COMPUTED_WINDOWS}, closed AS (
    SELECT * FROM computed WHERE window_end <= (SELECT max(event_ts) FROM speeds) - INTERVAL 1 MINUTE)"""

STORED_WINDOWS = f"""stored AS (
    SELECT record_id, station_id, {to_utc("window_start")} AS window_start, {to_utc("window_end")} AS window_end,
        vehicle_count, avg_speed, congestion_state
    FROM stored_windows)"""
WINDOWS = f"""{STORED_WINDOWS}, windows AS (
    SELECT {WINDOW_COLUMNS} FROM stored
    QUALIFY row_number() OVER (PARTITION BY station_id, window_start ORDER BY record_id DESC) = 1)"""

POSITIONS = f"""positions AS (
    SELECT station_id AS id, longitude, latitude, altitude FROM stored_stations
    WHERE station_id IS NOT NULL AND {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY record_id DESC) = 1)"""
POSITION_JOIN = "LEFT JOIN positions ON id = station_id::VARCHAR"

# To handle DST, resolve a local time with the previous day's UTC offset first, then try the next day's.
REQUESTS = f"""requests AS (
    SELECT request_id, mode, asked_at, time_bucket(INTERVAL 5 MINUTE, asked_at) AS hi FROM (
        SELECT request_id, CASE WHEN live THEN 'live' WHEN wall IS NULL THEN 'invalid' ELSE 'historical' END AS mode,
            CASE WHEN live THEN {to_utc("requested_at")}
                WHEN regexp_matches(start_text, '(Z|[+-]\\d\\d:\\d\\d)$') THEN wall - {_parse_utc_offset("start_text")}
                WHEN {local("by_earlier")} != wall AND {local("by_later")} = wall THEN by_later
                ELSE by_earlier END AS asked_at
        FROM (
            SELECT *, wall - ({local("wall - INTERVAL 1 DAY")} - (wall - INTERVAL 1 DAY)) AS by_earlier,
                wall - ({local("wall + INTERVAL 1 DAY")} - (wall + INTERVAL 1 DAY)) AS by_later
            FROM (
                SELECT *, coalesce(start_text, '') = '' AS live,
                    {_parse_local_timestamp("start_text", r"(:\d\d(\.\d+)?)?")} AS wall
                FROM map_requests))))"""


def _unnest_json_array(
    relation: str, json: str, path: str, element_alias: str, index_alias: str
) -> str:
    return f"""SELECT * EXCLUDE ({json}, items), unnest(items)::VARCHAR AS {element_alias},
            generate_subscripts(items, 1) - 1 AS {index_alias}
        FROM (SELECT *, json_extract({json}, '{path}[*]') AS items FROM {relation}
            WHERE json_type({json}, '{path}') = 'ARRAY')"""


POLLS = f"""polls AS (
    SELECT snapshot_id, feed, {to_utc("fetched_at")} AS fetched_at, {json_object("body")} AS document
    FROM sensor_snapshots),
    poll_stations AS (
        SELECT *, {json_integer("station", "$.id")} AS station_id
        FROM ({_unnest_json_array("polls", "document", "$.stations", "station", "i")})),
    poll_sensors AS ({_unnest_json_array("poll_stations", "station", "$.sensorValues", "sensor", "j")}),
    flat_readings AS (
        SELECT sensor ->> '$.measuredTime' AS event_time, station_id, {json_integer("sensor", "$.id")} AS entry_id,
            {json_integer("sensor", "$.stationId")} AS station_id_sensor_value, sensor ->> '$.name' AS sensor_name,
            sensor ->> '$.shortName' AS sensor_short_name, sensor ->> '$.unit' AS unit,
            {json_number("sensor", "$.value")} AS value, fetched_at
        FROM poll_sensors WHERE json_type(sensor) = 'OBJECT'),
    poll_rejects AS (
        SELECT snapshot_id, '$' AS path, 'document' AS level, NULL::BIGINT AS station_id,
            CASE WHEN document IS NULL THEN 'body is no complete JSON object' ELSE 'stations is no array' END AS reason
        FROM polls WHERE document IS NULL OR json_type(document, '$.stations') != 'ARRAY'
        UNION ALL
        SELECT snapshot_id, '$.stations[' || i || ']', 'station', station_id,
            CASE WHEN json_type(station) = 'OBJECT' THEN 'sensorValues is no array' ELSE 'station is no object' END
        FROM poll_stations WHERE coalesce(json_type(station), 'NULL') != 'OBJECT'
            OR json_type(station, '$.sensorValues') != 'ARRAY'
        UNION ALL
        SELECT snapshot_id, '$.stations[' || i || '].sensorValues[' || j || ']', 'sensor', station_id,
            'sensor is no object'
        FROM poll_sensors WHERE coalesce(json_type(sensor), 'NULL') != 'OBJECT')"""

CATALOGS = f"""catalogs AS (
    SELECT catalog_id, feed, {to_utc("fetched_at")} AS fetched_at, {json_object("body")} AS document
    FROM station_catalogs),
    features AS (
        SELECT catalog_id, fetched_at, i,
            CASE WHEN json_type(feature, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                THEN feature ->> '$.id' END AS station_id,
            {json_number("feature", "$.geometry.coordinates[0]")} AS longitude,
            {json_number("feature", "$.geometry.coordinates[1]")} AS latitude,
            CASE WHEN json_type(feature, '$.geometry.coordinates') IS NULL THEN 0.0
                ELSE {json_number("feature", "$.geometry.coordinates[2]")} END AS altitude,
            CASE WHEN coalesce(json_type(feature), 'NULL') != 'OBJECT' THEN 'feature'
                WHEN json_type(feature, '$.geometry') != 'OBJECT' THEN 'geometry'
                WHEN json_type(feature, '$.geometry.coordinates') != 'ARRAY'
                    OR json_array_length(feature, '$.geometry.coordinates') < 3 THEN 'coordinates' END AS cause
        FROM ({_unnest_json_array("catalogs", "document", "$.features", "feature", "i")})),
    feature_rejects AS (
        SELECT catalog_id, '$' AS path, 'document' AS cause, NULL::VARCHAR AS station_id
        FROM catalogs WHERE document IS NULL OR json_type(document, '$.features') != 'ARRAY'
        UNION ALL
        SELECT catalog_id, '$.features[' || i || ']', cause, station_id FROM features WHERE cause IS NOT NULL)"""


def located(windows: str, stations: str = "stored_stations") -> str:
    """Return SQL that left joins each window to all records for its station."""
    return f"""SELECT w.station_id::VARCHAR AS station_id, window_start, window_end, vehicle_count, avg_speed,
            congestion_state, longitude, latitude, altitude
        FROM {windows} w LEFT JOIN {stations} s ON s.station_id = w.station_id::VARCHAR"""


def overlaps_interval(interval_end: str) -> str:
    """Return a SQL predicate for windows overlapping the five minutes up to ``interval_end``, bounds inclusive."""
    return f"window_start <= {interval_end} AND window_end >= {interval_end} - INTERVAL 5 MINUTE"


IN_MORNING_RUSH = overlaps_interval("TIMESTAMP '2024-10-24 05:05'")

# Round the speed from the full decimal expansion of its floating-point value.
POPUP_TEXT = """'Station ID: ' || station_id || '<br>Vehicle Count: ' || vehicle_count || '<br>Avg Speed: '
    || round(printf('%.30f', abs(avg_speed))::DECIMAL(38, 30), 2)::DECIMAL(10, 2)
    || '<br>Congestion: ' || congestion_state"""


def build_replay_query(batch_interval: str) -> str:
    """Return SQL for the windows finalized when the readings topic is replayed in batches of ``batch_interval``."""
    return f"""WITH {TOPIC_SPEEDS}, {WINDOW_ASSIGNMENTS},
    batches AS (
        SELECT time_bucket(INTERVAL {batch_interval}, published_at) AS batch, max(event_ts) AS newest FROM speeds
        GROUP BY batch),
    clocks AS (
        SELECT batch, max(newest)
            OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS clock
        FROM batches)
SELECT {WINDOW_AGGREGATES}
FROM assigned JOIN clocks ON batch = time_bucket(INTERVAL {batch_interval}, published_at)
WHERE (clock IS NULL OR window_end > clock) AND window_end <= (SELECT max(event_ts) FROM speeds) - INTERVAL 1 MINUTE
GROUP BY station_id, window_start, window_end"""
