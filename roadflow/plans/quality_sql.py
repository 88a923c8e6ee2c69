"""DuckDB reference SQL for the ``quality`` queries."""

from roadflow.plans.shared_sql import (
    POLLS,
    READINGS,
    SPEEDS,
    STORED_WINDOWS,
    TOPIC_SPEEDS,
    json_object,
    to_utc,
)

LATE_READING_REPORT = f"""WITH {TOPIC_SPEEDS},
    clocked AS (
        SELECT *, max(event_ts)
            OVER (ORDER BY published_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS clock
        FROM speeds),
    missed AS (
        SELECT station_id, delay_minutes,
            count(*) FILTER (date_trunc('minute', event_ts) + to_minutes(k) <= clock - to_minutes(delay_minutes))
                AS windows
        FROM clocked, (VALUES (1), (2), (5), (10)) AS delays(delay_minutes), range(1, 6) AS ends(k)
        GROUP BY message_id, station_id, delay_minutes)
SELECT station_id, delay_minutes, count(*) AS readings,
    count(*) FILTER (windows BETWEEN 1 AND 4) AS partly_late, count(*) FILTER (windows = 5) AS fully_late
FROM missed GROUP BY ALL"""

CLEANING_LOSS_REPORT = f"""WITH {READINGS},
    counted AS (
        SELECT received_at::DATE AS received_date, station_id,
            CASE WHEN unit IS DISTINCT FROM 'km/h' THEN 'unit'
                WHEN value IS NULL OR isnan(value) OR value < 0 OR value >= 150 THEN 'speed'
                WHEN NOT coalesce(station_id = station_id_sensor_value, false) THEN 'station'
                WHEN event_ts IS NULL THEN 'time' ELSE 'kept' END AS outcome,
            count(*) AS readings
        FROM readings GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY received_date, station_id) AS share FROM counted"""

PAYLOAD_SCHEMA_DRIFT = f"""WITH texts AS (
        SELECT 'readings' AS topic, message_id, published_at, TRY(decode(message_value)) AS text FROM reading_messages
        UNION ALL SELECT 'stations', message_id, published_at, TRY(decode(message_value)) FROM station_messages),
    payloads AS (
        SELECT topic, message_id, {to_utc("published_at")} AS published_at, {json_object("text")} AS payload FROM texts),
    fields AS (
        SELECT topic, published_at, field.key AS field,
            CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN field.type = 'VARCHAR' THEN 'string'
                ELSE lower(field.type) END AS json_type
        FROM payloads, json_each(payload) AS field
        QUALIFY row_number() OVER (PARTITION BY topic, message_id, field.key ORDER BY field.id DESC) = 1
        UNION ALL SELECT topic, published_at, '', 'malformed' FROM payloads WHERE payload IS NULL)
SELECT topic, field, json_type, count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen
FROM fields GROUP BY ALL"""

FEED_POLL_GAPS = f"""WITH {POLLS},
    judged AS (
        SELECT feed, fetched_at, coalesce(json_type(document, '$.stations') = 'ARRAY', false) AS good FROM polls),
    pauses AS (
        SELECT feed, lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end
        FROM (SELECT DISTINCT feed, fetched_at FROM judged WHERE good))
SELECT *, (SELECT count(*) FROM judged
    WHERE NOT good AND judged.feed = pauses.feed AND fetched_at > gap_start AND fetched_at < gap_end) AS failed_polls
FROM pauses WHERE gap_end > gap_start + INTERVAL 90 SECOND"""

STATION_OUTAGES = f"""WITH {STORED_WINDOWS},
    active AS (
        SELECT window_start, row_number() OVER (ORDER BY window_start) AS number FROM stored GROUP BY window_start),
    spans AS (SELECT station_id, min(window_start) AS opened, max(window_start) AS closed FROM stored GROUP BY ALL),
    missed AS (
        SELECT *, number - row_number() OVER (PARTITION BY station_id ORDER BY number) AS run
        FROM (SELECT * FROM spans JOIN active ON window_start BETWEEN opened AND closed)
        ANTI JOIN stored USING (station_id, window_start))
SELECT station_id, min(window_start) AS first_missed, max(window_start) AS last_missed, count(*) AS missed_windows
FROM missed GROUP BY station_id, run"""

READING_DELAY_REPORT = f"""WITH {READINGS},
    delays AS (
        SELECT station_id, floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000)::BIGINT AS delay
        FROM readings WHERE station_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT station_id, count(*) AS readings, count(*) FILTER (delay > 60000) AS over_minute,
    count(*) FILTER (delay < 0) AS from_future,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
    max(delay) AS max_ms
FROM delays GROUP BY station_id"""


def _most_frequent(column: str) -> str:
    return f"""SELECT station_id, entry_id, {column} FROM sensor_readings WHERE {column} IS NOT NULL
        GROUP BY station_id, entry_id, {column}
        QUALIFY row_number() OVER (PARTITION BY station_id, entry_id ORDER BY count(*) DESC, {column}) = 1"""


SENSOR_INVENTORY = f"""WITH {READINGS},
    sensors AS (
        SELECT station_id, entry_id, count(DISTINCT sensor_name) AS name_variants, count(*) AS readings,
            min(received_at) AS first_received, max(received_at) AS last_received
        FROM readings WHERE station_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY ALL)
SELECT station_id, entry_id, sensor_name, unit, name_variants, readings, first_received, last_received
FROM sensors LEFT JOIN ({_most_frequent("sensor_name")}) USING (station_id, entry_id)
LEFT JOIN ({_most_frequent("unit")}) USING (station_id, entry_id)"""

STUCK_SENSORS = f"""WITH {SPEEDS},
    measured AS (
        SELECT station_id, entry_id, event_ts, max(value) AS value FROM speeds WHERE entry_id IS NOT NULL GROUP BY ALL),
    marked AS (
        SELECT *, CASE WHEN value = lag(value) OVER w AND event_ts <= lag(event_ts) OVER w + INTERVAL 10 MINUTE THEN 0
            ELSE 1 END AS begins
        FROM measured WINDOW w AS (PARTITION BY station_id, entry_id ORDER BY event_ts)),
    numbered AS (SELECT *, sum(begins) OVER (PARTITION BY station_id, entry_id ORDER BY event_ts) AS run FROM marked)
SELECT station_id, entry_id, min(event_ts) AS first_at, max(event_ts) AS last_at, value, count(*) AS measurements
FROM numbered GROUP BY station_id, entry_id, run, value HAVING count(*) >= 10"""
