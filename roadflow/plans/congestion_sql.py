"""DuckDB reference SQL for the ``congestion`` queries."""

from roadflow.plans.shared_sql import (
    WINDOW_ASSIGNMENTS,
    CATALOGS,
    CLOSED_WINDOWS,
    COMPUTED_WINDOWS,
    DECODED_READINGS,
    EVENT_TS,
    IS_VALID,
    JAMMED,
    POLLS,
    SPEEDS,
    STORED_WINDOWS,
    TOPIC_SPEEDS,
    WINDOWS,
    WINDOW_COLUMNS,
    WINDOW_AGGREGATES,
    color,
    label,
    located,
    build_replay_query,
    overlaps_interval,
)

CONGESTION_STREAM_TO_STORE = (
    f"WITH {TOPIC_SPEEDS}, {CLOSED_WINDOWS} SELECT * FROM closed"
)

CONGESTION_STREAM_RESTART = build_replay_query("15 MINUTE")

POLLS_TO_MAP = f"""WITH {POLLS}, {CATALOGS},
    speeds AS (SELECT * FROM (SELECT *, {EVENT_TS} AS event_ts FROM flat_readings) WHERE {IS_VALID}), {CLOSED_WINDOWS},
    shown AS (SELECT * FROM closed WHERE {overlaps_interval("TIMESTAMP '2024-10-31 06:00'")}),
    listed AS (SELECT * FROM features WHERE cause IS NULL)
SELECT *, {color("congestion_state")} AS color FROM ({located("shown", "listed")})"""

CONGESTION_BACKFILL = f"WITH {SPEEDS}, {COMPUTED_WINDOWS} SELECT * FROM computed"

CONGESTION_INCREMENTAL_REFRESH = f"""WITH {SPEEDS}, {WINDOW_ASSIGNMENTS},
    marked AS (SELECT *, received_at < TIMESTAMP '2024-10-29 06:00' AS old FROM assigned)
SELECT {WINDOW_AGGREGATES}, CASE WHEN bool_or(old) THEN count(entry_id) FILTER (old) END AS previous_count
FROM marked GROUP BY station_id, window_start, window_end HAVING NOT bool_and(old)"""

CONGESTION_WITHOUT_RESENDS = f"""WITH {SPEEDS}, {WINDOW_ASSIGNMENTS}
SELECT {WINDOW_AGGREGATES}, (sum(copies) - count(*))::BIGINT AS resent
FROM (SELECT station_id, entry_id, event_ts, value, window_start, window_end, count(*) AS copies FROM assigned
    GROUP BY ALL)
GROUP BY station_id, window_start, window_end"""

WINDOW_STORE_UPSERT = f"""WITH {SPEEDS}, {COMPUTED_WINDOWS}, {WINDOWS}
SELECT *, 'kept' AS origin FROM windows ANTI JOIN computed USING (station_id, window_start)
UNION ALL SELECT *, 'updated' FROM computed SEMI JOIN windows USING (station_id, window_start)
UNION ALL SELECT *, 'inserted' FROM computed ANTI JOIN windows USING (station_id, window_start)"""

_COPIES = """copies AS (
    SELECT station_id, window_start, count(*) AS copies,
        count(DISTINCT (vehicle_count, avg_speed, congestion_state)) > 1 AS conflicting
    FROM stored GROUP BY ALL)"""

WINDOW_STORE_COMPACTION = f"""WITH {WINDOWS}, {_COPIES}
SELECT {WINDOW_COLUMNS}, copies, conflicting FROM windows JOIN copies USING (station_id, window_start)"""

WINDOW_STORE_AUDIT = f"""WITH {STORED_WINDOWS}, {_COPIES},
    checked AS (
        SELECT *, congestion_state IN ('Full stop', 'Heavy traffic', 'Slightly congested', 'Not congested') AS known
        FROM stored JOIN copies USING (station_id, window_start))
SELECT window_start::DATE AS window_date, count(*) AS stored_rows,
    count(DISTINCT (station_id, window_start)) AS windows,
    count(DISTINCT (station_id, window_start)) FILTER (conflicting) AS conflicting_windows,
    count(*) FILTER (NOT known) AS unknown_labels,
    count(*) FILTER (known AND congestion_state != {label("avg_speed", "vehicle_count")}) AS wrong_labels,
    count(*) FILTER (vehicle_count = 0) AS zero_counts
FROM checked GROUP BY window_date"""

THRESHOLD_WHATIF = f"""WITH {WINDOWS},
    rules(rule_set, a, b, c, x, y, z) AS (
        VALUES ('current', 5, 15, 35, 20, 50, 100), ('faster', 10, 25, 45, 20, 50, 100),
            ('denser', 5, 15, 35, 40, 100, 200))
SELECT rule_set, congestion_state AS stored_state, {label("avg_speed", "vehicle_count", *"abcxyz")} AS new_state,
    count(*) AS windows, count(DISTINCT station_id) AS stations
FROM windows, rules GROUP BY ALL"""

BACKLOG_CATCH_UP = f"""WITH {DECODED_READINGS},
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY published_at, message_id) AS number, count(*) OVER () AS total,
            coalesce({IS_VALID}, false) AS is_valid
        FROM decoded),
    batches AS (
        SELECT ((number - 1) // ((total + 7) // 8) + 1)::INT AS batch_number, count(*) AS messages,
            arg_max(message_id, number) AS last_message_id, min(total - number) AS remaining,
            count(*) FILTER (is_valid) AS valid, max(event_ts) FILTER (is_valid) AS newest
        FROM numbered GROUP BY ALL)
SELECT * EXCLUDE (newest), max(newest) OVER (ORDER BY batch_number) - INTERVAL 1 MINUTE AS closed_until FROM batches"""

WINDOW_STORE_RETENTION = f"""WITH {WINDOWS},
    aged AS (
        SELECT *, window_start < date_trunc('day', max(window_start) OVER ()) - INTERVAL 3 DAY AS expired FROM windows)
SELECT if(expired, 'hour', 'window') AS tier, station_id,
    if(expired, date_trunc('hour', window_start), window_start) AS period_start, count(*) AS windows,
    count(*) FILTER ({JAMMED}) AS jammed_windows, avg(avg_speed) AS mean_speed, min(avg_speed) AS min_speed
FROM aged GROUP BY ALL"""
