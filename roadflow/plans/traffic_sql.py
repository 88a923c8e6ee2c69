"""DuckDB reference SQL for the queries in ``traffic``."""

from roadflow.plans.shared_sql import (
    EVENT_TS,
    IS_SPEED,
    IS_VALID,
    JAMMED,
    POSITIONS,
    READINGS,
    SPEEDS,
    WINDOWS,
    POSITION_JOIN,
    local,
)

GAP_FILLED_SPEEDS = f"""WITH {SPEEDS},
    observed AS (
        SELECT station_id, date_trunc('minute', event_ts) AS minute_start, avg(value) AS speed, count(*) AS readings
        FROM speeds GROUP BY ALL),
    paired AS (
        SELECT *, lead(speed) OVER w AS next_speed, date_diff('minute', minute_start, lead(minute_start) OVER w) AS span
        FROM observed WINDOW w AS (PARTITION BY station_id ORDER BY minute_start))
SELECT *, false AS filled FROM observed
UNION ALL
SELECT station_id, minute_start + to_minutes(step), speed + (next_speed - speed) * step / span, 0, true
FROM paired, range(1, 6) AS steps(step) WHERE span <= 6 AND step < span"""

SPEED_ROLLUPS = f"""WITH {SPEEDS},
    periods AS (
        SELECT *, date_trunc(period, event_ts) AS period_start FROM speeds, (VALUES ('hour'), ('day')) AS names(period))
SELECT period, period_start, station_id, count(*) AS readings, count(DISTINCT station_id) AS stations,
    avg(value) AS avg_speed, min(value) AS min_speed, max(value) AS max_speed
FROM periods GROUP BY GROUPING SETS ((period, period_start, station_id), (period, period_start))"""

SPEED_RELIABILITY = f"""WITH {SPEEDS},
    sorted AS (
        SELECT station_id, count(*) AS readings, list(value ORDER BY value) AS speeds FROM speeds GROUP BY station_id)
SELECT station_id, readings, speeds[(5 * readings + 99) // 100] AS slow_speed,
    speeds[(50 * readings + 99) // 100] AS median_speed,
    speeds[(85 * readings + 99) // 100] AS free_flow_speed, free_flow_speed / nullif(slow_speed, 0) AS planning_index,
    len([v FOR v IN speeds IF v < speeds[(85 * readings + 99) // 100] / 2]) / readings AS below_half_share
FROM sorted"""

_SPEED_OR_FLOW = f"""{READINGS}, typed AS (
    SELECT station_id, event_ts, sensor_name, CASE WHEN {IS_SPEED} THEN value END AS speed,
        CASE WHEN unit = 'veh/h' AND isfinite(value) AND value >= 0 THEN value END AS flow
    FROM readings WHERE station_id = station_id_sensor_value AND event_ts IS NOT NULL)"""

SPEED_FLOW_BY_DIRECTION = f"""WITH {_SPEED_OR_FLOW}
SELECT station_id, TRY_CAST(regexp_extract(sensor_name, '_[dD][iI][rR]([12])', 1) AS INT) AS direction,
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS period_start, count(speed) AS speed_readings,
    count(flow) AS flow_readings, avg(speed) AS avg_speed, avg(flow) AS avg_flow,
    avg(flow) / nullif(avg(speed), 0) AS density
FROM typed WHERE direction IS NOT NULL AND coalesce(speed, flow) IS NOT NULL GROUP BY ALL"""

VEHICLE_HOURS_LOST = f"""WITH {_SPEED_OR_FLOW},
    free_flow AS (
        SELECT station_id, TRY_CAST(regexp_extract(sensor_name, '_[dD][iI][rR]([12])', 1) AS INT) AS direction,
            list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS free_flow_speed
        FROM typed WHERE speed IS NOT NULL GROUP BY ALL)
SELECT {local("period_start")}::DATE AS local_date, station_id, direction, count(*) AS periods, free_flow_speed,
    sum(avg_flow / 12) AS vehicles,
    sum(avg_flow / 12 * greatest(1 / greatest(avg_speed, 5) - 1 / greatest(free_flow_speed, 5), 0)) AS lost_hours_per_km
FROM ({SPEED_FLOW_BY_DIRECTION}) JOIN free_flow USING (station_id, direction)
WHERE speed_readings > 0 AND flow_readings > 0 GROUP BY ALL"""

SPEED_DENSITY_FIT = f"""WITH {_SPEED_OR_FLOW},
    points AS (
        SELECT station_id, avg(speed) AS speed, avg(flow) / avg(speed) AS density
        FROM typed GROUP BY station_id, date_trunc('minute', event_ts) HAVING avg(speed) > 0 AND count(flow) > 0)
SELECT station_id, count(*) AS points, regr_intercept(speed, density) AS free_speed, regr_slope(speed, density) AS slope
FROM points GROUP BY station_id HAVING count(*) >= 10 AND count(DISTINCT density) > 1"""

SMOOTHED_STATION_SPEED = f"""WITH RECURSIVE {WINDOWS},
    chained AS MATERIALIZED (
        SELECT station_id, window_start, avg_speed,
            CASE WHEN window_start <= lag(window_start) OVER w + INTERVAL 5 MINUTE THEN lag(window_start)
                OVER w END AS previous
        FROM windows WINDOW w AS (PARTITION BY station_id ORDER BY window_start)),
    smoothed AS (
        SELECT station_id, window_start, avg_speed, avg_speed AS smoothed_speed, window_start AS series_start
        FROM chained WHERE previous IS NULL
        UNION ALL
        SELECT c.station_id, c.window_start, c.avg_speed, 0.3 * c.avg_speed + 0.7 * s.smoothed_speed, s.series_start
        FROM smoothed s JOIN chained c ON c.station_id = s.station_id AND c.previous = s.window_start)
SELECT * FROM smoothed"""

CONGESTION_EPISODES = f"""WITH {WINDOWS},
    jams AS (
        SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY station_id ORDER BY window_start)) AS run
        FROM windows WHERE {JAMMED})
SELECT station_id, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS windows,
    count(*) FILTER (congestion_state = 'Full stop') AS full_stop_windows, min(avg_speed) AS min_speed
FROM jams GROUP BY station_id, run"""

JAM_CLEARANCE_OUTLOOK = f"""WITH {WINDOWS},
    jams AS (
        SELECT e.windows AS length, w.station_id IS NOT NULL AS cleared FROM ({CONGESTION_EPISODES}) e
        LEFT JOIN windows w ON w.station_id = e.station_id AND w.window_start = ended_at - INTERVAL 4 MINUTE),
    steps AS (
        SELECT step, count(*) AS reached, count(*) FILTER (cleared AND length = step) AS cleared
        FROM (SELECT DISTINCT length AS step FROM jams) JOIN jams ON length >= step GROUP BY step)
SELECT step AS windows, reached, cleared, product(1 - cleared / reached) OVER (ORDER BY step) AS lasting_share
FROM steps"""

CONGESTION_TRANSITIONS = f"""WITH {WINDOWS},
    counted AS (
        SELECT a.station_id, a.congestion_state AS from_state, b.congestion_state AS to_state, count(*) AS transitions
        FROM windows a JOIN windows b
            ON b.station_id = a.station_id AND b.window_start = a.window_start + INTERVAL 5 MINUTE GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY station_id, from_state) AS probability FROM counted"""

WORST_STATIONS_PER_DAY = f"""WITH {WINDOWS}, {POSITIONS},
    daily AS (
        SELECT {local("window_start")}::DATE AS local_date, station_id, count(*) FILTER ({JAMMED}) AS jammed_windows,
            count(*) AS windows, min(avg_speed) FILTER ({JAMMED}) AS min_speed
        FROM windows GROUP BY ALL)
SELECT local_date, (row_number()
    OVER (PARTITION BY local_date ORDER BY jammed_windows DESC, min_speed, station_id))::INT AS place,
    station_id, jammed_windows, windows, min_speed, longitude, latitude
FROM daily {POSITION_JOIN} WHERE jammed_windows > 0 QUALIFY place <= 10"""

_LOCAL_WINDOWS = (
    f"{WINDOWS}, clocked AS (SELECT *, {local('window_start')} AS clock FROM windows)"
)

STATION_SPEED_PROFILE = f"""WITH {_LOCAL_WINDOWS}
SELECT station_id, CASE WHEN isodow(clock) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
    (hour(clock) * 4 + minute(clock) // 15)::INT AS slot, count(*) AS windows, count(DISTINCT clock::DATE) AS days,
    avg(avg_speed) AS mean_speed, median(avg_speed) AS median_speed, avg(({JAMMED})::INT) AS jammed_share
FROM clocked GROUP BY ALL"""

UNUSUAL_SLOWDOWNS = f"""WITH {_LOCAL_WINDOWS},
    keyed AS (SELECT *, hour(clock) AS hour, isodow(clock) >= 6 AS weekend FROM clocked),
    usual AS (
        SELECT station_id, hour, weekend, list(avg_speed ORDER BY avg_speed)[(count(*) + 1) // 2] AS usual_speed,
            count(*) AS peers
        FROM keyed GROUP BY station_id, hour, weekend)
SELECT station_id, window_start, avg_speed, congestion_state, usual_speed, peers
FROM keyed JOIN usual USING (station_id, hour, weekend) WHERE peers >= 10 AND avg_speed < usual_speed / 2"""

SPEED_DISTRIBUTION_SHIFT = f"""WITH readings AS (
        SELECT *, {EVENT_TS} AS event_ts, false AS recent FROM sensor_readings
        UNION ALL SELECT *, {EVENT_TS}, true FROM recent_readings),
    speeds AS (SELECT unnest([station_id, NULL]) AS scope, value, recent FROM readings WHERE {IS_VALID}),
    shares AS (
        SELECT *, count_if(NOT recent) OVER slower / nullif(count_if(NOT recent) OVER everything, 0)
            - count_if(recent) OVER slower / nullif(count_if(recent) OVER everything, 0) AS gap
        FROM speeds WINDOW everything AS (PARTITION BY scope), slower AS (PARTITION BY scope ORDER BY value))
SELECT scope AS station_id, count(*) FILTER (NOT recent) AS earlier_count, count(*) FILTER (recent) AS recent_count,
    avg(value) FILTER (NOT recent) AS earlier_mean, avg(value) FILTER (recent) AS recent_mean, max(abs(gap)) AS distance
FROM shares GROUP BY scope"""
