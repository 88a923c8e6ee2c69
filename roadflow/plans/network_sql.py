"""DuckDB reference SQL for the ``network`` queries. Flood-fill queries are tested in Python instead."""

from roadflow.plans.shared_sql import JAMMED, POSITIONS, WINDOWS, distance

_PAIRS = f"""{POSITIONS}, pairs AS MATERIALIZED (
    SELECT a.id, b.id AS other, {distance("a", "b")} AS distance_km
    FROM positions a JOIN positions b ON a.id != b.id)"""

NEAREST_STATIONS = f"""WITH {_PAIRS}
SELECT id AS station_id, (row_number() OVER (PARTITION BY id ORDER BY distance_km, other))::INT AS nearness,
    other AS neighbour_id, distance_km
FROM pairs WHERE distance_km <= 5 QUALIFY nearness <= 3"""

ROAD_CORRIDORS = f"""WITH RECURSIVE {_PAIRS},
    reachable(id, member) AS (
        SELECT id, id FROM positions
        UNION SELECT reachable.id, other FROM reachable JOIN pairs ON pairs.id = member AND distance_km <= 1)
SELECT id AS station_id, min(member) AS corridor_id, count(*) AS corridor_size FROM reachable GROUP BY id"""

CORRIDOR_CONGESTION = f"""WITH {WINDOWS},
    tiles AS (SELECT * FROM windows WHERE time_bucket(INTERVAL 5 MINUTE, window_start) = window_start),
    usual AS (
        SELECT station_id, list(avg_speed ORDER BY avg_speed)[(85 * count(*) + 99) // 100] AS free_flow
        FROM windows GROUP BY station_id)
SELECT corridor_id, window_start, count(*) AS stations, count(*) FILTER ({JAMMED}) AS jammed_stations,
    min(avg_speed) AS min_speed, sum(1 / greatest(avg_speed, 5)) / sum(1 / greatest(free_flow, 5)) AS travel_time_index
FROM tiles JOIN usual USING (station_id) JOIN ({ROAD_CORRIDORS}) c ON c.station_id = tiles.station_id::VARCHAR
GROUP BY corridor_id, window_start"""

JAM_SPREAD_BETWEEN_NEIGHBOURS = f"""WITH {WINDOWS}, {_PAIRS},
    states AS (SELECT station_id, window_start, {JAMMED} AS jammed FROM windows),
    onsets AS MATERIALIZED (
        SELECT a.station_id, a.window_start FROM states a
        JOIN states b ON b.station_id = a.station_id AND b.window_start = a.window_start - INTERVAL 1 MINUTE
        WHERE a.jammed AND NOT b.jammed),
    lags AS (
        SELECT a.station_id, b.station_id AS neighbour_id,
            min(date_diff('minute', a.window_start, b.window_start))
                FILTER (date_diff('minute', a.window_start, b.window_start) BETWEEN 1 AND 10) AS lag
        FROM pairs JOIN onsets a ON a.station_id::VARCHAR = id JOIN onsets b ON b.station_id::VARCHAR = other
        WHERE distance_km <= 1 GROUP BY a.station_id, b.station_id, a.window_start)
SELECT station_id, neighbour_id, count(*) AS onsets, count(lag) AS followed, avg(lag) AS mean_lag_minutes FROM lags
GROUP BY ALL"""
