"""Format windows for map rendering: markers, playback frames, grid cells and JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    from_json,
    inline,
    isnotnull,
    struct,
)

from roadflow.functions.congestion import is_jammed, severity, severity_to_state
from roadflow.functions.markers import marker_color, marker_label
from roadflow.functions.payloads import (
    STRICT_JSON_OPTIONS,
    finite_or_null,
    to_json_text,
)
from roadflow.functions.times import HOUR, MINUTE, floor_time, seconds_between
from roadflow.operators.lookup import explode_by_interval
from roadflow.operators.sequences import latest_per_key
from roadflow.operators.stations import with_position
from roadflow.operators.windows import WINDOW_COLUMNS

# Schema of the JSON lines consumed by the map.
MAP_LINE = (
    "window struct<start timestamp, end timestamp>, station_id string, vehicle_count bigint, "
    "avg_speed double, congestion_state string, longitude double, latitude double, altitude double"
)


def with_color(windows: DataFrame) -> DataFrame:
    """Add the colour of each window's marker."""
    return windows.withColumn("color", marker_color(col("congestion_state")))


def with_label(windows: DataFrame) -> DataFrame:
    """Add the popup text of each window's marker."""
    label_cols = (
        col(name)
        for name in ("station_id", "vehicle_count", "avg_speed", "congestion_state")
    )
    return windows.withColumn("label", marker_label(*label_cols))


def to_map_lines(enriched_windows: DataFrame) -> DataFrame:
    """Serialize each window and its coordinates to a JSON ``line``, including null fields."""
    record = struct(
        struct(
            col("window_start").alias("start"), col("window_end").alias("end")
        ).alias("window"),
        col("station_id").cast("string").alias("station_id"),
        "vehicle_count",
        "avg_speed",
        "congestion_state",
        *(
            finite_or_null(col(name)).alias(name)
            for name in ("longitude", "latitude", "altitude")
        ),
    )
    return enriched_windows.select(to_json_text(record).alias("line"))


def from_map_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` into a window with coordinates, keeping the raw line."""
    return (
        lines.select(
            inline(array(from_json("line", MAP_LINE, STRICT_JSON_OPTIONS))), "line"
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*WINDOW_COLUMNS, "longitude", "latitude", "altitude", "line")
    )


def get_latest_station_states(
    stored_windows: DataFrame, stations: DataFrame, stale_after: int = 5 * MINUTE
) -> DataFrame:
    """Return each station's latest window and position.

    A station is ``stale`` if it lags the latest window in the store by more than ``stale_after`` seconds.
    """
    latest = latest_per_key(
        stored_windows, ["station_id"], ["window_start", "record_id"]
    ).select(*WINDOW_COLUMNS)
    max_window_end = stored_windows.agg(F.max("window_end")).scalar()
    return with_position(latest, stations).withColumn(
        "stale", seconds_between("window_end", max_window_end) > stale_after
    )


def build_playback_frames(windows: DataFrame) -> DataFrame:
    """Aggregate windows to one marker per station and five-minute frame, showing the worst congestion state."""
    return (
        explode_by_interval(
            windows.withColumn("severity", severity(col("congestion_state")))
        )
        .groupBy(col("hi").alias("frame_at"), "station_id")
        .agg(
            count("*").alias("windows"),
            F.min("avg_speed").alias("min_speed"),
            severity_to_state(F.min("severity")).alias("worst_state"),
        )
        .withColumn("color", marker_color(col("worst_state")))
    )


def build_grid_heatmap(
    windows: DataFrame,
    stations: DataFrame,
    columns_per_degree: int = 8,
    rows_per_degree: int = 16,
) -> DataFrame:
    """Aggregate windows by hour and grid cell, excluding stations without coordinates.

    The default cells are approximately square at 60 degrees north.
    """
    hourly_stats = windows.groupBy(
        "station_id", floor_time("window_start", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("windows"),
        count_if(is_jammed(col("congestion_state"))).alias("jammed_windows"),
        F.sum("avg_speed").alias("speed_sum"),
    )
    return (
        with_position(hourly_stats, stations)
        .filter(isnotnull("longitude"))
        .groupBy(
            "hour_start",
            floor(col("longitude") * columns_per_degree).cast("int").alias("cell_x"),
            floor(col("latitude") * rows_per_degree).cast("int").alias("cell_y"),
        )
        .agg(
            count("*").alias("stations"),
            F.sum("windows").alias("windows"),
            F.sum("jammed_windows").alias("jammed_windows"),
            (F.sum("speed_sum") / F.sum("windows")).alias("mean_speed"),
        )
    )
