"""Serving layer for the map: lookups, the live table, exports and playback frames."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from roadflow.functions.times import DAY, LOCAL_ZONE, parse_request_time, period_index
from roadflow.operators.lookup import (
    INTERVAL,
    attach_stations,
    interval_at,
    filter_overlapping_windows,
    prefilter_windows_by_intervals,
)
from roadflow.operators.maps import from_map_lines, build_playback_frames, to_map_lines
from roadflow.operators.stations import build_position_history, with_position
from roadflow.operators.window_store import deduplicate_windows, max_window_duration
from roadflow.session import temporary_scratch
from roadflow.sources.files import check_replaceable
from roadflow.sources.stores import Store
from roadflow.sources.tables import HashPartitioning, TimePartitioning, Table

_LOCATED_WINDOW_SCHEMA = (
    "station_id string, window_start timestamp, window_end timestamp, vehicle_count bigint, avg_speed double, "
    "congestion_state string, longitude double, latitude double, altitude double"
)
_FRAME_SCHEMA = "frame_at timestamp, station_id bigint, windows bigint, min_speed double, worst_state string, color string"
_POSITION_VERSION_SCHEMA = (
    "station_id string, version int, longitude double, latitude double, "
    "valid_from timestamp, valid_to timestamp, records bigint"
)


def resolve_request_time(
    spark: SparkSession, start: str | None, zone: str = LOCAL_ZONE
) -> datetime:
    """Parse a requested time into a UTC datetime with second precision. Return the current time if none is given."""
    if not start:
        return datetime.now(UTC)
    # The optimizer evaluates expressions over a local relation without launching a Spark job.
    ((epoch_seconds,),) = (
        spark.sql("VALUES (0)")
        .select(unix_seconds(parse_request_time(lit(start), zone)))
        .collect()
    )
    if epoch_seconds is None:
        raise ValueError(f"cannot read {start!r} as a time in the zone {zone!r}")
    return datetime.fromtimestamp(epoch_seconds, UTC)


def read_windows_at(
    spark: SparkSession, window_store: Store, request_time: datetime
) -> DataFrame:
    """Return the stored windows overlapping the lookup interval for ``request_time``, reading only their dates."""
    interval_end = int(request_time.timestamp() // INTERVAL) * INTERVAL
    return filter_overlapping_windows(
        window_store.windows(
            spark, [(interval_end - INTERVAL) // DAY, interval_end // DAY]
        ),
        *interval_at(lit(request_time)),
    )


def read_requested_windows(intervals: DataFrame, window_store: Store) -> DataFrame:
    """Return the deduplicated windows that match any interval from ``count_requests_per_interval``.

    Only the requested dates are read, and other windows are filtered out before the deduplication sort.
    """
    endpoints = intervals.select(explode(array(*interval_at(col("hi")))).alias("end"))
    days = [
        day
        for (day,) in endpoints.select(period_index("end", DAY)).distinct().collect()
    ]
    start, end = (
        timestamp_seconds(lit(day * DAY))
        for day in (min(days, default=0), max(days, default=0) + 1)
    )
    windows = filter_overlapping_windows(
        window_store.windows(intervals.sparkSession, days), start, end
    )
    max_duration = (
        window_store.longest(intervals.sparkSession)
        or windows.agg(greatest(max_window_duration(), lit(0))).first()[0]
    )
    return deduplicate_windows(
        prefilter_windows_by_intervals(windows, intervals, max_duration)
    )


def look_up_windows(
    spark: SparkSession,
    window_store: Store,
    station_store: Store,
    start: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the windows around ``start`` (default: now), joined with their station records.

    A UTC offset in ``start`` takes precedence over ``zone``. Raises ``ValueError`` if ``start`` cannot be parsed.
    """
    return attach_stations(
        read_windows_at(spark, window_store, resolve_request_time(spark, start, zone)),
        station_store.stations(spark),
    )


def refresh_live_table(
    spark: SparkSession,
    window_store: Store,
    station_store: Store,
    path: str,
    now: datetime | None = None,
) -> Table:
    """Overwrite the entire live table with the lookup result for ``now``, even if it is empty.

    The table has a single bucket, which is staged and then swapped in. A failed refresh leaves the previous data intact.
    """
    table = Table(
        spark,
        path,
        _LOCATED_WINDOW_SCHEMA,
        HashPartitioning("station_id", count=1, in_order=True),
    )
    live_windows = read_windows_at(spark, window_store, now or datetime.now(UTC))
    if live_windows.isEmpty():
        table.clear([0])
    else:
        with temporary_scratch(spark):
            table.overwrite(
                attach_stations(live_windows, station_store.stations(spark))
            )
    return table


def export_json_lines(
    spark: SparkSession, window_store: Store, station_store: Store, folder: str
) -> None:
    """Export deduplicated windows with station positions as JSON Lines, overwriting any previous export."""
    check_replaceable(spark, folder)
    located_windows = with_position(
        deduplicate_windows(window_store.windows(spark)),
        station_store.stations(spark),
        altitude=True,
    )
    to_map_lines(located_windows).write.mode("overwrite").text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON Lines export, returning each raw ``line`` and its parsed columns."""
    return from_map_lines(spark.read.schema("line string").text(folder))


def write_playback_frames(spark: SparkSession, window_store: Store, path: str) -> Table:
    """Write every five-minute frame of the window store to a table partitioned by UTC date."""
    table = Table(
        spark, path, _FRAME_SCHEMA, TimePartitioning("frame_date", "frame_at")
    )
    table.overwrite(
        build_playback_frames(deduplicate_windows(window_store.windows(spark)))
    )
    return table


def write_position_history(
    spark: SparkSession, station_store: Store, path: str
) -> Table:
    """Write each station's position history, with a validity interval for each version."""
    table = Table(spark, path, _POSITION_VERSION_SCHEMA)
    table.overwrite(build_position_history(station_store.stations(spark)))
    return table
