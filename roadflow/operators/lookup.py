"""Map lookups: find the windows around a requested time and join them to their stations.

A requested time maps to the interval [lo, hi], where hi is the time floored to five minutes and lo is
five minutes earlier. A window matches if it overlaps the interval, bounds inclusive, so a lookup
returns up to eleven windows per station.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
    xxhash64,
)

from roadflow.functions.congestion import is_jammed
from roadflow.functions.times import (
    LOCAL_ZONE,
    MINUTE,
    floor_time,
    parse_request_time,
    period_index,
    add_seconds,
)
from roadflow.operators.stations import with_position, with_text_id
from roadflow.operators.windows import WINDOW_COLUMNS
from roadflow.schemas import STATION, column_names
from roadflow.session import fits_broadcast, stash

INTERVAL = 5 * MINUTE
RECORDS_PER_TASK = 100_000


def interval_at(timestamp: Column) -> tuple[Column, Column]:
    """Return the (lo, hi) bounds of the lookup interval for a timestamp."""
    hi = floor_time(timestamp, INTERVAL)
    return add_seconds(hi, -INTERVAL), hi


def resolve_request_times(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Resolve each request to its ``mode`` and lookup timestamp.

    A null or empty ``start_text`` selects the live map. Unparseable text is 'invalid' and has a null timestamp.
    """
    start_text = col("start_text")
    is_live = start_text.isNull() | (start_text == "")
    resolved = requests.withColumn(
        "asked_at",
        when(is_live, col("requested_at")).otherwise(
            parse_request_time(start_text, zone)
        ),
    )
    mode = (
        when(is_live, "live")
        .when(isnotnull("asked_at"), "historical")
        .otherwise("invalid")
    )
    return resolved.select("request_id", mode.alias("mode"), "asked_at")


def resolve_request_intervals(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Resolve each request to its ``mode`` and lookup interval."""
    lo, hi = interval_at(col("asked_at"))
    return resolve_request_times(requests, zone).select(
        "request_id", "mode", lo.alias("lo"), hi.alias("hi")
    )


def filter_overlapping_windows(windows: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Keep the windows that overlap [lo, hi], bounds inclusive."""
    return windows.filter((col("window_start") <= hi) & (col("window_end") >= lo))


def explode_by_interval(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per matching interval, keyed by ``hi``.

    This turns a range join between windows and intervals into an equi-join.
    """
    first_index = ceil(unix_micros("window_start") / (INTERVAL * 1_000_000))
    indices = sequence(first_index, period_index("window_end", INTERVAL) + 1)
    return windows.withColumn("hi", explode(indices)).withColumn(
        "hi", timestamp_seconds(col("hi") * INTERVAL)
    )


def prefilter_windows_by_intervals(
    windows: DataFrame, intervals: DataFrame, max_window_seconds: int
) -> DataFrame:
    """Keep the windows that would match an interval (keyed by ``hi``) if they lasted ``max_window_seconds``.

    This is a binned range join. Bins are as wide as the range of matching start times, so each interval probes two.
    """
    bin_size = max_window_seconds + INTERVAL
    hi = col("hi")
    bins = intervals.select(
        hi,
        explode(array(*(period_index(hi, bin_size) - n for n in (0, 1)))).alias(
            "period"
        ),
    )
    in_bin = period_index("window_start", bin_size) == col("period")
    return windows.join(
        bins,
        in_bin & col("window_start").between(add_seconds(hi, -bin_size), hi),
        "left_semi",
    )


def distinct_stations(windows: DataFrame) -> DataFrame:
    """Return the distinct station IDs in ``windows`` as strings."""
    return with_text_id(windows.select("station_id").distinct())


def filter_stations_with_traffic(stations: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the records of stations that have at least one window, preserving duplicates."""
    return stations.join(distinct_stations(windows), "station_id", "left_semi").select(
        *column_names(STATION)
    )


def attach_stations(
    windows: DataFrame, stations: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Left join each window to every record of its station.

    Stations are scanned once. If too large to broadcast, they are first filtered to those that have a window.
    If that is still too large, skewed keys with more than ``records_per_task`` records are salted, since Spark
    cannot split skewed partitions on the right side of a left join by itself.
    """
    windows = with_text_id(windows.select(*WINDOW_COLUMNS))
    records = stations.select(*column_names(STATION))
    if fits_broadcast(records):
        return windows.join(records, "station_id", "left")
    active_stations = stash(
        filter_stations_with_traffic(records, windows).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    if fits_broadcast(active_stations):
        return windows.join(active_stations.drop("number"), "station_id", "left")
    salt_counts = active_stations.groupBy("station_id").agg(
        ceil(count("*") / records_per_task).alias("parts")
    )
    skewed_keys = stash(salt_counts.filter("parts > 1"))
    num_salts = coalesce("parts", lit(1))
    salted_windows = windows.join(skewed_keys, "station_id", "left").withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    salted_stations = active_stations.join(
        skewed_keys, "station_id", "left"
    ).withColumn("part", pmod(xxhash64("number"), num_salts))
    joined = salted_windows.join(
        salted_stations.drop("parts"), ["station_id", "part"], "left"
    )
    return joined.filter("parts IS NULL OR number IS NOT NULL").drop(
        "parts", "part", "number"
    )


def count_requests_per_interval(
    requests: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count valid ``requests`` per interval, keyed by ``hi``. Counts are materialized so the log is parsed once."""
    return stash(
        resolve_request_intervals(requests, zone)
        .groupBy("hi")
        .agg(count("*").alias("requests"))
    ).dropna()


def build_requested_snapshots(
    request_counts: DataFrame, windows: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one snapshot per interval from ``count_requests_per_interval``, regardless of its request count."""
    snapshots = explode_by_interval(with_position(windows, stations)).join(
        request_counts, "hi"
    )
    return snapshots.select(
        "hi",
        "station_id",
        "window_start",
        "requests",
        "vehicle_count",
        "avg_speed",
        "congestion_state",
        "longitude",
        "latitude",
    )


def summarize_request_results(
    requests: DataFrame, windows: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count the windows, stations and jammed stations returned for each request."""
    per_station = (
        explode_by_interval(windows)
        .groupBy("hi", "station_id")
        .agg(
            count("*").alias("windows"),
            bool_or(is_jammed(col("congestion_state"))).alias("jammed"),
        )
    )
    per_interval = per_station.groupBy("hi").agg(
        F.sum("windows").alias("windows"),
        count("*").alias("stations"),
        count_if("jammed").alias("jammed_stations"),
    )
    count_cols = ["windows", "stations", "jammed_stations"]
    return (
        resolve_request_intervals(requests, zone)
        .join(per_interval, "hi", "left")
        .select("request_id", "hi", *count_cols)
        .fillna(0, count_cols)
    )
