"""Map serving queries: lookups, markers, playback frames and exports."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from roadflow.functions.times import LOCAL_ZONE
from roadflow.jobs import serving
from roadflow.operators import lookup, maps
from roadflow.plans.dataset import Dataset
from roadflow.session import new_scratch_path

MORNING_RUSH = "2024-10-24T08:07"


def historical_snapshot(
    spark: SparkSession,
    data_dir: str,
    start: str = MORNING_RUSH,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Look up the stored windows around a given time and join them to their station records.

    Duplicate windows and station records are preserved. Windows with no matching station have null
    coordinates.
    """
    dataset = Dataset(spark, data_dir)
    return serving.look_up_windows(
        spark, dataset.window_store(), dataset.station_store(), start, zone
    )


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a live table as of five minutes before the latest window end, then as of that end.

    The second refresh overwrites the first, and the rows match those of a lookup. In production the same
    job runs every five minutes on wall-clock time.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    (max_end_seconds,) = (
        dataset.stored_windows().agg(unix_seconds(F.max("window_end"))).first()
    )
    now = (
        datetime.now(UTC)
        if max_end_seconds is None
        else datetime.fromtimestamp(max_end_seconds, UTC)
    )
    serving.refresh_live_table(
        spark,
        dataset.window_store(),
        dataset.station_store(),
        table_path,
        now - timedelta(seconds=lookup.INTERVAL),
    )
    return serving.refresh_live_table(
        spark, dataset.window_store(), dataset.station_store(), table_path, now
    ).read()


def stations_with_traffic(
    spark: SparkSession, data_dir: str, start: str = MORNING_RUSH
) -> DataFrame:
    """Return the station records that have a window around the lookup time.

    Each record appears once, regardless of how many windows match.
    """
    dataset = Dataset(spark, data_dir)
    windows = serving.read_windows_at(
        spark, dataset.window_store(), serving.resolve_request_time(spark, start)
    )
    return lookup.filter_stations_with_traffic(dataset.stations(), windows)


def request_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged request to its five-minute interval.

    ``mode`` is 'live' for a request without a time, 'historical' for one with a parseable time and
    'invalid' otherwise.
    """
    return lookup.resolve_request_intervals(Dataset(spark, data_dir).requests())


def requested_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the map snapshot for every requested interval.

    Returns one row per interval and window, with the station's current position and the number of
    ``requests`` served.
    """
    dataset = Dataset(spark, data_dir)
    request_counts = lookup.count_requests_per_interval(dataset.requests())
    return lookup.build_requested_snapshots(
        request_counts,
        serving.read_requested_windows(request_counts, dataset.window_store()),
        dataset.stations(),
    )


def request_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results of each logged request to identify maps that are empty or show jams.

    Returns one row per request. Unparseable requests have a null interval and zero counts.
    """
    dataset = Dataset(spark, data_dir)
    windows = serving.read_requested_windows(
        lookup.count_requests_per_interval(dataset.requests()), dataset.window_store()
    )
    return lookup.summarize_request_results(dataset.requests(), windows)


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the marker colour and popup label for every row in the window store.

    Values outside the four congestion states, such as legacy labels, are drawn in gray.
    """
    markers = maps.with_label(
        maps.with_color(Dataset(spark, data_dir).stored_windows())
    )
    return markers.select("record_id", "station_id", "window_start", "color", "label")


def located_windows_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the windows with their positions as JSON Lines and read the export back.

    Writes one line per window, using its latest stored record. The other columns are parsed from that line.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark)
    serving.export_json_lines(
        spark, dataset.window_store(), dataset.station_store(), output_dir
    )
    return serving.read_json_lines(spark, output_dir)


def latest_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one marker per station with its latest window, position and staleness flag.

    A marker is ``stale`` if its window ended more than five minutes before the latest one in the store.
    """
    dataset = Dataset(spark, data_dir)
    return maps.get_latest_station_states(dataset.stored_windows(), dataset.stations())


def map_playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute playback frames for the whole window store, with one marker per station.

    A frame covers the same windows as a lookup at that time. Each marker uses the worst congestion state.
    """
    return serving.write_playback_frames(
        spark, Dataset(spark, data_dir).window_store(), new_scratch_path(spark)
    ).read()


def congestion_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congestion by hour and grid cell for a zoomed-out view.

    Cells are 1/8 degree wide and 1/16 degree high. Stations without a position are excluded.
    """
    dataset = Dataset(spark, data_dir)
    return maps.build_grid_heatmap(dataset.windows(), dataset.stations())
