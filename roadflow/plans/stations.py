"""Queries for current and historical station positions."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.times import DAY
from roadflow.jobs.serving import write_position_history
from roadflow.operators import stations
from roadflow.plans.dataset import Dataset
from roadflow.schemas import CATALOG, STATION, column_names
from roadflow.session import new_scratch_path
from roadflow.streaming.current import (
    seed_current_stations,
    station_table,
    track_stations,
)
from roadflow.streaming.runs import await_queries


def station_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed current station positions from the station store, then upsert updates from the stations topic.

    Keeps the latest record with valid coordinates for each station, regardless of source.
    """
    dataset = Dataset(spark, folder)
    table_path = new_scratch_path(spark)
    seed_current_stations(spark, dataset.station_store(), table_path)
    await_queries(
        track_stations(
            spark,
            dataset.stations_topic(),
            table_path,
            dataset.run_over("station_messages"),
        )
    )
    return (
        station_table(spark, table_path)
        .read()
        .select(*column_names(STATION), "updated_at")
    )


def station_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the station position history as an SCD Type 2 table.

    One row per station and position version. ``valid_to`` is the start of the next version, or null for
    the current one.
    """
    return write_position_history(
        spark, Dataset(spark, folder).station_store(), new_scratch_path(spark)
    ).read()


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the stations added, removed or moved between each feed's successive catalogs.

    One row per catalog and changed station, with the old and the new position. Malformed catalogs are
    skipped.
    """
    return stations.catalog_changes(
        Dataset(spark, folder).catalogs().read(spark, CATALOG)
    )


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the station and window stores to find stations with no valid position or no windows.

    One row per station ID in either store, with a ``status`` of 'located', 'no_position', 'unlisted' or
    'silent'.
    """
    dataset = Dataset(spark, folder)
    return stations.compute_station_coverage(
        dataset.stations(), dataset.stored_windows()
    )


def windows_with_position_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Add station positions to windows with an as-of join on the window start.

    This keeps historical maps accurate after a station moves. Windows that predate the station's first
    record have a null position.
    """
    dataset = Dataset(spark, folder)
    windows = dataset.windows().select(
        "station_id", "window_start", "avg_speed", "congestion_state"
    )
    changes = stations.to_position_changes(
        stations.with_sequence(dataset.stations()), "stored_at", "sequence"
    )
    return stations.with_position_as_of(windows, changes, "window_start", DAY)
