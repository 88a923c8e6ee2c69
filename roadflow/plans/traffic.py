"""Queries for per-station speed and congestion metrics."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import jams, speeds
from roadflow.operators.cleaning import speed_readings
from roadflow.operators.shifts import measure_distribution_shift
from roadflow.plans.dataset import Dataset


def gap_filled_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each station's speeds to one-minute intervals, filling gaps of up to five minutes.

    Rows flagged as ``filled`` are linearly interpolated and have a reading count of zero.
    """
    return speeds.interpolate_minute_speeds(Dataset(spark, folder).speeds())


def speed_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate valid speeds by hour and day, per station and for the whole network.

    Periods are in UTC, and network-wide rows have a null station ID. All readings are weighted equally.
    """
    return speeds.compute_speed_rollups(Dataset(spark, folder).speeds())


def speed_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's free-flow speed and planning time index.

    One row per station, from exact percentiles of its valid speeds.
    """
    return speeds.compute_speed_reliability(Dataset(spark, folder).speeds())


def speed_flow_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate speed and flow by station, direction and five-minute period to get actual volume and density.

    The main job counts readings, not vehicles, and ignores the flow sensors that provide vehicle counts.
    """
    return speeds.aggregate_speed_and_flow_by_direction(
        Dataset(spark, folder).readings()
    )


def vehicle_hours_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily congestion delay as vehicle-hours lost per km relative to free flow.

    One row per local date, station and direction that has a five-minute period with both speed and flow readings.
    """
    return speeds.compute_vehicle_hours_lost(Dataset(spark, folder).readings())


def speed_density_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of speed on density for each station.

    Only stations with at least ten one-minute intervals containing both speed and flow readings are included.
    """
    return speeds.fit_speed_density(Dataset(spark, folder).readings())


def smoothed_station_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exponential smoothing to each station's window speeds so its map marker does not flicker.

    The smoothing factor is 0.3. A gap of over five minutes starts a new series, identified by
    ``series_start``.
    """
    return speeds.smooth_speeds(Dataset(spark, folder).windows())


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each station's consecutive jammed windows into episodes.

    One row per episode. An episode ends at a missing or non-jammed window and can span midnight.
    """
    return jams.find_jam_episodes(Dataset(spark, folder).windows())


def jam_clearance_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of jam durations, for predicting time to clearance.

    One row per duration in windows, with the number of jams at risk (``reached``), the number observed to
    clear, and the survival probability (``lasting_share``).
    """
    return jams.estimate_jam_survival(Dataset(spark, folder).windows())


def congestion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's five-minute transition probabilities between congestion states.

    One row per station and state pair. Probabilities sum to 1 for each station and source state.
    """
    return jams.transitions(Dataset(spark, folder).windows())


def worst_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most congested stations for each local date, with their positions.

    Stations are ranked by jammed window count, then by minimum speed in those windows, then by ID.
    """
    dataset = Dataset(spark, folder)
    return jams.rank_most_congested_stations(dataset.windows(), dataset.stations())


def station_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's typical speed and jam frequency by time of day, split by weekday and weekend.

    One row per station, day type and ``slot``, the local 15-minute bucket from 0 to 95.
    """
    return jams.compute_speed_profiles(Dataset(spark, folder).windows())


def unusual_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalously slow windows to distinguish incidents from recurring congestion.

    A window is flagged if its speed is below half the median for the same station, local hour and day type.
    The baseline requires at least ten windows.
    """
    return jams.unusual_slowdowns(Dataset(spark, folder).windows())


def speed_distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between earlier and recent speeds to identify forecasts and thresholds that need review.

    One row per station, plus a network-wide row with a null ID. ``distance`` is the Kolmogorov-Smirnov
    statistic, from 0 for identical distributions to 1 for non-overlapping speed ranges.
    """
    dataset = Dataset(spark, folder)
    return measure_distribution_shift(
        dataset.speeds(), speed_readings(dataset.recent_readings())
    )
