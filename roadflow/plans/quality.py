"""Data quality queries for the feed, stations and sensors."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.models.faults import detect_sensor_faults
from roadflow.operators import feed_quality, sensors
from roadflow.operators.cleaning import count_validation_outcomes
from roadflow.plans.dataset import Dataset
from roadflow.schemas import SNAPSHOT


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late readings per station to help tune the watermark delay.

    Returns one row per station and delay of 1, 2, 5 or 10 minutes. A reading that misses some of its five
    windows is ``partly_late``, and one that misses all of them is ``fully_late``.
    """
    return feed_quality.count_late_readings(
        Dataset(spark, data_dir).readings_topic().read(spark)
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped by each validation check, per day and station.

    Each reading is counted under the first check it fails, or as 'kept' if it passes all of them.
    """
    return count_validation_outcomes(Dataset(spark, data_dir).readings())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields and JSON types on both topics to detect schema drift that decoding would mask as nulls.

    Returns one row per topic, field and type, with first-seen and last-seen timestamps.
    """
    dataset = Dataset(spark, data_dir)
    return feed_quality.profile_payloads(
        {
            "readings": dataset.readings_topic().read(spark),
            "stations": dataset.stations_topic().read(spark),
        }
    )


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between successful polls of each feed.

    Polls are expected every minute, so an interval over 90 seconds is a gap. ``failed_polls`` distinguishes
    a failing feed from a stopped collector.
    """
    return feed_quality.find_poll_gaps(
        Dataset(spark, data_dir).polls().read(spark, SNAPSHOT)
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station had no windows while other stations were reporting.

    Minutes in which no station has a window neither count towards an outage nor end it.
    """
    return feed_quality.station_outages(Dataset(spark, data_dir).stored_windows())


def reading_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each station's arrival latency and count its future-dated readings.

    Returns one row per station, covering readings of all units. Delays are in milliseconds and the
    percentiles are exact.
    """
    return feed_quality.summarize_arrival_delays(Dataset(spark, data_dir).readings())


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each station's sensors from the readings, since the catalog does not list them.

    Returns one row per sensor with its most frequent name and unit. ``name_variants`` reveals inconsistent naming.
    """
    return sensors.sensor_inventory(Dataset(spark, data_dir).readings())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed sensors that report a constant value while their event time advances.

    Returns one row per run of at least ten equal measurements, each at most ten minutes after the previous one.
    """
    return sensors.find_stuck_runs(Dataset(spark, data_dir).speeds())


def faulty_sensor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each speed sensor against its peers at the same station and score its worst 15-minute period.

    Returns one row per sensor. ``verdict`` is 'ok', 'stuck', 'drifting', 'erratic' or 'misreading' for
    scored sensors, and 'no_peer' or 'too_few_readings' when the score is null.
    """
    return detect_sensor_faults(Dataset(spark, data_dir).speeds())
