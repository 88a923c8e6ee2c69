"""Approximate aggregations that shuffle only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from roadflow.functions.times import DAY, HOUR, floor_time, utc_date

# Key columns for each distinct count. 2**14 HyperLogLog registers give a standard error below 1%.
DISTINCT_KEYS = {
    "stations": ("station_id",),
    "sensors": ("station_id", "entry_id"),
    "measurements": ("station_id", "entry_id", "event_time"),
}
_LOG_REGISTERS = 14


def estimate_speed_percentiles(
    speeds: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles for each UTC date, per station and network-wide.

    Each estimate is an observed speed with a relative rank error of at most ``rank_error``.
    """
    percentiles = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    estimates = percentile_approx(
        "value", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    return (
        speeds.withColumn("event_date", utc_date("event_ts"))
        .groupingSets(
            [["event_date", "station_id"], ["event_date"]], "event_date", "station_id"
        )
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select(
            "event_date",
            "station_id",
            "readings",
            *(col("estimates")[i].alias(name) for i, name in enumerate(percentiles))
        )
    )


def build_hourly_activity_sketches(readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of stations, sensors and measurements per arrival hour, including invalid readings."""
    sketches = (
        hll_sketch_agg(xxhash64(*key_cols), _LOG_REGISTERS).alias(name)
        for name, key_cols in DISTINCT_KEYS.items()
    )
    return (
        readings.dropna(subset=list(DISTINCT_KEYS["measurements"]))
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("readings"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into approximate hourly, daily and all-time distinct counts."""
    periods = create_map(
        lit("hour"),
        "hour_start",
        lit("day"),
        floor_time("hour_start", DAY),
        lit("all"),
        lit(None).cast("timestamp"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in DISTINCT_KEYS
    )
    return (
        sketches.select("*", explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def find_heavy_hitter_stations(
    readings: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find stations whose estimated share of the readings on an arrival date is at least ``min_share``.

    The frequent-items sketch tracks enough stations to keep the count error below one fifth of
    ``min_share`` times the daily total.
    """
    top_k = math.ceil(2 / min_share)
    top_stations = call_function(
        "approx_top_k", col("station_id"), lit(top_k), lit(10 * top_k)
    )
    return (
        readings.dropna(subset="station_id")
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(count("*").alias("total"), top_stations.alias("leaders"))
        .select(
            "received_date",
            "total",
            inline("leaders").alias("station_id", "estimated_readings"),
        )
        .filter(col("estimated_readings") >= col("total") * min_share)
        .select("received_date", "station_id", "total", "estimated_readings")
    )
