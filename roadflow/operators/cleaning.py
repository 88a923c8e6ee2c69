"""Validation rules for speed readings, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from roadflow.functions.payloads import evaluate_once, finite_or_null
from roadflow.functions.times import parse_event_time, utc_date
from roadflow.operators.records import decode_records
from roadflow.schemas import SPEED_READING

# Unit strings as they appear in the feed, and the exclusive upper bound on a plausible speed in km/h.
SPEED_UNIT = "km/h"
FLOW_UNIT = "veh/h"
MAX_VALID_SPEED = 150.0


def has_unit(unit: str = SPEED_UNIT) -> Column:
    """Check whether a reading has exactly this unit, including case and whitespace."""
    return col("unit") == unit


def numeric_value() -> Column:
    """Return a reading's value as a double, or null if it is not numeric."""
    return col("value").try_cast("double")


def in_speed_range(low: float = 0.0, high: float = MAX_VALID_SPEED) -> Column:
    """Check whether a reading's value is in [low, high). NaN is out of range."""
    value = numeric_value()
    return (value >= low) & (value < high)


def station_matches() -> Column:
    """Check whether the sensor's station id matches the station that sent the reading. Nulls never match."""
    return col("station_id") == col("station_id_sensor_value")


def is_valid_speed() -> Column:
    """Check whether a reading is a plausible speed."""
    return has_unit() & in_speed_range()


def is_valid_flow() -> Column:
    """Check whether a reading is a plausible number of vehicles per hour."""
    return has_unit(FLOW_UNIT) & (finite_or_null(numeric_value()) >= 0)


def with_event_ts(readings: DataFrame) -> DataFrame:
    """Add ``event_ts``, the timestamp parsed from ``event_time``, or null if parsing fails."""
    return readings.select(
        "*", evaluate_once(parse_event_time(col("event_time"))).alias("event_ts")
    )


def filter_valid_readings(readings: DataFrame, condition: Column) -> DataFrame:
    """Keep readings that satisfy ``condition`` and have matching station ids and a parseable time; add ``event_ts``."""
    filtered = readings.filter(condition & station_matches()).withColumn(
        "value", numeric_value()
    )
    return with_event_ts(filtered).filter(isnotnull("event_ts"))


def speed_readings(readings: DataFrame) -> DataFrame:
    """Keep the speed readings that pass all checks, without deduplicating, and add ``event_ts``."""
    return filter_valid_readings(readings, is_valid_speed())


def decode_valid_speeds(messages: DataFrame) -> DataFrame:
    """Decode messages from the readings topic and keep the valid speeds.

    Parsing dominates the cost, so payloads are skipped unless they contain the literal unit
    or an escape sequence that could encode it.
    """
    payload = col("message_value").cast("string")
    return speed_readings(
        decode_records(
            messages.filter(payload.contains(SPEED_UNIT) | payload.contains("\\")),
            SPEED_READING,
        )
    )


def with_validation_outcome(readings: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``outcome`` ('kept' or the first failed check), without dropping any readings."""
    checks = {
        "unit": has_unit(),
        "speed": in_speed_range(),
        "station": station_matches(),
        "time": isnotnull("event_ts"),
    }
    failures = (when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    return with_event_ts(readings).withColumn(
        "outcome", coalesce(*failures, lit("kept"))
    )


def count_validation_outcomes(readings: DataFrame) -> DataFrame:
    """Return the count and share of readings with each outcome, per received date and station."""
    counts = (
        with_validation_outcome(readings)
        .groupBy(
            utc_date("received_at").alias("received_date"), "station_id", "outcome"
        )
        .agg(count("*").alias("readings"))
    )
    total = F.sum("readings").over(Window.partitionBy("received_date", "station_id"))
    return counts.withColumn("share", col("readings") / total)
