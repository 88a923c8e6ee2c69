"""Timestamp parsing, truncation and arithmetic. Durations are in whole seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

LOCAL_ZONE = "Europe/Helsinki"

# Components of an ISO-8601 timestamp. Spark's cast is more lenient: it also accepts '2024' or '8:05'.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_event_time(text: Column, time_zone: str = "UTC") -> Column:
    """Parse an ISO-8601 timestamp with seconds, or return null for any other input.

    An explicit offset takes precedence over ``time_zone``. Local times in a DST gap or overlap
    use the offset in effect before the transition.
    """
    has_offset = text.rlike(
        rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
    )
    is_naive = text.rlike(rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z")
    zoned_text = when(has_offset, text).when(
        is_naive, concat(text, lit(f" {time_zone}"))
    )
    return zoned_text.try_cast("timestamp")


def parse_request_time(text: Column, time_zone: str = LOCAL_ZONE) -> Column:
    """Parse a user-supplied timestamp like ``parse_event_time``, but with optional seconds."""
    return parse_event_time(
        regexp_replace(text, rf"\A({_DATE_HOUR_MINUTE_PATTERN})(?![:.])", "$1:00"),
        time_zone,
    )


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds``."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour of a timestamp as a path-safe string, such as ``2024-10-30T05``."""
    hour = pmod(period_index(timestamp, HOUR), 24).cast("string")
    return concat_ws("T", utc_date(timestamp).cast("string"), lpad(hour, 2, "0"))


def local_date(timestamp: Column | str, time_zone: str = LOCAL_ZONE) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def local_slot(
    timestamp: Column | str, seconds: int, time_zone: str = LOCAL_ZONE
) -> Column:
    """Return the zero-based time slot within the local day. An hour repeated by DST maps to the same slots."""
    wall_clock = from_utc_timestamp(timestamp, time_zone)
    return pmod(period_index(wall_clock, seconds), DAY // seconds).cast("int")


def is_weekend(timestamp: Column | str, time_zone: str = LOCAL_ZONE) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in the given time zone."""
    return weekday(local_date(timestamp, time_zone)) >= 5
