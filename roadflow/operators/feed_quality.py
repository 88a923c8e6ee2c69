"""Data quality metrics for the incoming feeds: completeness, timeliness and validity."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    map_entries,
    pmod,
    reverse,
    signum,
    struct,
    transform,
    try_parse_json,
    unix_micros,
    when,
    window,
)

from roadflow.functions.payloads import (
    STRICT_JSON_OPTIONS,
    wrap_in_envelope,
    evaluate_once,
    json_type,
    decode_payload,
    tag_json_strings,
    untag_string,
    variant_fields,
)
from roadflow.functions.times import DAY, HOUR, MINUTE, period_index, seconds_between
from roadflow.operators.cleaning import (
    with_validation_outcome,
    decode_valid_speeds,
    with_event_ts,
)
from roadflow.operators.documents import with_parsed_document
from roadflow.operators.percentiles import exact_percentiles
from roadflow.operators.records import decode_records, with_parsed_object
from roadflow.operators.sequences import running_max, running_sum, with_lag
from roadflow.operators.windows import DEFAULT_SETTINGS
from roadflow.schemas import SPEED_READING
from roadflow.session import materialize

HEALTH_COUNTS = ("messages", "malformed", "valid", "stale")


def count_late_readings(
    messages: DataFrame, delays_minutes: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Count the valid readings that would miss some or all of their windows, per station and watermark delay.

    Each reading is compared with the maximum valid event time of the messages published before it.
    Windows end on minute boundaries, so both times only need minute precision.
    """
    windows_per_reading = DEFAULT_SETTINGS.length // MINUTE
    arrivals = materialize(
        decode_valid_speeds(messages)
        .groupBy(
            "station_id",
            "published_at",
            period_index("event_ts", MINUTE).alias("minute"),
        )
        .count()
    )
    max_event_minutes = arrivals.groupBy("published_at").agg(
        F.max("minute").alias("newest")
    )
    hour = period_index("published_at", HOUR)
    high_water_marks = running_max(
        max_event_minutes,
        [],
        hour,
        ["published_at"],
        col("newest"),
        "clock",
        inclusive=False,
    )
    missed_windows = col("clock") - col("minute") - col("delay_minutes")
    count = col("count")
    return (
        arrivals.join(high_water_marks, "published_at")
        .withColumn("delay_minutes", explode(lit(list(delays_minutes))))
        .groupBy("station_id", "delay_minutes")
        .agg(
            F.sum(count).alias("readings"),
            F.sum(
                when(
                    missed_windows.between(1, windows_per_reading - 1), count
                ).otherwise(0)
            ).alias("partly_late"),
            F.sum(
                when(missed_windows >= windows_per_reading, count).otherwise(0)
            ).alias("fully_late"),
        )
    )


def summarize_arrival_delays(readings: DataFrame) -> DataFrame:
    """Summarize arrival latency in milliseconds per station, across all sensor types."""
    timestamped = with_event_ts(readings.filter(isnotnull("station_id"))).filter(
        isnotnull("event_ts")
    )
    delay_us = unix_micros("received_at") - unix_micros("event_ts")
    delay_ms = call_function("div", delay_us - pmod(delay_us, 1000), lit(1000))
    counts = materialize(
        timestamped.groupBy("station_id", delay_ms.alias("delay")).agg(
            F.count("*").alias("n")
        )
    )

    delay, n = col("delay"), col("n")
    # Log-scale buckets, 20 per factor of e: fine-grained for typical delays, yet few even with 1970 timestamps.
    bucket = floor(signum(delay) * log1p(F.abs(delay)) * 20)
    percentiles = exact_percentiles(
        counts, "station_id", "delay", bucket, {"median_ms": 50, "p95_ms": 95}
    )
    totals = counts.groupBy("station_id").agg(
        F.sum(n).alias("readings"),
        F.sum(when(delay > 60_000, n).otherwise(0)).alias("over_minute"),
        F.sum(when(delay < 0, n).otherwise(0)).alias("from_future"),
        F.max(delay).alias("max_ms"),
    )
    return totals.join(percentiles, "station_id").select(
        "station_id",
        "readings",
        "over_minute",
        "from_future",
        "median_ms",
        "p95_ms",
        "max_ms",
    )


def profile_payloads(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages by topic, top-level field and JSON type.

    Payloads that are not JSON objects count as 'malformed'. Parsing happens map-side, so payloads
    are never sorted or shuffled, regardless of how many are malformed.
    """
    topic_dfs = (
        messages.select(
            lit(name).alias("topic"),
            "published_at",
            decode_payload(col("message_value")).alias("text"),
        )
        for name, messages in topics.items()
    )
    parsed = (
        reduce(DataFrame.unionByName, topic_dfs)
        .select(
            "*",
            evaluate_once(try_parse_json(wrap_in_envelope(col("text")))).alias(
                "variant"
            ),
        )
        .select(
            "topic",
            "published_at",
            "text",
            evaluate_once(variant_fields(col("variant"))).alias("plain"),
        )
    )
    # Reparse as text only the payloads that a variant cannot represent: malformed JSON or duplicate keys.
    text = when(isnull("plain"), col("text"))
    entries = when(
        isnotnull("object"),
        map_entries(
            from_json(
                tag_json_strings(text), "map<string, string>", STRICT_JSON_OPTIONS
            )
        ),
    )
    reversed_entries = col("entries")
    deduplicated_entries = F.filter(
        reversed_entries,
        lambda entry, i: array_position(reversed_entries.key, entry.key) == i + 1,
    )
    fields = transform(
        deduplicated_entries,
        lambda entry: struct(
            untag_string(entry.key).alias("field"),
            json_type(entry.value).alias("json_type"),
        ),
    )
    malformed = array(
        struct(lit("").alias("field"), lit("malformed").alias("json_type"))
    )
    return (
        with_parsed_object(parsed, text, "unused string", "object")
        .select("*", evaluate_once(reverse(entries)).alias("entries"))
        .select("*", inline(coalesce("plain", fields, malformed)))
        .groupBy("topic", "field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def find_poll_gaps(snapshots: DataFrame, max_gap_seconds: int = 90) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive successful polls of each feed."""
    poll_status = materialize(
        with_parsed_document(snapshots, "stations")
        .groupBy("feed", "fetched_at")
        .agg(bool_or(isnotnull("elements")).alias("good"), F.count("*").alias("polls"))
    )
    is_successful = col("good")
    fetched_at = col("fetched_at")
    with_last_success = running_max(
        poll_status,
        ["feed"],
        period_index("fetched_at", DAY),
        ["fetched_at"],
        when(is_successful, fetched_at),
        "gap_start",
        inclusive=False,
    )
    # Each group holds the failed polls that follow a successful poll, plus the next successful one, if any.
    gaps = with_last_success.groupBy("feed", "gap_start").agg(
        F.max(when(is_successful, fetched_at)).alias("gap_end"),
        F.sum(when(is_successful, 0).otherwise(col("polls"))).alias("failed_polls"),
    )
    return gaps.filter(seconds_between("gap_start", "gap_end") > max_gap_seconds)


def station_outages(stored_windows: DataFrame) -> DataFrame:
    """Find runs of minutes in which a station had no window while other stations did.

    Minutes in which any station has a window get a sequence number. An outage is a gap in one
    station's sequence numbers, so network-wide downtime is not reported.
    """
    day = period_index("window_start", DAY)
    active_minutes = materialize(
        running_sum(
            stored_windows.select("window_start").distinct(),
            [],
            day,
            ["window_start"],
            lit(1),
            "number",
        )
    )
    station_minutes = (
        stored_windows.select("station_id", "window_start")
        .distinct()
        .join(active_minutes, "window_start")
    )
    seq, prev_seq = col("number"), col("previous")
    gaps = with_lag(
        station_minutes, ["station_id"], day, ["number"], seq, "previous"
    ).filter(seq - prev_seq > 1)
    return (
        gaps.select(
            "station_id", (prev_seq + 1).alias("first"), (seq - 1).alias("last")
        )
        .join(active_minutes.toDF("first_missed", "first"), "first")
        .join(active_minutes.toDF("last_missed", "last"), "last")
        .select(
            "station_id",
            "first_missed",
            "last_missed",
            (col("last") - col("first") + 1).alias("missed_windows"),
        )
    )


def compute_message_health(
    messages: DataFrame, stale_after: int = 2 * MINUTE
) -> DataFrame:
    """Compute additive message counts for the readings topic by arrival minute and station.

    Messages without a valid reading are counted under a null ``station_id``.
    """
    is_valid = col("outcome") == "kept"
    return (
        with_validation_outcome(decode_records(messages, SPEED_READING))
        .groupBy(
            window("published_at", "1 minute"),
            when(is_valid, col("station_id")).alias("station_id"),
        )
        .agg(
            F.count("*").alias("messages"),
            count_if("malformed").alias("malformed"),
            count_if(is_valid).alias("valid"),
            count_if(
                is_valid & (seconds_between("event_ts", "published_at") > stale_after)
            ).alias("stale"),
        )
        .select(col("window.start").alias("minute_start"), "station_id", *HEALTH_COUNTS)
    )


def aggregate_health_per_minute(station_health: DataFrame) -> DataFrame:
    """Roll up ``compute_message_health`` (one row per station and minute) to per-minute totals and station counts."""
    sums = (F.sum(name).alias(name) for name in HEALTH_COUNTS)
    return station_health.groupBy("minute_start").agg(
        *sums, F.count("station_id").alias("stations")
    )
