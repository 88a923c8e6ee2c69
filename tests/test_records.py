"""Round-trip serialization tests for messages and JSON exports."""

import json
import math
from datetime import UTC, datetime

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp

from roadflow.operators.cleaning import decode_valid_speeds
from roadflow.operators.records import decode_records, encode_records
from roadflow.plans import ingest, maps, steps
from roadflow.plans.shared_sql import POSITIONS, STORED_WINDOWS, WINDOWS, POSITION_JOIN
from roadflow.schemas import MESSAGE, READING, STATION, column_names
from tests.comparing import (
    assert_rows,
    utc_time,
    in_order,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.datasets import MALFORMED_PAYLOADS, make_message, reading


def expressible(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def parse_strict_json(text: str) -> dict:
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


texts = st.none() | st.text()
ids = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(texts, ids, ids, ids, texts, texts, texts, st.none() | st.floats()),
        min_size=20,
        max_size=40,
    )
)
def test_encode_decode_round_trip(frame, readings):
    messages_df = encode_records(frame(readings, READING), READING, current_timestamp())
    decoded_df = decode_records(messages_df, READING).select(
        col("message_key").cast("string"), *column_names(READING), "malformed"
    )
    assert to_sorted_tuples(decoded_df) == in_order(
        (None if row[1] is None else str(row[1]), *map(expressible, row), False)
        for row in readings
    )


def test_malformed_payloads_decode_to_null_fields(frame):
    messages_df = frame(
        [
            make_message(message_id, utc_time("12:00"), payload)
            for message_id, payload in enumerate(MALFORMED_PAYLOADS)
        ],
        MESSAGE,
    )
    decoded_df = decode_records(messages_df, STATION).select(
        *column_names(STATION), "malformed"
    )
    assert_rows(decoded_df, [(None, None, None, None, True)] * len(MALFORMED_PAYLOADS))


def test_type_mismatch_nulls_only_the_affected_field(frame):
    overrides = [
        {"value": "82.5"},
        {"value": "NaN"},
        {"value": [1]},
        {"entry_id": 1.0},
        {"entry_id": 2**63},
        {"Entry_id": 5, "more": {}},
    ]
    messages_df = frame(
        [
            make_message(
                message_id, utc_time("12:00"), reading(utc_time("12:00")) | override
            )
            for message_id, override in enumerate(overrides)
        ],
        MESSAGE,
    )
    assert_rows(
        decode_records(messages_df, READING).select(
            "message_id", "entry_id", "value", "unit", "malformed"
        ),
        [
            (message_id, *values, "km/h", False)
            for message_id, values in enumerate(
                [(1, None)] * 3 + [(None, 50.0)] * 2 + [(1, 50.0)]
            )
        ],
    )


def test_json_escaped_speed_unit_is_accepted(frame):
    base_payload = json.dumps(reading(utc_time("12:00")))
    payloads = [
        base_payload,
        base_payload.replace("km/h", "km\\/h"),
        base_payload.replace("km/h", "\\u006bm/h"),
        base_payload.replace("km/h", "mph"),
    ]
    messages_df = frame(
        [
            make_message(message_id, utc_time("12:00"), payload.encode())
            for message_id, payload in enumerate(payloads)
        ],
        MESSAGE,
    )
    assert_rows(
        decode_valid_speeds(messages_df).select("message_id"), [(0,), (1,), (2,)]
    )


def test_replayed_readings_match_archive(spark, dataset):
    columns = column_names(READING)
    archived_rows = [
        tuple(map(expressible, row))
        for row in to_sorted_tuples(
            pq.read_table(f"{dataset}/sensor_readings.parquet", columns=columns)
        )
    ]
    published = ingest.replay_readings_to_topic(spark, dataset).toArrow()
    assert to_sorted_tuples(published.select(columns)) == in_order(archived_rows)
    for row in records(published):
        assert parse_strict_json(row["message_value"]) == {
            column: row[column] for column in columns
        }
        assert row["message_key"] == (
            None if row["station_id"] is None else str(row["station_id"])
        )


def test_encoded_stations_match_stored_stations(spark, awkward):
    stored_rows = to_sorted_tuples(
        pq.read_table(
            f"{awkward}/stored_stations.parquet", columns=column_names(STATION)
        )
    )
    encoded_rows = [
        tuple(parse_strict_json(row["message_value"]).values())
        for row in records(steps.encode_records(spark, awkward))
    ]
    assert in_order(encoded_rows) == in_order(
        map(expressible, row) for row in stored_rows
    )


def parse_map_row(line: str) -> tuple:
    fields = parse_strict_json(line)
    bounds = (
        datetime.fromisoformat(fields["window"][bound])
        .astimezone(UTC)
        .replace(tzinfo=None)
        for bound in ("start", "end")
    )
    field_names = [
        "vehicle_count",
        "avg_speed",
        "congestion_state",
        "longitude",
        "latitude",
        "altitude",
    ]
    assert set(fields) == {"window", "station_id", *field_names}
    return fields["station_id"], *bounds, *(fields[name] for name in field_names)


def located_rows(ctes: str, windows_table: str, data_dir: str) -> list[tuple]:
    statement = f"""WITH {ctes}, {POSITIONS}
        SELECT station_id::VARCHAR, window_start, window_end, vehicle_count, avg_speed, congestion_state, longitude,
            latitude, altitude
        FROM {windows_table} {POSITION_JOIN}"""
    return in_order(
        map(expressible, row) for row in to_sorted_tuples(run_sql(statement, data_dir))
    )


def test_json_export_round_trips_windows_with_coordinates(spark, dataset):
    exported_rows = to_sorted_tuples(maps.located_windows_json_export(spark, dataset))
    assert all(parse_map_row(row[-1]) == row[:-1] for row in exported_rows)
    assert in_order(row[:-1] for row in exported_rows) == located_rows(
        WINDOWS, "windows", dataset
    )


def test_json_export_preserves_duplicate_windows(spark, awkward):
    assert in_order(
        parse_map_row(line)
        for (line,) in to_sorted_tuples(steps.export_json(spark, awkward))
    ) == located_rows(STORED_WINDOWS, "stored", awkward)
