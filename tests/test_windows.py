"""Tests for the cleaning, windowing, lookup and smoothing operators on synthetic rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from roadflow.operators import lookup
from roadflow.operators.cleaning import with_validation_outcome, speed_readings
from roadflow.operators.speeds import smooth_speeds
from roadflow.operators.windows import WindowSettings, compute_congestion_windows
from roadflow.schemas import READING, STATION, STORED_WINDOW
from tests.comparing import assert_rows, utc_time
from tests.datasets import MINUTE, reading, window

NOON = utc_time("12:00:30")


def test_validation_outcome_is_first_failed_check(frame):
    overrides_by_outcome = {
        "kept": [
            {},
            {"value": 0.0},
            {"value": 149.99},
            {"entry_id": None},
            {"event_time": "1970-01-01T00:00:00Z"},
        ],
        "unit": [
            {"unit": "KM/H"},
            {"unit": "km/h "},
            {"unit": None},
            {"unit": "veh/h", "value": 900.0},
        ],
        "speed": [
            {"value": value} for value in (-0.01, 150.0, None, math.nan, math.inf)
        ]
        + [{"value": -1.0, "station_id": 2}],
        "station": [
            {"station_id": 2},
            {"station_id": None},
            {"station_id": None, "station_id_sensor_value": None, "event_time": None},
        ],
        "time": [{"event_time": "bad"}, {"event_time": None}],
    }
    rows = [
        reading(NOON, sensor_name=outcome) | case
        for outcome, cases in overrides_by_outcome.items()
        for case in cases
    ]
    readings_df = frame(rows, READING)
    assert_rows(
        with_validation_outcome(readings_df).select("sensor_name", "outcome"),
        [(row["sensor_name"],) * 2 for row in rows],
    )
    assert_rows(
        speed_readings(readings_df).select("sensor_name"),
        [("kept",)] * len(overrides_by_outcome["kept"]),
    )


def test_string_values_are_cast_or_dropped(frame):
    readings_df = frame(
        [reading(NOON, value=value) for value in ("82.5", "fast", "150")],
        READING.replace("value double", "value string"),
    )
    assert_rows(speed_readings(readings_df).select("value"), [(82.5,)])


def test_duplicates_are_counted_and_null_entry_ids_only_affect_mean(frame):
    rows = [reading(NOON, 1, 10.0)] * 2 + [
        reading(NOON, 1, 40.0, entry_id=None),
        reading(NOON, 2, 10.0, entry_id=None),
    ]
    starts = [utc_time("11:56") + step * MINUTE for step in range(5)]
    metrics = {1: (2, 20.0, "Slightly congested"), 2: (0, 10.0, "Heavy traffic")}
    assert_rows(
        compute_congestion_windows(speed_readings(frame(rows, READING))),
        [
            (station, start, start + 5 * MINUTE, *metrics[station])
            for station in metrics
            for start in starts
        ],
    )


@pytest.mark.parametrize(
    ("length", "slide"), [(300, 60), (600, 600), (420, 180), (90, 7)]
)
def test_window_aggregates_match_brute_force_reference(frame, length, slide):
    rng = random.Random(length)
    epoch = datetime(1970, 1, 1)
    samples = [
        (rng.randrange(2), rng.randrange(-900, 900), float(rng.randrange(100)))
        for _ in range(300)
    ]
    speeds_by_window = defaultdict(list)
    for station, second, value in samples:
        for start in range(second - length + 1, second + 1):
            if start % slide == 0:
                speeds_by_window[
                    station,
                    epoch + timedelta(seconds=start),
                    epoch + timedelta(seconds=start + length),
                ].append(value)
    readings_df = frame(
        [
            reading(epoch + timedelta(seconds=second), station, value)
            for station, second, value in samples
        ],
        READING,
    )
    assert_rows(
        compute_congestion_windows(
            speed_readings(readings_df), WindowSettings(length, slide)
        ).drop("congestion_state"),
        [
            (*key, len(values), sum(values) / len(values))
            for key, values in speeds_by_window.items()
        ],
    )


def test_window_settings_reject_slide_longer_than_window():
    with pytest.raises(ValueError, match="slide"):
        WindowSettings(length=60, slide=120)


def test_lookup_includes_boundary_windows_and_fans_out_on_duplicate_stations(frame):
    windows_df = frame(
        [
            window(0, station, utc_time("11:50") + step * MINUTE)
            for station in (1, 2, 3)
            for step in range(21)
        ],
        STORED_WINDOW,
    )
    stations_df = frame(
        [
            (station_id, 24.0, 60.0, 0.0)
            for station_id in ("1", "2", "2", "03", "3 ", "4", None)
        ],
        STATION,
    )
    overlapping_df = lookup.filter_overlapping_windows(
        windows_df, *lookup.interval_at(timestamp_seconds(lit(1705320420)))
    )
    starts = [utc_time("11:55") + step * MINUTE for step in range(11)]
    assert_rows(
        lookup.filter_stations_with_traffic(stations_df, overlapping_df).select(
            "station_id"
        ),
        [("1",), ("2",), ("2",)],
    )
    assert_rows(
        lookup.attach_stations(overlapping_df, stations_df).select(
            "station_id", "longitude", "window_start"
        ),
        [
            (*station, start)
            for station in [("1", 24.0), ("2", 24.0), ("2", 24.0), ("3", None)]
            for start in starts
        ],
    )
    assert (
        lookup.attach_stations(overlapping_df, stations_df.limit(0))
        .filter("longitude IS NULL")
        .count()
        == 33
    )


@pytest.mark.parametrize("weight", [0.0005, 0.3, 0.999])
def test_exponential_smoothing_carries_state_across_blocks(frame, weight):
    rng, start = random.Random(3), utc_time("20:00")
    expected, smoothed, series_start = [], None, None
    for step in range(2500):
        gap = 6 if step in (0, 40, 2400) else rng.choice([1, 1, 1, 5])
        start += gap * MINUTE
        speed = rng.choice([0.0, rng.uniform(0, 149)])
        smoothed, series_start = (
            (speed, start)
            if gap > 5
            else (weight * speed + (1 - weight) * smoothed, series_start)
        )
        expected.append((1, start, speed, smoothed, series_start))
    assert_rows(
        smooth_speeds(
            frame([window(0, *row[:3]) for row in expected], STORED_WINDOW), weight
        ),
        expected,
    )
