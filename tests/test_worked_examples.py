"""Tests for named queries on small inputs with hand-computed results. Times are UTC on a Monday in winter."""

import json
from datetime import date, timedelta

import pytest

from roadflow.plans import all_queries
from tests.comparing import assert_rows, utc_time
from tests.datasets import MINUTE, make_message, reading, window, write_dataset

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
NOON = utc_time("12:00")
JAM = "Heavy traffic"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_dataset(tmp_path, **tables)
    )


def with_received_at(*readings: dict) -> list[dict]:
    return [{"received_at": utc_time("14:00")} | row for row in readings]


def make_station_row(station_id: int, longitude: float, latitude: float) -> tuple:
    return station_id, NOON, str(station_id), longitude, latitude, 0.0


def test_lateness_uses_watermark_from_earlier_messages_only(run):
    messages = [
        make_message(0, utc_time("12:10"), reading(utc_time("12:10"), 2)),
        make_message(1, utc_time("12:10"), reading(utc_time("11:00"), 2)),
        make_message(2, utc_time("12:11"), reading(utc_time("12:03:30"), 1)),
    ]
    late_rows = [(1, 1, 1, 0, 1), (1, 2, 1, 0, 1), (1, 5, 1, 1, 0), (1, 10, 1, 0, 0)]
    assert_rows(
        run("late_reading_report", reading_messages=messages),
        late_rows + [(2, n, 2, 0, 0) for n in (1, 2, 5, 10)],
    )


def test_delay_report_boundaries_at_zero_and_sixty_seconds(run):
    rows = [
        reading(NOON, received_at=NOON + timedelta(seconds=delay))
        for delay in (-1, 0, 60, 61)
    ]
    assert_rows(
        run("reading_delay_report", sensor_readings=rows),
        [(1, 4, 1, 1, 0, 61_000, 61_000)],
    )


def test_poll_gap_is_reported_only_above_ninety_seconds(run):
    polls = [(time, '{"stations": []}') for time in ("12:00", "12:01:30", "12:03:01")]
    polls += [(time, "{}") for time in ("12:02", "12:03:01", "13:00")]
    rows = [
        (index, "north", utc_time(time), body)
        for index, (time, body) in enumerate(polls)
    ]
    assert_rows(
        run("feed_poll_gaps", sensor_snapshots=rows),
        [("north", utc_time("12:01:30"), utc_time("12:03:01"), 1)],
    )


def test_outage_spans_minutes_when_no_station_reports(run):
    starts = {1: ["12:00", "12:01", "15:00", "15:01", "15:02"], 2: ["12:00", "15:01"]}
    rows = [
        window(0, station, utc_time(start))
        for station in starts
        for start in starts[station]
    ]
    assert_rows(
        run("station_outages", stored_windows=rows),
        [(2, utc_time("12:01"), utc_time("15:00"), 2)],
    )


def test_dropped_reading_is_counted_under_first_failed_check(run):
    invalid_readings = {
        "unit": reading(NOON, value=-1.0, unit="mph"),
        "speed": reading(NOON, value=150.0, station_id_sensor_value=2),
        "station": reading(None, station_id_sensor_value=2),
        "time": reading("soon"),
    }
    assert_rows(
        run(
            "cleaning_loss_report",
            sensor_readings=with_received_at(
                *invalid_readings.values(), *[reading(NOON)] * 4
            ),
        ),
        [
            (MONDAY, 1, "kept", 4, 0.5),
            *((MONDAY, 1, outcome, 1, 0.125) for outcome in invalid_readings),
        ],
    )


def test_worst_stations_per_local_day_rank_by_jam_count_then_speed(run):
    local_midnight = utc_time("22:00")
    next_minute = utc_time("22:01")
    rows = [
        window(1, 1, local_midnight, 9.0, JAM),
        window(2, 1, next_minute, 1.0),
        window(3, 2, local_midnight, 4.0, JAM),
    ]
    rows += [
        window(4, 3, local_midnight, 12.0, JAM),
        window(5, 3, next_minute, 14.0, JAM),
    ]
    rows += [window(6, 4, local_midnight, 1.0, JAM), window(7, 4, local_midnight)]
    assert_rows(
        run(
            "worst_stations_per_day",
            stored_windows=rows,
            stored_stations=[make_station_row(2, 24.0, 60.0)],
        ),
        [
            (TUESDAY, 1, 3, 2, 2, 12.0, None, None),
            (TUESDAY, 2, 2, 1, 1, 4.0, 24.0, 60.0),
            (TUESDAY, 3, 1, 1, 2, 9.0, None, None),
        ],
    )


def test_speed_profile_groups_by_local_quarter_hour_and_day_type(run):
    speeds = {
        "12:14": 20.0,
        "2024-01-16T12:05": 30.0,
        "2024-01-16T12:06": 100.0,
        "2024-01-19T22:00": 50.0,
    }
    rows = [
        window(0, 1, NOON, 10.0, JAM),
        *(window(0, 1, utc_time(start), speed) for start, speed in speeds.items()),
    ]
    assert_rows(
        run("station_speed_profile", stored_windows=rows),
        [
            (1, "weekday", 56, 4, 2, 40.0, 25.0, 0.25),
            (1, "weekend", 0, 1, 1, 50.0, 50.0, 0.0),
        ],
    )


def test_slowdown_requires_speed_below_half_median_and_at_least_ten_samples(run):
    speeds = [39.0, 40.0, *[80.0] * 3, *[100.0] * 5]
    rows = [
        window(0, station, NOON + n * MINUTE, speeds[n])
        for station in (1, 2)
        for n in range(11 - station)
    ]
    assert_rows(
        run("unusual_slowdowns", stored_windows=rows),
        [(1, NOON, 39.0, "Not congested", 80.0, 10)],
    )


def test_window_appears_in_two_or_three_playback_frames(run):
    slightly_congested = "Slightly congested"
    rows = [
        window(1, 1, NOON, 30.0, slightly_congested),
        window(2, 1, utc_time("12:06"), 20.0, "Moderate"),
    ]
    assert_rows(
        run("map_playback_frames", stored_windows=rows),
        [
            (NOON, 1, 1, 30.0, slightly_congested, "yellow"),
            (utc_time("12:05"), 1, 1, 30.0, slightly_congested, "yellow"),
            (utc_time("12:10"), 1, 2, 20.0, slightly_congested, "yellow"),
            (utc_time("12:15"), 1, 1, 20.0, None, "gray"),
        ],
    )


def test_heatmap_floors_cell_indices_and_excludes_stations_without_coordinates(run):
    rows = [
        window(0, 1, utc_time("12:59"), 20.0, JAM),
        *(window(0, station, NOON) for station in (1, 2, 3, 4)),
    ]
    stations = [
        make_station_row(1, 24.0, 60.0),
        make_station_row(2, 24.1, 60.05),
        make_station_row(3, -0.01, 0.0),
    ]
    assert_rows(
        run("congestion_grid_heatmap", stored_windows=rows, stored_stations=stations),
        [(NOON, 192, 960, 2, 3, 1, 40.0), (NOON, -1, 0, 1, 1, 0, 50.0)],
    )


def test_sensor_inventory_uses_most_frequent_name_with_lexicographic_tiebreak(run):
    rows = [
        reading(None, sensor_name=name, unit=None)
        for name in ("a", "a", "Z", "Z", "", None, None, None)
    ]
    assert_rows(
        run(
            "sensor_inventory",
            sensor_readings=with_received_at(
                *rows[1:], rows[0] | {"received_at": NOON}
            ),
        ),
        [(1, 1, "Z", None, 3, 8, NOON, utc_time("14:00"))],
    )


def test_rollups_weight_readings_equally(run):
    rows = with_received_at(
        reading(NOON, 1, 10.0),
        reading(utc_time("12:59"), 1, 20.0),
        reading(utc_time("13:00"), 2, 60.0),
    )
    station1_stats = (2, 1, 15.0, 10.0, 20.0)
    station2_stats = (1, 1, 60.0, 60.0, 60.0)
    day = utc_time("00:00")
    assert_rows(
        run("speed_rollups", sensor_readings=rows),
        [
            *(("hour", NOON, station, *station1_stats) for station in (1, None)),
            *(
                ("hour", utc_time("13:00"), station, *station2_stats)
                for station in (2, None)
            ),
            *[
                ("day", day, 1, *station1_stats),
                ("day", day, 2, *station2_stats),
                ("day", day, None, 3, 2, 30.0, 10.0, 60.0),
            ],
        ],
    )


def test_speed_reliability_uses_exact_percentiles(run):
    rows = with_received_at(
        *(reading(NOON, 1, 5.0 * n) for n in range(1, 21)), reading(NOON, 2, 0.0)
    )
    assert_rows(
        run("speed_reliability", sensor_readings=rows),
        [(1, 20, 5.0, 50.0, 85.0, 17.0, 0.4), (2, 1, 0.0, 0.0, 0.0, None, 0.0)],
    )


def test_speed_density_fit_recovers_coefficients_from_ten_collinear_points(run):
    rows = [
        reading(
            NOON + density * MINUTE,
            station,
            float(factor * (100 - 2 * density)),
            unit=unit,
        )
        for station in (1, 2)
        for density in range(station, 11)
        for unit, factor in (("km/h", 1), ("veh/h", density))
    ]
    assert_rows(
        run("speed_density_fit", sensor_readings=with_received_at(*rows)),
        [(1, 10, 100.0, -2.0)],
    )


def test_interpolates_two_minute_gap_but_not_six_minute_gap(run):
    samples = [(0, 10.0), (0.5, 20.0), (3, 45.0), (10, 70.0)]
    rows = with_received_at(
        *(reading(NOON + minute * MINUTE, 1, speed) for minute, speed in samples)
    )
    expected = [(0, 15.0, 2), (1, 25.0, 0), (2, 35.0, 0), (3, 45.0, 1), (10, 70.0, 1)]
    assert_rows(
        run("gap_filled_speeds", sensor_readings=rows),
        [
            (1, NOON + minute * MINUTE, speed, count, not count)
            for minute, speed, count in expected
        ],
    )


def test_catalog_changes_skip_invalid_catalog(run):
    def make_catalog_json(*stations: tuple) -> str:
        return json.dumps(
            {
                "features": [
                    {"id": station, "geometry": {"coordinates": [lon, 60, 0]}}
                    for station, lon in stations
                ]
            }
        )

    bodies = [
        make_catalog_json((1, 21), (2, 22), (3, 23)),
        None,
        make_catalog_json((2, 29), (2, 22), (3, 25), (4, 24)),
    ]
    assert_rows(
        run(
            "catalog_changes",
            station_catalogs=[
                (index, "north", NOON, body) for index, body in enumerate(bodies)
            ],
        ),
        [
            (2, "1", "north", "removed", 21.0, 60.0, None, None),
            (2, "3", "north", "moved", 23.0, 60.0, 25.0, 60.0),
            (2, "4", "north", "added", None, None, 24.0, 60.0),
        ],
    )
