"""Test reports against manually calculated results."""

from datetime import date

from roadflow import schemas
from roadflow.operators.jams import estimate_jam_survival
from roadflow.operators.speeds import compute_vehicle_hours_lost
from tests.comparing import assert_rows, utc_time
from tests.datasets import MINUTE, reading, window


def test_jam_without_observed_end_is_censored(frame):
    # Four jams lasting one window, two windows (censored: no later data), two windows and three windows.
    patterns = {1: "J-", 2: "JJ", 3: "JJ-", 4: "JJJ-"}
    rows = [
        window(
            0,
            station,
            utc_time("12:00") + minute * MINUTE,
            3.0,
            "Full stop" if symbol == "J" else "Not congested",
        )
        for station, pattern in patterns.items()
        for minute, symbol in enumerate(pattern)
    ]
    assert_rows(
        estimate_jam_survival(frame(rows, schemas.STORED_WINDOW)),
        [(1, 4, 1, 0.75), (2, 3, 1, 0.5), (3, 1, 1, 0.0)],
    )


def test_vehicle_hours_lost_counts_only_slow_periods_with_flow(frame):
    speeds = {
        "21:50": [2.0],
        "21:55": [40.0, 60.0],
        "22:00": [140.0],
        "22:05": [100.0] * 3,
    }
    flows = {"21:50": 120.0, "21:55": 600.0, "22:00": 240.0, "22:10": 999.0}
    rows = [
        reading(utc_time(time), 1, speed)
        for time, values in speeds.items()
        for speed in values
    ]
    rows += [
        reading(utc_time(time), 1, flow, unit="veh/h", sensor_name="flow_dir1")
        for time, flow in flows.items()
    ]
    assert_rows(
        compute_vehicle_hours_lost(frame(rows, schemas.READING)),
        [
            (
                date(2024, 1, 15),
                1,
                1,
                2,
                100.0,
                60.0,
                10 * (1 / 5 - 1 / 100) + 50 * (1 / 50 - 1 / 100),
            ),
            (date(2024, 1, 16), 1, 1, 1, 100.0, 20.0, 0.0),
        ],
    )
