"""Model tests: holdout accuracy, leakage of future data, and detection of injected patterns."""

import json
import math
import random
from datetime import UTC

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from roadflow.jobs import learning
from roadflow.models.faults import (
    compare_with_peers,
    detect_sensor_faults,
    score_periods,
    aggregate_sensor_scores,
)
from roadflow.operators.cleaning import speed_readings
from roadflow.plans import estimates, quality
from roadflow.plans.dataset import Dataset
from roadflow.plans.shared_sql import JAMMED, WINDOWS, local
from roadflow.schemas import READING, STORED_STATION, STORED_WINDOW
from tests.comparing import (
    assert_rows,
    utc_time,
    records,
    run_sql,
    get_sql_statements,
    to_sorted_tuples,
)
from tests.datasets import MINUTE, offset_east, reading, window


def held_out(target_expr: str, horizon_minutes: int, data_dir: str) -> list[tuple]:
    statement = f"""WITH {WINDOWS}, w AS (SELECT station_id, window_start, {target_expr} AS value FROM windows)
        SELECT a.station_id, a.window_start, a.value, b.value
        FROM w a LEFT JOIN w b
            ON b.station_id = a.station_id AND b.window_start = a.window_start + to_minutes({horizon_minutes})
        WHERE a.window_start >= TIMESTAMP '2024-10-25'"""
    return to_sorted_tuples(run_sql(statement, data_dir))


def error_ratio(rows) -> float:
    """Return the forecast's squared error divided by that of the persistence (no-change) baseline.

    Each row must end with the current, actual future and predicted values, in that order.
    """
    current, actual, predicted = np.array(
        [row[-3:] for row in rows if row[-2] is not None], float
    ).T
    return ((predicted - actual) ** 2).sum() / ((current - actual) ** 2).sum()


def test_speed_forecast_beats_persistence_baseline(spark, sample, tmp_path):
    forecasts_df = learning.forecast_speeds(
        Dataset(spark, sample).windows(), str(tmp_path), estimates.HOLDOUT_START
    )
    assert_rows(forecasts_df.drop("predicted_speed"), held_out("avg_speed", 5, sample))
    rmse_ratio = math.sqrt(error_ratio(to_sorted_tuples(forecasts_df)))
    assert rmse_ratio < 0.9
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["model_error"] / report["no_change_error"] == pytest.approx(
        rmse_ratio
    )


def test_jam_forecast_beats_persistence_baseline(spark, sample):
    forecasts_df = estimates.jam_forecast(spark, sample)
    assert_rows(forecasts_df.drop("probability"), held_out(JAMMED, 10, sample))
    assert error_ratio(to_sorted_tuples(forecasts_df)) < 0.8


def test_network_forecast_beats_persistence_baseline_at_every_horizon(spark, sample):
    rows = to_sorted_tuples(
        estimates.network_jam_forecast(spark, sample).select(
            "horizon_minutes", "jammed_now", "jammed_later", "probability"
        )
    )
    for horizon in (10, 20, 30):
        assert error_ratio(row for row in rows if row[0] == horizon) < 0.8


def test_streaming_speed_forecast_beats_persistence_baseline(spark, sample):
    rows = records(estimates.stream_speed_forecast(spark, sample))
    speeds = {
        (row["station_id"], row["window_start"]): row["avg_speed"] for row in rows
    }
    future_speeds = (
        speeds.get((row["station_id"], row["window_start"] + 5 * MINUTE))
        for row in rows
    )
    assert (
        error_ratio(
            (row["avg_speed"], actual, row["predicted_speed"])
            for row, actual in zip(rows, future_speeds)
        )
        < 1
    )


@pytest.mark.parametrize(
    ("forecast", "target", "upper"),
    [
        (learning.forecast_speeds, "actual_speed", 150),
        (learning.forecast_jams, "jammed_later", 1),
    ],
)
def test_forecasts_are_bounded_and_do_not_leak_future_data(
    spark, awkward, tmp_path, forecast, target, upper
):
    split_at, cutoff = (
        utc_time(time).replace(tzinfo=UTC)
        for time in ("2024-10-25T00:00", "2024-10-25T00:03")
    )
    windows_df = Dataset(spark, awkward).windows()
    up_to_cutoff = col("window_start") <= cutoff
    unseen_df = windows_df.filter(col("window_start") >= split_at).withColumn(
        "station_id", col("station_id") + 1000
    )
    full_forecasts_df = forecast(
        windows_df.union(unseen_df), str(tmp_path / "all"), split_at
    ).drop(target)
    cutoff_forecasts_df = forecast(
        windows_df.union(unseen_df).filter(up_to_cutoff),
        str(tmp_path / "past"),
        split_at,
    ).drop(target)
    assert all(0 <= row[-1] <= upper for row in to_sorted_tuples(full_forecasts_df))
    assert_rows(
        full_forecasts_df.filter(up_to_cutoff), to_sorted_tuples(cutoff_forecasts_df)
    )


def test_training_excludes_targets_after_split(frame, tmp_path):
    steady = [
        window(0, 1, utc_time("11:00") + step * MINUTE, 50.0) for step in range(60)
    ]
    jammed = [
        window(0, 1, utc_time("12:00") + step * MINUTE, 5.0, "Full stop")
        for step in range(30)
    ]
    windows_df = frame(steady + jammed, STORED_WINDOW)
    split_at = utc_time("12:00").replace(tzinfo=UTC)
    assert_rows(
        learning.forecast_speeds(windows_df, str(tmp_path), split_at)
        .select("predicted_speed")
        .distinct(),
        [(5.0,)],
    )
    assert_rows(
        learning.forecast_jams(windows_df, str(tmp_path), split_at)
        .select("probability")
        .distinct(),
        [(1 / 52,)],
    )


def test_neighbour_features_improve_downstream_jam_forecast(frame, tmp_path):
    rng = random.Random(9)
    windows, stations = [], []
    for road in range(6):
        jams = [state for _ in range(60) for state in [rng.random() < 0.3] * 8]
        for position in range(2):
            station = 2 * road + position
            stations.append(
                (
                    0,
                    utc_time("00:00"),
                    str(station),
                    *offset_east(25.0, 60.0 + road, 0.5 * position),
                    0.0,
                )
            )
            for minute, is_jammed in enumerate(jams):
                windows.append(
                    window(
                        0,
                        station,
                        utc_time("06:00") + (minute + 10 * position) * MINUTE,
                        *((9.0, "Heavy traffic") if is_jammed else ()),
                    )
                )
    forecast_args = (
        frame(windows, STORED_WINDOW),
        str(tmp_path),
        utc_time("11:00").replace(tzinfo=UTC),
    )

    def compute_downstream_error(**kwargs) -> float:
        forecasts_df = learning.forecast_jams(*forecast_args, **kwargs).filter(
            "station_id % 2 = 1"
        )
        return error_ratio(
            to_sorted_tuples(
                forecasts_df.select("jammed_now", "jammed_later", "probability")
            )
        )

    assert (
        compute_downstream_error(stations=frame(stations, STORED_STATION))
        < 0.6 * compute_downstream_error()
    )


def test_station_clusters(spark, dataset, tmp_path):
    def build_speed_ratio_sql(hour_condition: str) -> str:
        return f"""coalesce(coalesce(avg(avg_speed) FILTER (hour({local('window_start')}) {hour_condition}),
            avg(avg_speed)) / nullif(max(avg_speed), 0), 0)"""

    statement = f"""WITH {WINDOWS} SELECT station_id, {build_speed_ratio_sql('< 12')}, {build_speed_ratio_sql('>= 12')}, avg(({JAMMED})::INT)
        FROM windows GROUP BY station_id"""
    clustered_df = learning.cluster_stations(
        Dataset(spark, dataset).windows(), str(tmp_path)
    )
    assert_rows(
        clustered_df.drop("cluster"), to_sorted_tuples(run_sql(statement, dataset))
    )
    matrix = np.array(to_sorted_tuples(clustered_df))
    features, clusters = matrix[:, 1:4], matrix[:, 4]
    assert set(clusters) == {0, 1, 2, 3}
    within_cluster_sse = sum(
        features[clusters == cluster].var(axis=0).sum() * (clusters == cluster).sum()
        for cluster in range(4)
    )
    assert within_cluster_sse <= features.var(axis=0).sum() * len(features) / 2
    assert_rows(
        spark.read.parquet(str(tmp_path / "centres")).select("cluster"),
        [(0,), (1,), (2,), (3,)],
    )


@pytest.mark.parametrize(
    ("speeds", "clusters"), [([50.0] * 5, 1), ([50.0] * 40 + [0.0, 49.999, 49.998], 4)]
)
def test_identical_features_share_a_cluster_and_no_cluster_is_empty(
    frame, tmp_path, speeds, clusters
):
    rows = [
        window(0, station, utc_time("08:00") + step * MINUTE, value)
        for station, speed in enumerate(speeds)
        for step, value in enumerate([50.0, speed])
    ]
    result_df = (
        learning.cluster_stations(frame(rows, STORED_WINDOW), str(tmp_path))
        .drop("station_id")
        .distinct()
    )
    assert sorted(row[-1] for row in to_sorted_tuples(result_df)) == list(
        range(clusters)
    )


def test_detects_injected_sensor_faults_and_ignores_spikes_and_jams(frame):
    rng = random.Random(10)
    fault_injectors = {
        "ok": lambda speed, minute: 149.0 if minute % 15 == 0 else speed,
        "drifting": lambda speed, minute: speed * (1.35 if 30 <= minute < 45 else 1),
        "erratic": lambda speed, minute: speed
        + (20 * (-1) ** minute if 30 <= minute < 44 else 0),
        "stuck": lambda speed, minute: 61.0 if 30 <= minute < 45 else speed,
        "misreading": lambda speed, minute: speed / 3.6,
    }
    rows, expected = [], []
    for station, (verdict, inject_fault) in enumerate(fault_injectors.items()):
        expected += [
            (station, sensor, "ok" if sensor else verdict) for sensor in range(5)
        ]
        for minute in range(120):
            base_speed = 3 if minute >= 100 else 60 + 25 * math.sin(minute / 6)
            for sensor in range(5):
                speed = base_speed * (0.9 + sensor / 20) * rng.gauss(1, 0.03)
                rows.append(
                    reading(
                        utc_time("11:00") + minute * MINUTE,
                        station,
                        speed if sensor else inject_fault(speed, minute),
                        entry_id=sensor,
                    )
                )
    # These readings cannot be scored: too few minutes of data, a null sensor ID, or no peer sensor.
    rows += [reading(utc_time("12:00"), 9, entry_id=sensor) for sensor in (1, 2, None)]
    rows += [reading(utc_time("12:00") + minute * MINUTE, 10) for minute in range(15)]
    scores_df = aggregate_sensor_scores(
        score_periods(compare_with_peers(speed_readings(frame(rows, READING))))
    )
    assert_rows(scores_df.select("station_id", "entry_id", "verdict"), expected)
    transient_faults_df = scores_df.filter(
        "verdict IN ('drifting', 'erratic', 'stuck')"
    )
    assert_rows(
        transient_faults_df.select("faulty_periods", "worst_period_start"),
        [(1, utc_time("11:30"))] * 3,
    )


def test_fault_scores_detect_known_stuck_sensors(spark, sample):
    rows = records(quality.faulty_sensor_scores(spark, sample))
    assert (
        len(rows)
        == Dataset(spark, sample)
        .speeds()
        .select("station_id", "entry_id")
        .dropna()
        .distinct()
        .count()
    )
    verdicts = {
        (row["station_id"], row["entry_id"]): row["verdict"]
        for row in rows
        if row["score"] is not None
    }
    known_stuck = {
        row[:2]
        for row in to_sorted_tuples(
            run_sql(get_sql_statements()["stuck_sensors"], sample)
        )
    }
    detected_stuck = {
        sensor for sensor, verdict in verdicts.items() if verdict == "stuck"
    }
    assert len(detected_stuck & known_stuck) >= 0.7 * len(known_stuck)
    assert sum(
        verdict != "ok"
        for sensor, verdict in verdicts.items()
        if sensor not in known_stuck
    ) <= 0.03 * len(verdicts)


def test_unscored_sensors_still_get_a_verdict(frame):
    reading_counts = {(1, 1): 15, (1, 2): 15, (1, 3): 2, (2, 1): 15}
    rows = [
        reading(
            utc_time("12:00") + minute * MINUTE, station, 50.0 + minute, entry_id=sensor
        )
        for (station, sensor), count in reading_counts.items()
        for minute in range(count)
    ]
    verdicts_df = detect_sensor_faults(speed_readings(frame(rows, READING)))
    assert_rows(
        verdicts_df.select(
            "station_id", "entry_id", "periods", isnull("score"), "verdict"
        ),
        [
            (1, 1, 1, False, "ok"),
            (1, 2, 1, False, "ok"),
            (1, 3, 0, True, "too_few_readings"),
            (2, 1, 0, True, "no_peer"),
        ],
    )
