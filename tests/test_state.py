"""Test stateful streaming queries: Parquet output after each micro-batch and state store growth."""

import random
import time
from datetime import UTC

import pytest
from pyspark.errors import StreamingQueryException

from roadflow import schemas
from roadflow.sources.files import stream_parquet
from roadflow.sources.stores import FolderStore
from roadflow.sources.topics import FolderTopic
from roadflow.streaming import alerts, current, totals
from roadflow.streaming.refreshing import start_live_table_refresh
from roadflow.streaming.runs import Run, await_queries
from tests.comparing import assert_rows, utc_time
from tests.datasets import (
    MINUTE,
    backdate_file,
    make_message,
    reading,
    window,
    write_rows,
)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"), backlog=True, partitions=2)


def count_state_rows(query) -> int:
    """Wait for the query to finish, assert that it uses RocksDB, and return its state row count."""
    await_queries(query)
    (operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in operator.customMetrics)
    return operator.numRowsTotal


@pytest.mark.parametrize(
    ("horizon", "sizes", "counts"),
    [(None, [5, 10, 10], [1, 1, 2]), (600, [5, 5, 5], [1, 1, 1])],
)
def test_open_windows_are_readable_as_parquet_after_each_batch(
    spark, run, tmp_path, horizon, sizes, counts
):
    topic = FolderTopic(str(tmp_path / "topic"))
    table_path = str(tmp_path / "table")
    for batch_id, event_time in enumerate(["12:00", "14:00", "12:00"]):
        rows = [
            make_message(batch_id, utc_time("14:00"), reading(utc_time(event_time)))
        ]
        write_rows(tmp_path / "topic" / f"{batch_id}.parquet", rows, schemas.MESSAGE)
        query = totals.publish_provisional_windows(
            spark, topic, table_path, run, "earliest", horizon=horizon
        )
        assert count_state_rows(query) == sizes[batch_id]
        expected = [
            (utc_time("12:00") - step * MINUTE, counts[batch_id]) for step in range(5)
        ]
        expected += [
            (utc_time("14:00") - step * MINUTE, 1) for step in range(5) if batch_id
        ]
        assert_rows(
            spark.read.parquet(table_path).select("window_start", "vehicle_count"),
            expected,
        )


def test_horizon_bounds_feed_monitor_state(spark, run, tmp_path):
    rows = [
        make_message(minute, utc_time("12:00") + minute * MINUTE, None)
        for minute in range(30)
    ]
    write_rows(tmp_path / "topic" / "0.parquet", rows, schemas.MESSAGE)
    topic = FolderTopic(str(tmp_path / "topic"))
    table_path = str(tmp_path / "table")
    assert (
        count_state_rows(
            totals.monitor_feed(spark, topic, table_path, run, horizon=120)
        )
        == 3
    )
    assert spark.read.parquet(table_path).filter("malformed = 1").count() == 30


def test_keeps_one_state_row_per_sensor_and_rewrites_only_changed_partition(
    spark, run, tmp_path
):
    table_path = str(tmp_path / "table")
    files_by_batch = []
    for minute, stations in enumerate([range(20), [1]]):
        event_time = utc_time("12:00") + minute * MINUTE
        rows = [
            reading(event_time, station, minute + 1.0) | {"received_at": event_time}
            for station in stations
        ]
        write_rows(
            tmp_path / "readings" / f"{minute}.parquet", rows, schemas.RECEIVED_READING
        )
        readings_stream = stream_parquet(
            spark, str(tmp_path / "readings"), schemas.RECEIVED_READING
        )
        assert (
            count_state_rows(
                current.track_sensor_values(readings_stream, table_path, run)
            )
            == 20
        )
        files_by_batch.append(set((tmp_path / "table").rglob("part-*")))
    assert_rows(
        spark.read.parquet(table_path).select("station_id", "value"),
        [(n, 1.0 + (n == 1)) for n in range(20)],
    )
    assert len({path.parent for path in files_by_batch[0] ^ files_by_batch[1]}) == 1


@pytest.mark.parametrize("in_a_row", [1, 4])
def test_jam_alerts_match_reference_regardless_of_batch_size(
    spark, run, tmp_path, in_a_row
):
    rng, rows, expected = random.Random(in_a_row), [], []
    for station in range(12):
        is_jammed = False
        observed_jammed = False
        streak = 0
        for minute in range(18):
            observed_jammed ^= rng.random() < 0.25
            start = utc_time("12:00") + minute * MINUTE
            states = ["Full stop", "Moderate"][:: 1 if observed_jammed else -1]
            rows += [
                window(record_id, station, start, state=states[record_id])
                for record_id in (1, 0)
            ]
            streak = streak + 1 if observed_jammed != is_jammed else 0
            if streak == in_a_row:
                is_jammed, streak = observed_jammed, 0
                expected.append((station, start, "jam" if is_jammed else "clear"))
    for batch_id, end_minute in enumerate([1, 2, 3, 9, 10, 18]):
        # Each batch redelivers all earlier windows.
        path = tmp_path / "store" / f"{batch_id}.parquet"
        write_rows(
            path,
            [row for row in rows if row[2] < utc_time("12:00") + end_minute * MINUTE],
            schemas.STORED_WINDOW,
        )
        backdate_file(path, 9 - batch_id)
    windows_stream = stream_parquet(
        spark, str(tmp_path / "store"), schemas.STORED_WINDOW, max_files=1
    )
    assert (
        count_state_rows(
            alerts.write_jam_alerts(
                windows_stream, str(tmp_path / "alerts"), run, in_a_row
            )
        )
        == 12
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "alerts")).select(
            "station_id", "window_start", "alert"
        ),
        expected,
    )


def test_live_table_refreshes_periodically_and_survives_failed_refresh(spark, tmp_path):
    windows, stations = (
        FolderStore(str(tmp_path / name)) for name in ("windows", "stations")
    )
    write_rows(
        tmp_path / "windows" / "0.parquet",
        [window(1, 1, utc_time("12:00"))],
        schemas.STORED_WINDOW,
    )
    write_rows(
        tmp_path / "stations" / "0.parquet",
        [(1, utc_time("11:00"), "1", 24.0, 60.0, 0.0)],
        schemas.STORED_STATION,
    )
    query = start_live_table_refresh(
        spark,
        windows,
        stations,
        str(tmp_path / "live"),
        1,
        utc_time("12:05").replace(tzinfo=UTC),
    )
    try:
        while query.isActive and len(query.recentProgress) < 2:
            time.sleep(0.1)
        # This deliberately corrupt file causes a failure only while the new table is being written.
        (tmp_path / "stations" / "1.parquet").write_bytes(b"no Parquet file")
        with pytest.raises(StreamingQueryException):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert_rows(
        spark.read.parquet(str(tmp_path / "live")).select("station_id", "longitude"),
        [("1", 24.0)],
    )
