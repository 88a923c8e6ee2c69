"""Tests for batch jobs, including their behaviour on reruns."""

from datetime import UTC

import pytest

from roadflow.functions.times import DAY
from roadflow.jobs import readings as reading_jobs
from roadflow.jobs import serving, windows
from roadflow.operators.cleaning import speed_readings
from roadflow.operators.window_store import compacted_windows
from roadflow.operators.windows import (
    WINDOW_COLUMNS,
    WindowSettings,
    compute_congestion_windows,
)
from roadflow.plans.dataset import Dataset
from roadflow.schemas import READING, STORED_WINDOW
from roadflow.sources.stores import FolderStore
from tests.comparing import assert_rows, utc_time, to_sorted_tuples
from tests.datasets import reading, window


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


def test_backfill_overwrites_only_affected_date_partitions(frame, tmp_path):
    monday = utc_time("2024-01-15T12:00")
    tuesday = utc_time("2024-01-16T12:00")
    windows.backfill(
        frame([reading(monday, 1, 10.0), reading(tuesday, 1, 10.0)], READING),
        str(tmp_path),
    )
    table = windows.backfill(frame([reading(tuesday, 2, 20.0)], READING), str(tmp_path))
    assert_rows(
        table.read().select("station_id", "avg_speed"), [(1, 10.0), (2, 20.0)] * 5
    )
    assert sorted(path.name for path in tmp_path.glob("window_date=*")) == [
        "window_date=2024-01-15",
        "window_date=2024-01-16",
    ]


def test_backfilled_table_supports_lookups_across_midnight(
    spark, frame, data, tmp_path
):
    windows.backfill(
        frame([reading(utc_time("2024-01-15T23:58"), 999)], READING), str(tmp_path)
    )
    result_df = serving.look_up_windows(
        spark, FolderStore(str(tmp_path)), data.station_store(), "2024-01-16T02:07"
    )
    assert_rows(
        result_df.select("window_start"),
        [(utc_time(f"23:{minute}"),) for minute in (55, 56, 57, 58)],
    )


@pytest.mark.parametrize("history", ["new", "short windows first", "length unknown"])
def test_lookup_finds_windows_of_any_duration(spark, frame, tmp_path, history):
    if history == "short windows first":
        windows.backfill(
            frame([reading(utc_time("2024-01-01T12:00"))], READING), str(tmp_path)
        )
    windows.backfill(
        frame([reading(utc_time("12:00"))], READING),
        str(tmp_path),
        WindowSettings(3 * DAY, DAY),
    )
    if history == "length unknown":
        (tmp_path / "_window_seconds").unlink()
    result_df = serving.read_windows_at(
        spark, FolderStore(str(tmp_path)), utc_time("12:00").replace(tzinfo=UTC)
    )
    assert_rows(
        result_df.select("window_start"),
        [(utc_time(f"2024-01-{day}T00:00"),) for day in (13, 14, 15)],
    )


def test_incremental_refresh_matches_backfill_and_is_idempotent(spark, data, tmp_path):
    path = str(tmp_path / "windows")
    early, late = (
        utc_time(time).replace(tzinfo=UTC)
        for time in ("2024-10-29T00:01", "2024-10-29T06:00")
    )
    assert [
        windows.refresh(data.readings(), path, until)
        for until in (early, early, late, early)
    ] == [early, early, late, late]
    assert (
        windows.refresh(data.readings(), path)
        == windows.refresh(data.readings(), path)
        > late
    )
    assert_rows(
        windows.open_refreshed_table(spark, path).read().select(*WINDOW_COLUMNS),
        to_sorted_tuples(compute_congestion_windows(data.speeds())),
    )


def test_refresh_rejects_table_not_built_by_refresh(data, tmp_path):
    windows.backfill(data.readings(), str(tmp_path))
    with pytest.raises(ValueError, match="not built by a refresh"):
        windows.refresh(data.readings(), str(tmp_path))


def test_upsert_is_idempotent(spark, data, tmp_path):
    path = str(tmp_path / "windows")
    windows.init_merged_table(data.stored_windows(), path)
    windows.upsert_recomputed_windows(data.readings(), path)
    first_run_rows = to_sorted_tuples(
        windows.open_merged_table(spark, path).read().drop("origin")
    )
    windows.upsert_recomputed_windows(data.readings(), path)
    assert_rows(
        windows.open_merged_table(spark, path).read().drop("origin"), first_run_rows
    )


def test_compaction_is_idempotent(spark, data, tmp_path):
    compacted = windows.compact(data.stored_windows(), str(tmp_path / "once"))
    recompacted = windows.compact(
        FolderStore(compacted.path).windows(spark), str(tmp_path / "twice")
    )
    assert_rows(
        recompacted.read().select(*WINDOW_COLUMNS), to_sorted_tuples(data.windows())
    )


def test_compaction_is_not_committed_on_data_loss(monkeypatch, frame, tmp_path):
    monkeypatch.setattr(
        windows,
        "compacted_windows",
        lambda df: compacted_windows(df.replace(2, 1, "station_id")),
    )
    with pytest.raises(RuntimeError, match="compacted"):
        windows.compact(
            frame(
                [window(1, 1, utc_time("12:00")), window(2, 2, utc_time("12:00"))],
                STORED_WINDOW,
            ),
            str(tmp_path / "table"),
        )
    assert not (tmp_path / "table").exists()


def test_clean_and_quarantined_counts_sum_to_input_count(data, tmp_path):
    clean_table, quarantine_table = reading_jobs.clean_readings(
        data.readings(), str(tmp_path / "clean"), str(tmp_path / "quarantine")
    )
    assert clean_table.read().count() == speed_readings(data.readings()).count()
    assert (
        clean_table.read().count() + quarantine_table.read().count()
        == data.readings().count()
    )
    assert_rows(
        quarantine_table.read().select("failed_check").distinct(),
        [("unit",), ("speed",), ("station",), ("time",)],
    )


@pytest.mark.parametrize(
    ("start", "zone"),
    [
        ("yesterday", "Europe/Helsinki"),
        ("2024-02-30T08:00", "UTC"),
        ("2024-10-24T08:07", "Nowhere"),
    ],
)
def test_lookup_rejects_invalid_timestamp_or_time_zone(spark, data, start, zone):
    with pytest.raises(ValueError, match="cannot read"):
        serving.look_up_windows(
            spark, data.window_store(), data.station_store(), start, zone
        )


def test_explicit_utc_offset_overrides_time_zone(spark, data):
    def look_up(*time_args):
        return serving.look_up_windows(
            spark, data.window_store(), data.station_store(), *time_args
        ).drop("altitude", "longitude")

    expected = to_sorted_tuples(look_up("2024-10-24T08:07"))
    assert expected
    assert_rows(look_up("2024-10-24T05:07", "UTC"), expected)
    assert_rows(look_up("2024-10-24T06:07+01:00", "Asia/Tokyo"), expected)


def test_empty_result_overwrites_live_table(spark, data, tmp_path):
    def refresh(now=None):
        return serving.refresh_live_table(
            spark,
            data.window_store(),
            data.station_store(),
            str(tmp_path / "live"),
            now,
        ).read()

    assert refresh(utc_time("2024-10-24T05:07").replace(tzinfo=UTC)).count() > 0
    assert_rows(refresh(), [])


def test_export_overwrites_previous_output(spark, data, empty, tmp_path):
    for source, expected_count in (
        (data, data.windows().count()),
        (Dataset(spark, empty), 0),
    ):
        serving.export_json_lines(
            spark,
            source.window_store(),
            source.station_store(),
            str(tmp_path / "export"),
        )
        assert (
            serving.read_json_lines(spark, str(tmp_path / "export")).count()
            == expected_count
        )
