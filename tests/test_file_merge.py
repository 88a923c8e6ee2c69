"""Tests for window store file compaction: file size limits, idempotency and crash recovery at every step."""

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from roadflow.jobs import file_merge, windows
from roadflow.jobs.file_merge import compact_closed_partitions
from roadflow.schemas import STORED_WINDOW
from roadflow.sources import files
from roadflow.sources.stores import FolderStore
from tests.comparing import assert_rows, utc_time, to_sorted_tuples
from tests.datasets import MINUTE, window

QUIET, BUSY, NEWEST = (f"window_date=2024-01-{day}" for day in (13, 14, 15))


class SimulatedCrash(Exception):
    pass


def batch(batch_id: int) -> list[tuple]:
    """Build window rows for the two latest date partitions, including exact duplicates."""
    busy_rows = [
        window(
            batch_id, 1, utc_time("2024-01-14T23:59") - i // 2 * MINUTE, float(batch_id)
        )
        for i in range(10)
    ]
    return [*busy_rows, window(batch_id, 2, utc_time("2024-01-15T00:00"))]


class PopulatedTable:
    def __init__(self, frame, folder: Path):
        self.frame = frame
        self.folder = folder
        self.store = FolderStore(str(folder))
        self.rows = []
        self.append([window(0, 1, utc_time("2024-01-13T08:00")), *batch(0)], "0")
        for batch_id in (1, 2):
            self.append(batch(batch_id), str(batch_id))

    def append(self, rows: list[tuple], batch_name: str) -> None:
        self.store.append_windows(
            self.frame(rows, STORED_WINDOW).coalesce(1), batch_name
        )
        self.rows += rows

    def sizes(self, partition: str) -> dict[Path, int]:
        return {
            path: pq.read_metadata(path).num_rows
            for path in (self.folder / partition).rglob("part-*")
        }


@pytest.fixture
def filled(frame, tmp_path):
    return PopulatedTable(frame, tmp_path / "store")


@pytest.mark.parametrize("rows_per_file", [3, 100])
def test_compacts_only_eligible_closed_partitions(spark, filled, rows_per_file):
    unchanged_sizes = filled.sizes(QUIET), filled.sizes(NEWEST)
    assert compact_closed_partitions(spark, filled.store.path, rows_per_file) == [BUSY]
    compacted_sizes = filled.sizes(BUSY)
    assert (
        len(compacted_sizes) <= -(-60 // rows_per_file)
        and max(compacted_sizes.values()) <= rows_per_file
    )
    assert compact_closed_partitions(spark, filled.store.path, rows_per_file) == []
    assert (filled.sizes(QUIET), filled.sizes(NEWEST), filled.sizes(BUSY)) == (
        *unchanged_sizes,
        compacted_sizes,
    )
    assert_rows(spark.read.parquet(filled.store.path).drop("window_date"), filled.rows)
    assert not list(filled.folder.glob("_copies/*"))


def test_compacted_partition_accepts_new_batches_and_ignores_replays(
    spark, frame, filled
):
    compact_closed_partitions(spark, filled.store.path)
    filled.store.append_windows(frame(batch(2), STORED_WINDOW), "2")
    filled.append(batch(3), "3")
    assert_rows(filled.store.windows(spark), filled.rows)
    assert compact_closed_partitions(spark, filled.store.path) == [BUSY]
    assert list(filled.sizes(BUSY).values()) == [40]


def test_row_mismatch_aborts_compaction_and_keeps_original_files(
    monkeypatch, spark, filled
):
    sizes_before = filled.sizes(BUSY)
    original_large_files = file_merge._large_files
    monkeypatch.setattr(
        file_merge,
        "_large_files",
        lambda df, *args: original_large_files(df.replace(1.0, 1.5), *args),
    )
    with pytest.raises(RuntimeError, match="do not hold the same rows"):
        compact_closed_partitions(spark, filled.store.path)
    assert filled.sizes(BUSY) == sizes_before


def test_crashes_at_successive_steps_cause_no_data_loss_or_duplicates(
    monkeypatch, spark, filled
):
    steps = Counter()

    def inject_crash(func):
        def wrapper(*args, **kwargs):
            steps["left"] -= 1
            if steps["left"] < 0:
                raise SimulatedCrash
            return func(*args, **kwargs)

        return wrapper

    for attempt in count(3):
        steps["left"] = attempt
        try:
            with monkeypatch.context() as patch:
                patch.setattr(
                    DataFrameWriter, "parquet", inject_crash(DataFrameWriter.parquet)
                )
                patch.setattr(files, "write_note", inject_crash(files.write_note))
                compact_closed_partitions(spark, filled.store.path)
            break
        except SimulatedCrash:
            filled.append(batch(attempt), str(attempt))
            assert_rows(filled.store.windows(spark), filled.rows)
            assert attempt < 12
    assert_rows(filled.store.windows(spark), filled.rows)
    assert len(filled.sizes(BUSY)) == 1


def test_restores_partition_lost_during_interrupted_overwrite(
    monkeypatch, spark, filled, tmp_path
):
    original_write = DataFrameWriter.parquet

    def crash_during_commit(writer, path, mode=None):
        if mode != "overwrite":
            return original_write(writer, path)
        (filled.folder / BUSY).rename(tmp_path / "out of reach")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DataFrameWriter, "parquet", crash_during_commit)
        compact_closed_partitions(spark, filled.store.path)
    assert compact_closed_partitions(spark, filled.store.path) == [BUSY]
    assert_rows(filled.store.windows(spark), filled.rows)


def test_compaction_preserves_extra_columns(spark, frame, tmp_path):
    table = windows.compact(frame(batch(0), STORED_WINDOW), str(tmp_path / "table"))
    rows_before = to_sorted_tuples(table.read())
    assert compact_closed_partitions(spark, table.path, rows_per_file=2) == [BUSY]
    assert_rows(table.read(), rows_before)
