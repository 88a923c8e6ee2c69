"""Test the rollup of expired windows into summaries, including crashes, reruns and late-arriving windows."""

import pytest

from roadflow import schemas
from roadflow.jobs import retention
from roadflow.sources.tables import Table
from tests.comparing import assert_rows, utc_time
from tests.datasets import MINUTE, window

STORED_WINDOWS = [
    window(1, 1, utc_time("2024-01-10T08:00"), 99.0),
    window(2, 1, utc_time("2024-01-10T08:00"), 10.0, "Heavy traffic"),
    window(3, 1, utc_time("2024-01-10T08:59"), 30.0),
    window(4, 1, utc_time("2024-01-13T23:59"), 40.0),
    window(5, 1, utc_time("2024-01-14T00:00"), 50.0),
    window(6, 2, utc_time("2024-01-15T00:00") + MINUTE, 60.0),
]
EXPECTED_SUMMARIES = [
    (1, utc_time("2024-01-10T08:00"), 2, 1, 20.0, 10.0),
    (1, utc_time("2024-01-13T23:00"), 1, 0, 40.0, 40.0),
]


class SimulatedCrash(Exception):
    pass


def crash(*args, **kwargs):
    raise SimulatedCrash


class RetentionTables:
    def __init__(self, spark, frame, folder):
        self.spark = spark
        self.frame = frame
        self.folder = folder
        self.paths = str(folder / "windows"), str(folder / "hours")

    def load(self, rows: list) -> None:
        retention.load_windows(self.frame(rows, schemas.STORED_WINDOW), *self.paths)

    def expire(self, retention_days: int) -> None:
        retention.expire_windows(self.spark, *self.paths, retention_days)

    def files(self) -> set:
        return {
            path
            for table in ("windows", "hours")
            for path in (self.folder / table).rglob("part-*")
        }

    def check(self, record_ids: list[int], summaries: list[tuple]) -> None:
        assert_rows(
            retention.open_retained_table(self.spark, self.paths[0])
            .read()
            .select("record_id"),
            zip(record_ids),
        )
        summary_df = retention.open_summary_table(self.spark, self.paths[1]).read()
        assert_rows(
            summary_df.select(*schemas.column_names(schemas.WINDOW_SUMMARY)), summaries
        )


@pytest.fixture
def tables(spark, frame, tmp_path):
    tables = RetentionTables(spark, frame, tmp_path)
    tables.load(STORED_WINDOWS)
    return tables


def test_expiry_is_idempotent_across_crashes_and_reruns(monkeypatch, tables):
    tables.expire(3)
    for method_name in ("commit", "clear"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, method_name, crash)
            tables.expire(1)
    for _ in range(2):
        tables.load(STORED_WINDOWS)
        tables.expire(1)
    tables.check([5, 6], EXPECTED_SUMMARIES)


def test_expiry_retains_windows_if_summaries_are_incomplete(monkeypatch, tables):
    summarize = retention.folded_summaries
    monkeypatch.setattr(
        retention,
        "folded_summaries",
        lambda existing, df: summarize(existing, df.filter("record_id != 3")),
    )
    with pytest.raises(RuntimeError, match="do not cover 1 expired"):
        tables.expire(1)
    tables.check([2, 3, 4, 5, 6], [])


def test_late_windows_update_summaries_for_expired_dates(tables):
    late_windows = [
        window(7, 1, utc_time("2024-01-10T08:30"), 5.0, "Full stop"),
        window(8, 3, utc_time("2024-01-01T00:00"), 70.0),
    ]
    other_summaries = [
        EXPECTED_SUMMARIES[1],
        (3, utc_time("2024-01-01T00:00"), 1, 0, 70.0, 70.0),
    ]
    tables.expire(1)
    for rows in (
        late_windows,
        [STORED_WINDOWS[0], *late_windows],
        STORED_WINDOWS + late_windows,
    ):
        tables.load(rows)
        tables.check(
            [5, 6],
            [(1, utc_time("2024-01-10T08:00"), 3, 2, 15.0, 5.0), *other_summaries],
        )
    tables.load(
        [
            *STORED_WINDOWS,
            *late_windows,
            window(9, 1, utc_time("2024-01-10T08:30"), 50.0),
        ]
    )
    tables.check(
        [5, 6], [(1, utc_time("2024-01-10T08:00"), 3, 1, 30.0, 10.0), *other_summaries]
    )


def test_retention_modifies_only_new_and_expired_partitions(tables):
    tables.expire(1)
    files_before = tables.files()
    tables.load([*STORED_WINDOWS, window(7, 1, utc_time("2024-01-16T12:00"))])
    tables.expire(1)
    changed_partitions = {path.parent.name for path in files_before ^ tables.files()}
    assert changed_partitions == {
        "window_date=2024-01-16",
        "window_date=2024-01-14",
        "period_date=2024-01-14",
    }


def test_window_corrections_apply_without_record_ids(spark, frame, tmp_path):
    tables = RetentionTables(spark, frame, tmp_path)
    expired_ts = utc_time("2024-01-10T08:00")
    recent_ts = utc_time("2024-01-15T08:00")
    for speed in (80.0, 60.0):
        tables.load([window(0, 1, expired_ts, speed), window(0, 1, recent_ts, speed)])
        tables.expire(1)
        tables.check([0], [(1, expired_ts, 1, 0, speed, speed)])
        assert_rows(
            retention.open_retained_table(spark, tables.paths[0])
            .read()
            .select("avg_speed"),
            [(speed,)],
        )


def test_summary_validation_avoids_broadcast_join(monkeypatch, capsys, spark, tables):
    dataframe_cls = type(spark.range(0))
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls, "count", lambda self: self.explain() or original_count(self)
    )
    tables.expire(1)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan
    assert "Broadcast" not in plan
    tables.check([5, 6], EXPECTED_SUMMARIES)


def test_load_repartitions_windows_before_sorting(monkeypatch, capsys, tables):
    original_commit = Table.commit
    monkeypatch.setattr(
        Table,
        "commit",
        lambda self, df, *args: df.explain() or original_commit(self, df, *args),
    )
    tables.load(
        [*STORED_WINDOWS, window(7, 2, utc_time("2024-01-15T00:00") + MINUTE, 65.0)]
    )
    plan = capsys.readouterr().out
    assert plan.rindex("Sort [") < plan.index("REPARTITION_BY_NUM")
    tables.check([2, 3, 4, 5, 7], [])
