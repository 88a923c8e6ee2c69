"""Test Parquet table overwrites and merges, including crash recovery."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadflow.sources import files
from roadflow.sources.tables import TimePartitioning, Table
from tests.comparing import assert_rows, utc_time
from tests.datasets import write_rows

SCHEMA = "t timestamp, n bigint"
MONDAY = utc_time("2024-01-15T23:59")
TUESDAY = utc_time("2024-01-16T00:00")


def add(stored, changes):
    return stored.union(changes).groupBy("t").agg(F.sum("n").alias("n"))


@pytest.fixture(
    params=[
        None,
        TimePartitioning("date", "t"),
        TimePartitioning("hour", "t", hourly=True),
    ],
    ids=["whole", "by date", "by hour"],
)
def table(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, request.param)


def test_overwrite_replaces_only_partitions_in_input(frame, table):
    assert_rows(table.read(), [])
    table.overwrite(frame([(MONDAY, 1), (TUESDAY, 2)], SCHEMA))
    table.overwrite(frame([(TUESDAY, 3)], SCHEMA))
    assert_rows(
        table.read(), [(MONDAY, 1), (TUESDAY, 3)] if table.split else [(TUESDAY, 3)]
    )


def test_merge_records_progress_with_or_without_changes(frame, table):
    assert table.progress() is None
    for progress, changes in [
        ("a", [(MONDAY, 1), (TUESDAY, 2)]),
        ("b", [(TUESDAY, 3)]),
        ("c", []),
    ]:
        table.merge(frame(changes, SCHEMA), add, progress)
        assert table.progress() == progress
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 5)])


def test_merge_does_not_rewrite_unaffected_partitions(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, TimePartitioning("date", "t"))
    table.merge(frame([(MONDAY, 1), (TUESDAY, 2)], SCHEMA), add)
    files_before = set((tmp_path / "table" / "date=2024-01-15").iterdir())
    table.merge(frame([(TUESDAY, 3)], SCHEMA), add)
    assert files_before == set((tmp_path / "table" / "date=2024-01-15").iterdir())


def test_upsert_without_ordering_uses_anti_join_instead_of_window(
    monkeypatch, capsys, frame, spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path / "table"),
        f"{SCHEMA}, value string",
        TimePartitioning("date", "t"),
    )
    table.upsert(
        frame(
            [(MONDAY, 1, "old"), (MONDAY, None, "old"), (MONDAY, 2, "old")],
            table.schema,
        ),
        ["t", "n"],
    )
    original_commit = Table.commit
    monkeypatch.setattr(
        Table,
        "commit",
        lambda self, df, progress: df.explain() or original_commit(self, df, progress),
    )
    table.upsert(
        frame(
            [(MONDAY, 1, "new"), (MONDAY, None, "new"), (TUESDAY, 2, "new")],
            table.schema,
        ),
        ["t", "n"],
    )
    assert_rows(
        table.read(),
        [
            (MONDAY, 1, "new"),
            (MONDAY, None, "new"),
            (MONDAY, 2, "old"),
            (TUESDAY, 2, "new"),
        ],
    )
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Window" not in plan


class SimulatedCrash(Exception):
    pass


@pytest.mark.parametrize("surviving_steps", range(6))
def test_merge_applies_exactly_once_after_crash_at_any_step(
    monkeypatch, frame, table, surviving_steps
):
    table.merge(frame([(MONDAY, 1), (TUESDAY, 2)], SCHEMA), add, "first")
    changes = frame([(TUESDAY, 10)], SCHEMA)
    remaining_steps = iter(range(surviving_steps))

    def inject_crash(func):
        def wrapper(*args, **kwargs):
            if next(remaining_steps, None) is None:
                raise SimulatedCrash
            return func(*args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DataFrameWriter, "parquet", inject_crash(DataFrameWriter.parquet))
        patch.setattr(files, "write_note", inject_crash(files.write_note))
        table.merge(changes, add, "second")

    if table.progress() != "second":
        table.merge(changes, add, "second")
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 12)])


def test_initial_merge_applies_exactly_once_if_it_crashes_after_rename(
    monkeypatch, frame, table
):
    original_rename = files.rename

    def rename_then_crash(*args):
        original_rename(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "rename", rename_then_crash)
        table.merge(frame([(MONDAY, 1)], SCHEMA), add, "first")
    assert table.progress() == "first"
    assert_rows(table.read(), [(MONDAY, 1)])


def test_merge_cleans_up_only_its_own_staging_files(frame, table, tmp_path):
    unrelated_file = tmp_path / "table.staged" / "foreign.parquet"
    write_rows(unrelated_file, [(TUESDAY, 7)], SCHEMA)
    for _ in range(2):
        table.merge(frame([(MONDAY, 1)], SCHEMA), add)
    assert_rows(table.read(), [(MONDAY, 2)])
    assert list(unrelated_file.parent.rglob("*.parquet")) == [unrelated_file]


def test_commit_aborts_when_validation_fails(frame, table, tmp_path):
    def fail_validation(_):
        raise SimulatedCrash

    table.commit(frame([(MONDAY, 1)], SCHEMA))
    with pytest.raises(SimulatedCrash):
        table.commit(frame([(MONDAY, 2)], SCHEMA), check=fail_validation)
    assert table.progress() is None
    assert_rows(table.read(), [(MONDAY, 1)])
    assert not list((tmp_path / "table.staged").rglob("*.parquet"))


@pytest.mark.parametrize(
    "name", ["notes.txt", "other.parquet/part-0", "_spark_metadata/0"]
)
def test_overwrite_rejects_path_with_unrelated_content(spark, frame, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(ValueError, match="left alone"):
            Table(spark, str(path), SCHEMA).overwrite(frame([(MONDAY, 1)], SCHEMA))
    assert (tmp_path / name).read_text() == "keep"


def test_append_ignores_temp_files_from_interrupted_append(spark, frame, tmp_path):
    write_rows(
        tmp_path
        / "_temporary"
        / "0"
        / "task_202401150000_0001_m_000000"
        / "part-0.parquet",
        [(MONDAY, 1)],
        SCHEMA,
    )
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(frame([(MONDAY, 1)], SCHEMA))
    assert_rows(table.read(), [(MONDAY, 1)])
