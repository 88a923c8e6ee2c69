"""Tests that job progress metadata survives a crash between opening and closing a file."""

from contextlib import contextmanager, suppress
from itertools import count, product

import pytest

from roadflow.sources import files
from roadflow.sources.tables import Table


class SimulatedCrash(Exception):
    pass


class FailingFileSystem:
    """File system wrapper whose ``create`` truncates the file as usual, then raises if ``should_crash()`` is true."""

    def __init__(self, fs, should_crash):
        self._system, self._dies = fs, should_crash

    def __getattr__(self, name):
        return getattr(self._system, name)

    def create(self, *args):
        stream = self._system.create(*args)
        if self._dies():
            stream.close()
            raise SimulatedCrash
        return stream


@pytest.fixture
def dying_at(monkeypatch):
    @contextmanager
    def crash_on_create(crash_index: int):
        original_locate = files.locate
        create_counter = count()

        def locate_with_failing_fs(spark, path):
            fs, location = original_locate(spark, path)
            return (
                FailingFileSystem(fs, lambda: next(create_counter) == crash_index),
                location,
            )

        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(files, "locate", locate_with_failing_fs)
            yield

    return crash_on_create


@pytest.mark.parametrize("texts", [("a", "b", "c"), ("a", "", "c"), ("a", "b", "")])
def test_metadata_writes_are_atomic_across_repeated_crashes(
    spark, tmp_path, dying_at, texts
):
    no_crash = 2
    for case, crash_indices in enumerate(
        product(range(no_crash + 1), repeat=len(texts))
    ):
        metadata_path = str(tmp_path / f"note{case}")
        before = ""
        for text, crash_index in zip(texts, crash_indices, strict=True):
            with dying_at(crash_index):
                files.write_note(spark, metadata_path, text)
            after = files.read_metadata_file(spark, metadata_path)
            assert after in ({text} if crash_index == no_crash else {before, text})
            before = after


@pytest.mark.parametrize("death", [0, 1])
def test_table_progress_survives_crash(spark, frame, tmp_path, dying_at, death):
    table = Table(spark, str(tmp_path / "table"), "n bigint")
    table.commit(frame([(1,)], table.schema), "first")
    with dying_at(death):
        table.note_progress("second")
    assert table.progress() in ("first", "second")
    assert spark.read.parquet(table.path).count() == 1
