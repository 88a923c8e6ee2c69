"""Test that larger inputs increase the number of tasks rather than the data per task."""

import re

import pytest

from roadflow import session
from roadflow.operators.jams import find_jam_episodes
from roadflow.operators.sensors import find_stuck_runs
from roadflow.plans.dataset import Dataset
from roadflow.schemas import STORED_WINDOW
from roadflow.sources.files import size_in_bytes
from tests.comparing import assert_same_table, utc_time, run_sql, get_sql_statements
from tests.datasets import window


def get_block_partition_counts(df, capsys) -> list[int]:
    df.explain()
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*_block#\w+, (\d+)\)", capsys.readouterr().out
        )
    ]


@pytest.mark.parametrize("tasks", [10, 30])
def test_run_detection_scales_partitions_with_input_size(
    monkeypatch, capsys, spark, awkward, tasks
):
    dataset = Dataset(spark, awkward)
    input_bytes = size_in_bytes(spark, dataset.path("sensor_readings"))
    monkeypatch.setattr(
        session, "_BYTES_PER_TASK", input_bytes / (tasks - 0.5), raising=False
    )
    stuck_runs_df = find_stuck_runs(dataset.speeds())
    assert get_block_partition_counts(stuck_runs_df, capsys) == [tasks]
    assert_same_table(
        stuck_runs_df, run_sql(get_sql_statements()["stuck_sensors"], awkward)
    )


def test_readings_are_shuffled_once_without_map_side_aggregation(
    capsys, spark, awkward
):
    find_stuck_runs(Dataset(spark, awkward).speeds()).explain("formatted")
    plan_nodes = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Window)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert plan_nodes[: plan_nodes.index("Window")] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(
    capsys, spark, frame
):
    windows_df = frame(
        [window(1, 1, utc_time("12:00"), 3.0, "Full stop")], STORED_WINDOW
    )
    with session.overridden(spark, {"spark.sql.shuffle.partitions": "301"}):
        assert get_block_partition_counts(find_jam_episodes(windows_df), capsys) == [
            301
        ]
