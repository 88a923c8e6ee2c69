"""Test block-wise operators against pure Python, using blocks small enough that most runs cross a boundary."""

import itertools
import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from roadflow.functions.times import period_index
from roadflow.operators import sequences
from roadflow.operators.percentiles import exact_percentiles
from tests.comparing import assert_rows, utc_time

SCHEMA = "key bigint, t timestamp, v bigint"


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple]]:
    """Generate rows per key at distinct seconds around midnight. Key 0 has a single row and key 3 a constant value."""
    rng = random.Random(5)

    def make_rows(key, count, values):
        seconds = sorted(rng.sample(range(400), count))
        return [
            (key, utc_time("23:57") + timedelta(seconds=second), rng.choice(values))
            for second in seconds
        ]

    return {
        0: make_rows(0, 1, [4]),
        1: make_rows(1, 250, [1, 1, 1, 2]),
        2: make_rows(2, 25, range(50)),
        3: make_rows(3, 390, [7]),
    }


@pytest.fixture
def rows(frame, series):
    return frame([row for key_rows in series.values() for row in key_rows], SCHEMA)


def test_running_aggregates_and_lag_match_reference(rows, series):
    window_args = ["key"], period_index("t", 10), ["t"], col("v")
    values = {key: [row[2] for row in key_rows] for key, key_rows in series.items()}

    def assert_matches(result, expected_fn):
        assert_rows(
            result,
            [
                (*row, expected_fn(values[key], i))
                for key in series
                for i, row in enumerate(series[key])
            ],
        )

    assert_matches(
        sequences.running_sum(rows, *window_args, "x"), lambda v, i: sum(v[: i + 1])
    )
    assert_matches(
        sequences.running_max(rows, *window_args, "x"), lambda v, i: max(v[: i + 1])
    )
    assert_matches(
        sequences.running_max(rows, *window_args, "x", inclusive=False),
        lambda v, i: max(v[:i], default=None),
    )
    assert_matches(
        sequences.with_lag(rows, *window_args, "x"),
        lambda v, i: v[i - 1] if i else None,
    )


def test_range_window_spans_midnight(rows, series):
    def build_columns(window):
        return {
            "before": sequences.value_at("v", window, -20),
            "after": sequences.value_at("v", window, 45),
        }

    values = {row[:2]: row[2] for key_rows in series.values() for row in key_rows}
    assert_rows(
        sequences.with_range_window(
            rows, ["key"], "t", build_columns, before=20, after=45
        ),
        [
            (
                key,
                t,
                v,
                *(
                    values.get((key, t + timedelta(seconds=offset)))
                    for offset in (-20, 45)
                ),
            )
            for (key, t), v in values.items()
        ],
    )


@pytest.mark.parametrize(
    ("block_seconds", "max_gap", "min_length"),
    [(1, 2, 1), (10, 3, 1), (10, 25, 4), (86400, 2, 3)],
)
def test_runs_match_reference(rows, series, block_seconds, max_gap, min_length):
    expected_runs = []
    for key_rows in series.values():
        for previous, row in zip([None, *key_rows], key_rows):
            if (
                not previous
                or previous[2] != row[2]
                or row[1] - previous[1] > timedelta(seconds=max_gap)
            ):
                expected_runs.append([])
            expected_runs[-1].append(row)
    result = sequences.runs(
        rows.withColumn("total", col("v")),
        ["key"],
        "t",
        max_gap,
        ["v"],
        {"total": F.sum},
        min_length,
        block_seconds,
    )
    assert_rows(
        result,
        [
            (
                run[0][0],
                run[0][2],
                run[0][1],
                run[-1][1],
                len(run),
                run[0][2] * len(run),
            )
            for run in expected_runs
            if len(run) >= min_length
        ],
    )


def test_as_of_join_matches_latest_change_at_or_before_row(frame, rows, series):
    rng = random.Random(6)
    changes = [
        (key, series[key][rng.randrange(5, 20)][1], seq, rng.choice([None, seq]))
        for seq, key in enumerate([1, 2] * 15)
    ]

    def get_latest_change(key, t):
        candidates = [
            (changed_at, seq, payload)
            for k, changed_at, seq, payload in changes
            if k == key and changed_at <= t
        ]
        changed_at, _, payload = max(candidates, default=(None, None, None))
        return payload, changed_at

    changes_df = frame(
        changes, "key bigint, changed_at timestamp, number bigint, payload bigint"
    )
    assert_rows(
        sequences.as_of_join(
            rows, changes_df, ["key"], "t", "changed_at", "number", block_seconds=10
        ),
        [
            (*row, *get_latest_change(*row[:2]))
            for row in itertools.chain(*series.values())
        ],
    )


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_exact_percentiles(rows, series, bucket_width):
    percentiles = {f"p{percent}": percent for percent in (1, 4, 50, 95, 100)}
    counts_df = rows.groupBy("key", "v").agg(F.count("*").alias("n"))
    sorted_values = {
        key: sorted(row[2] for row in key_rows) for key, key_rows in series.items()
    }
    assert_rows(
        exact_percentiles(
            counts_df, "key", "v", floor(col("v") / bucket_width), percentiles
        ),
        [
            (
                key,
                *(
                    values[math.ceil(p * len(values) / 100) - 1]
                    for p in percentiles.values()
                ),
            )
            for key, values in sorted_values.items()
        ],
    )
