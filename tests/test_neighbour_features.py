"""Tests for the jam forecast's neighbour features and the shuffles and writes they require."""

import re
from datetime import UTC

import pytest
from pyspark.sql.functions import col

from roadflow.jobs import learning
from roadflow.models.jams import with_neighbour_features
from roadflow.schemas import STORED_STATION, STORED_WINDOW
from roadflow.session import overridden
from tests.comparing import assert_rows, utc_time
from tests.datasets import MINUTE, offset_east, window

EXAMPLE = (
    "station_id bigint, window_start timestamp, jam_now double, jam_lately double, avg_speed double, "
    "change_1 double, change_5 double, jammed_in_10 string"
)


@pytest.fixture
def stations(frame):
    """Stations 1 and 2 share a site, 3 is 750 m from them, and 4 is far from all the others."""
    offsets_km = {1: 0.0, 2: 0.0, 3: 0.75, 4: 50.0}
    return frame(
        [
            (0, utc_time("00:00"), str(n), *offset_east(25.0, 0.0, km), 0.0)
            for n, km in offsets_km.items()
        ],
        STORED_STATION,
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_neighbour_features_aggregate_without_shuffle_after_explode(
    capsys, spark, frame, stations, threshold
):
    noon = utc_time("12:00")
    next_minute = utc_time("12:01")
    examples = [
        (1, noon, 1.0, 0.5, 10.0, -5.0, -10.0, "yes"),
        (2, noon, 0.0, 0.0, 60.0, 0.0, 5.0, "no"),
        (3, noon, 1.0, 1.0, 20.0, 5.0, 0.0, None),
        (4, noon, 0.0, 0.25, 80.0, 1.0, 2.0, "no"),
        (5, noon, 1.0, 0.75, 5.0, 3.0, 4.0, "yes"),
        (3, next_minute, 0.0, 0.5, 40.0, 20.0, 10.0, None),
    ]
    neighbour_features = [
        (0.2, 0.2, 42.0, 1.0, 4.0),
        (1.0, 0.6, -48.0, -3.0, -8.0),
        (0.5, 0.25, 15.0, -2.5, -2.5),
        (0.0, 0.25, 0.0, 1.0, 2.0),
        (1.0, 0.75, 0.0, 3.0, 4.0),
        (0.0, 0.5, 0.0, 20.0, 10.0),
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        examples_df = frame(examples, EXAMPLE).withColumn(
            "jammed_in_10", col("jammed_in_10") == "yes"
        )
        features_df = with_neighbour_features(examples_df, stations)
        features_df.explain("formatted")
        expected = [
            (*inputs, label and label == "yes", *features)
            for (*inputs, label), features in zip(examples, neighbour_features)
        ]
        assert_rows(features_df, expected)
    plan_nodes = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Generate)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert plan_nodes[-4:] == ["Exchange", "Generate", "HashAggregate", "HashAggregate"]


def test_historical_features_are_written_once(monkeypatch, frame, stations, tmp_path):
    windows_df = frame(
        [
            window(0, n, utc_time("11:50") + m * MINUTE)
            for n in (1, 2)
            for m in range(20)
        ],
        STORED_WINDOW,
    )
    writer_cls = type(windows_df.write)
    written_columns = []
    original_parquet = writer_cls.parquet

    def spy_on_parquet(self, *args, **kwargs):
        written_columns.append(self._df.columns)
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", spy_on_parquet)
    learning.forecast_jams(
        windows_df,
        str(tmp_path),
        utc_time("12:00").replace(tzinfo=UTC),
        stations=stations,
    )
    assert sum("jam_lately" in columns for columns in written_columns) == 1
