"""Tests for flattening snapshots and catalogs. All malformed documents are synthetic."""

import json
import random

import pytest

from roadflow.operators.documents import (
    find_catalog_rejects,
    flatten_readings,
    flatten_stations,
    find_snapshot_rejects,
)
from roadflow.schemas import CATALOG, SNAPSHOT
from roadflow.sources.documents import DocumentFiles
from tests.comparing import assert_rows, utc_time

SENSOR = {
    "id": 11,
    "stationId": 1,
    "name": "speed_a",
    "shortName": "sa",
    "measuredTime": "2024-01-15T12:00:30Z",
    "unit": "km/h",
    "value": 82,
}
READING = ("2024-01-15T12:00:30Z", 1, 11, 1, "speed_a", "sa", "km/h", 82.0)


@pytest.fixture
def saved(frame):
    def make_documents_df(schema, *bodies):
        texts = (
            body if body is None or isinstance(body, str) else json.dumps(body)
            for body in bodies
        )
        return frame(
            [
                (doc_id, "feed", utc_time("12:01"), text)
                for doc_id, text in enumerate(texts)
            ],
            schema,
        )

    return make_documents_df


def test_invalid_element_is_rejected_without_dropping_siblings(saved):
    stations = [
        {"id": 1, "sensorValues": [SENSOR, 7, {"id": 12}, None]},
        {"id": 2, "sensorValues": []},
        {"id": 3},
        {"id": 4, "sensorValues": None},
        "text",
        {"id": "6", "sensorValues": [{"id": 1.5, "name": 3, "value": "40.5"}]},
    ]
    snapshots_df = saved(SNAPSHOT, {"stations": stations})
    ids_only_row = (None, 1, 12, None, None, None, None, None)
    name_only_row = (None, None, None, None, "3", None, None, None)
    assert_rows(
        flatten_readings(snapshots_df).drop("fetched_at"),
        [READING, ids_only_row, name_only_row],
    )
    assert_rows(
        find_snapshot_rejects(snapshots_df).select(
            "path", "level", "station_id", "offending_text"
        ),
        [
            ("$.stations[0].sensorValues[1]", "sensor", 1, "7"),
            ("$.stations[0].sensorValues[3]", "sensor", 1, None),
            ("$.stations[3]", "station", 4, '{"id":4,"sensorValues":null}'),
            ("$.stations[4]", "station", None, '"text"'),
        ],
    )


def test_double_encoded_json_objects_are_rejected(saved):
    snapshots_df = saved(
        SNAPSHOT,
        {
            "stations": [
                json.dumps({"id": 2}),
                {"id": 1, "sensorValues": [json.dumps(SENSOR), SENSOR]},
            ]
        },
    )
    assert_rows(flatten_readings(snapshots_df).drop("fetched_at"), [READING])
    assert_rows(
        find_snapshot_rejects(snapshots_df).select("path"),
        [("$.stations[0]",), ("$.stations[1].sensorValues[0]",)],
    )


def test_duplicate_json_key_uses_last_value(saved):
    snapshots_df = saved(
        SNAPSHOT,
        '{"stations": [{"id": 9, "id": 1, "sensorValues": [{"value": 1, "value": 2}]}]}',
    )
    assert_rows(
        flatten_readings(snapshots_df).select("station_id", "value"), [(1, 2.0)]
    )


def test_malformed_documents_are_rejected_at_document_level(saved):
    valid_json = json.dumps({"stations": [{"id": 1, "sensorValues": [SENSOR]}]})
    bodies = [
        None,
        "",
        "<html>",
        "[]",
        valid_json[:-1],
        valid_json[:60],
        f"{valid_json} tail",
        f"{valid_json}}}",
        valid_json.replace('"', "'"),
    ]
    bodies += [
        valid_json.replace("82", "NaN"),
        '{"stations": [1, tru, 3]}',
        '{"stations": null}',
        '{"stations": {}}',
        '{"stations": "[]"}',
    ]
    snapshots_df = saved(SNAPSHOT, *bodies, "{}", '{"stations": []}')
    assert_rows(flatten_readings(snapshots_df), [])
    assert_rows(
        find_snapshot_rejects(snapshots_df).select(
            "snapshot_id", "path", "level", "offending_text"
        ),
        [
            (snapshot_id, "$", "document", body)
            for snapshot_id, body in enumerate(bodies)
        ],
    )


def test_missing_coordinates_are_defaulted_but_null_coordinates_are_rejected(saved):
    features = [
        {"id": 1, "geometry": {"coordinates": [24.5, 60.25, 12.0]}},
        {"id": 2},
        {"id": "03", "geometry": {}},
        {"id": 4, "geometry": None},
        {"id": 5, "geometry": {"coordinates": None}},
        {"id": 6, "geometry": {"coordinates": [25.0, 61.0]}},
        {"id": 10**20, "geometry": {"coordinates": [25.5, 62, 0.0, 9.0]}},
        {"geometry": {"coordinates": ["25.5", 6.2e1, None]}},
        None,
    ]
    catalogs_df = saved(CATALOG, {"features": features})
    assert_rows(
        flatten_stations(catalogs_df).drop("fetched_at"),
        [
            ("1", 24.5, 60.25, 12.0),
            ("2", None, None, 0.0),
            ("03", None, None, 0.0),
            (str(10**20), 25.5, 62.0, 0.0),
            (None, None, 62.0, None),
        ],
    )
    assert_rows(
        find_catalog_rejects(catalogs_df).select("path", "cause", "station_id"),
        [
            ("$.features[3]", "geometry", "4"),
            ("$.features[4]", "coordinates", "5"),
            ("$.features[5]", "coordinates", "6"),
            ("$.features[8]", "feature", None),
        ],
    )


def test_reads_one_response_per_file(spark, tmp_path):
    for feed in ("north", "south"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "poll.json").write_text(
            json.dumps({"stations": [{"id": 1, "sensorValues": [SENSOR]}]}, indent=2)
        )
    snapshots_df = DocumentFiles(str(tmp_path)).read(spark, SNAPSHOT)
    assert_rows(snapshots_df.select("feed"), [("north",), ("south",)])
    assert snapshots_df.select("snapshot_id").distinct().count() == 2
    assert_rows(flatten_readings(snapshots_df).drop("fetched_at"), [READING, READING])


def test_flattening_random_snapshots_matches_python_reference(saved):
    rng = random.Random(11)
    edge_values = [None, 7, 1.5, True, "", "text", '{"id": 1}', [], [{"id": 1}], [[2]]]

    def sample_fields(**fields):
        return dict(
            rng.sample(list(fields.items()), len(fields) - (rng.random() < 0.1))
        )

    def maybe_corrupt(valid_value):
        return (
            valid_value
            if rng.random() < 0.85
            else rng.choice([*edge_values, {"id": 3}])
        )

    def make_sensor():
        return maybe_corrupt(
            sample_fields(
                id=maybe_corrupt(rng.randrange(99)),
                value=maybe_corrupt(rng.randrange(99)),
                more=maybe_corrupt({"id": 0}),
            )
        )

    def make_station():
        return maybe_corrupt(
            sample_fields(
                id=maybe_corrupt(rng.randrange(99)),
                sensorValues=maybe_corrupt([make_sensor() for _ in range(4)]),
                more=1,
            )
        )

    def get_typed_field(obj, name, *types):
        return (
            obj[name]
            if isinstance(obj, dict) and type(obj.get(name)) in types
            else None
        )

    snapshots = [[make_station() for _ in range(10)] for _ in range(60)]
    expected_readings = []
    expected_rejects = []
    for snapshot_id, stations in enumerate(snapshots):
        for i, station in enumerate(stations):
            station_id = get_typed_field(station, "id", int)
            if not isinstance(station, dict) or not isinstance(
                station.get("sensorValues", []), list
            ):
                expected_rejects.append((snapshot_id, f"$.stations[{i}]", station_id))
            for j, sensor in enumerate(
                get_typed_field(station, "sensorValues", list) or []
            ):
                if isinstance(sensor, dict):
                    value = get_typed_field(sensor, "value", int, float)
                    expected_readings.append(
                        (
                            station_id,
                            get_typed_field(sensor, "id", int),
                            None if value is None else float(value),
                        )
                    )
                else:
                    expected_rejects.append(
                        (snapshot_id, f"$.stations[{i}].sensorValues[{j}]", station_id)
                    )

    snapshots_df = saved(SNAPSHOT, *({"stations": stations} for stations in snapshots))
    assert_rows(
        flatten_readings(snapshots_df).select("station_id", "entry_id", "value"),
        expected_readings,
    )
    assert_rows(
        find_snapshot_rejects(snapshots_df).select("snapshot_id", "path", "station_id"),
        expected_rejects,
    )
