"""Tests that response parsing matches ``json.loads`` regardless of unrelated content. All responses are synthetic."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from roadflow.operators.documents import (
    find_catalog_rejects,
    flatten_readings,
    flatten_stations,
    find_snapshot_rejects,
)
from roadflow.schemas import CATALOG, SNAPSHOT
from tests.comparing import assert_rows, utc_time, in_order, to_sorted_tuples

EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "7",
        "7.0",
        "7e0",
        "-0",
        str(2**63),
        '"7"',
        '"NaN"',
        '""',
        '"s"',
        '"null"',
        '"[]"',
        '"{x"',
    ),
    *(
        r'"{}"',
        r'"{\"id\":9,\"sensorValues\":[{}]}"',
        r'"ä\\"',
        "[]",
        '["{"]',
        "[{}]",
        "{}",
        '{"a":1,"a":2}',
    ),
]
FUZZ_SETTINGS = settings(
    max_examples=2,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.generate],
)


def make_random_json(rng, template) -> str:
    """Generate JSON from a template, randomly adding edge-case values and omitting, escaping or duplicating keys."""
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(template, list):
        return f"[{', '.join(make_random_json(rng, template[0]) for _ in range(rng.choice([0, 1, 3, 3, 3])))}]"
    if not isinstance(template, dict):
        return json.dumps(template)
    names = [
        name for name in template for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]
    rng.shuffle(names)
    encoded_keys = [
        name if rng.random() < 0.95 else f"\\u{ord(name[0]):04x}{name[1:]}"
        for name in names
    ]
    return (
        "{"
        + ",".join(
            f'"{key}": {make_random_json(rng, template[name])}'
            for key, name in zip(encoded_keys, names)
        )
        + "}"
    )


def saved(frame, bodies: list[str], schema: str):
    return frame(
        [
            (response_id, "north", utc_time("12:00"), body)
            for response_id, body in enumerate(bodies)
        ],
        schema,
    )


def get_array_field(parent: object, name: str) -> list | None:
    """Return the named array, ``[]`` if it is missing, or ``None`` if the parent must be rejected."""
    value = parent.get(name, []) if isinstance(parent, dict) else None
    return value if isinstance(value, list) else None


def get_integer_field(parent: object) -> int | None:
    value = parent.get("id") if isinstance(parent, dict) else None
    return value if type(value) is int and value < 2**63 else None


def number(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


@given(st.randoms(use_true_random=True))
@FUZZ_SETTINGS
def test_snapshot_parsing_matches_strict_parser(frame, rng):
    template = {
        "note": "",
        "stations": [{"id": 1, "sensorValues": [{"id": 2, "value": 2.5, "note": ""}]}],
    }
    bodies = [make_random_json(rng, template) for _ in range(1500)]
    readings = []
    rejects = []
    for snapshot_id, body in enumerate(map(json.loads, bodies)):
        if (stations := get_array_field(body, "stations")) is None:
            rejects.append((snapshot_id, "$", None, body))
        for i, station in enumerate(stations or []):
            if (sensors := get_array_field(station, "sensorValues")) is None:
                rejects.append(
                    (
                        snapshot_id,
                        f"$.stations[{i}]",
                        get_integer_field(station),
                        station,
                    )
                )
            for j, sensor in enumerate(sensors or []):
                if isinstance(sensor, dict):
                    readings.append(
                        (
                            get_integer_field(station),
                            get_integer_field(sensor),
                            number(sensor.get("value")),
                        )
                    )
                else:
                    rejects.append(
                        (
                            snapshot_id,
                            f"$.stations[{i}].sensorValues[{j}]",
                            get_integer_field(station),
                            sensor,
                        )
                    )

    snapshots_df = saved(frame, bodies, SNAPSHOT)
    assert_rows(
        flatten_readings(snapshots_df).select("station_id", "entry_id", "value"),
        readings,
    )
    actual_rejects = to_sorted_tuples(
        find_snapshot_rejects(snapshots_df).select(
            "snapshot_id", "path", "station_id", "offending_text"
        )
    )
    assert [
        (*row[:3], repr(json.loads(row[3] or "null"))) for row in actual_rejects
    ] == in_order((*row[:3], repr(row[3])) for row in rejects)


def station_or_cause(feature: object) -> tuple | str:
    if not isinstance(feature, dict):
        return "feature"
    if not isinstance(geometry := feature.get("geometry", {}), dict):
        return "geometry"
    if (
        not isinstance(coords := geometry.get("coordinates", [None, None, 0]), list)
        or len(coords) < 3
    ):
        return "coordinates"
    return str(feature["id"]) if type(feature.get("id")) in (int, str) else None, *map(
        number, coords[:3]
    )


@given(st.randoms(use_true_random=True))
@FUZZ_SETTINGS
def test_catalog_parsing_matches_strict_parser(frame, rng):
    template = {
        "note": "",
        "features": [{"id": 1, "geometry": {"coordinates": [24.5]}}],
    }
    bodies = [make_random_json(rng, template) for _ in range(1500)]
    stations = []
    rejects = []
    for catalog_id, body in enumerate(map(json.loads, bodies)):
        if (features := get_array_field(body, "features")) is None:
            rejects.append((catalog_id, "$", "document"))
        for i, outcome in enumerate(map(station_or_cause, features or [])):
            if isinstance(outcome, str):
                rejects.append((catalog_id, f"$.features[{i}]", outcome))
            else:
                stations.append(outcome)

    catalogs_df = saved(frame, bodies, CATALOG)
    assert_rows(flatten_stations(catalogs_df).drop("fetched_at"), stations)
    assert_rows(
        find_catalog_rejects(catalogs_df).select("catalog_id", "path", "cause"), rejects
    )


def test_unrelated_fields_do_not_affect_element_parsing(frame):
    stations = r'"stations": ["{\"id\":9,\"sensorValues\":[{}]}", {"id": 7.0, "sensorValues": [{"name": {"a": "b"}}]}]'
    snapshots_df = saved(
        frame,
        [
            f"{{{extra_fields}{stations}}}"
            for extra_fields in ("", '"x":1,"x":2,', '"note":"{x",')
        ],
        SNAPSHOT,
    )
    assert_rows(
        flatten_readings(snapshots_df).select("station_id", "sensor_name"),
        [(None, '{"a":"b"}')] * 3,
    )
    assert_rows(
        find_snapshot_rejects(snapshots_df).select("path"), [("$.stations[0]",)] * 3
    )
