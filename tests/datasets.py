"""Builders for small test datasets. All data is synthetic, including the malformed JSON."""

import json
import math
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadflow import schemas

SCHEMAS = {
    "sensor_snapshots": schemas.SNAPSHOT,
    "station_catalogs": schemas.CATALOG,
    "reading_messages": schemas.MESSAGE,
    "station_messages": schemas.MESSAGE,
    "sensor_readings": schemas.RECEIVED_READING,
    "recent_readings": schemas.RECEIVED_READING,
    "stored_stations": schemas.STORED_STATION,
    "stored_windows": schemas.STORED_WINDOW,
    "map_requests": schemas.MAP_REQUEST,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MINUTE = timedelta(minutes=1)


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts that may omit columns. Timestamps are UTC."""
    fields = [field.split() for field in schema.split(",")]
    column_names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def write_rows(path: Path, rows: list, schema: str) -> None:
    """Write a Parquet file atomically, as required by streaming file sources."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def backdate_file(path: Path, days: int) -> None:
    """Backdate a file's access and modification times to simulate a restored file."""
    os.utime(path, ((datetime.now() - timedelta(days)).timestamp(),) * 2)


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write a dataset, creating empty tables for any that are not provided."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def reading(
    time: datetime | str | None,
    station: int | None = 1,
    value: object = 50.0,
    **overrides: object,
) -> dict:
    """Build a reading with valid defaults and optional field overrides."""
    return {
        "event_time": f"{time.isoformat()}Z" if isinstance(time, datetime) else time,
        "station_id": station,
        "entry_id": 1,
        "station_id_sensor_value": station,
        "sensor_name": "speed_dir1_lane1",
        "sensor_short_name": "s1.1",
        "unit": "km/h",
        "value": value,
    } | overrides


def make_message(
    message_id: int, published_at: datetime, payload: dict | bytes | None
) -> tuple:
    return (
        message_id,
        published_at,
        None,
        json.dumps(payload).encode() if isinstance(payload, dict) else payload,
    )


def window(
    record_id: int,
    station: int,
    start: datetime,
    speed: float = 50.0,
    state: str = "Not congested",
    count: int = 10,
) -> tuple:
    return record_id, station, start, start + 5 * MINUTE, count, speed, state


def offset_east(longitude: float, latitude: float, km: float) -> tuple[float, float]:
    shifted_longitude = longitude + math.degrees(
        km / 6371 / math.cos(math.radians(latitude))
    )
    return (shifted_longitude + 180) % 360 - 180, latitude


MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{oops",
    b"17",
    b"null",
    b'"text"',
    b"[]",
    b'[{"station_id": 1}]',
    b"\xff\xfe\x00",
]
MALFORMED_PAYLOADS += [
    b'{"station_id": 1',
    b'{"station_id": 1} tail',
    b'{"station_id": 1}}',
    b"{'station_id': 1}",
    b'{"unit": "\xff"}',
]

_STATIONS = [1, 2, 3, 4, 5, 7, 9, 10, 11, 12, -5, 2**40]
_STATES = [
    "Full stop",
    "Heavy traffic",
    "Slightly congested",
    "Not congested",
    "heavy traffic",
    "Moderate",
    "",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Build tables of edge cases: day boundaries, a DST transition, ties, duplicates, nulls and type mismatches."""
    rng = random.Random(seed)
    return {
        "sensor_snapshots": _make_snapshots(rng),
        "station_catalogs": _make_catalogs(rng),
        "reading_messages": _make_reading_messages(rng),
        "station_messages": _make_station_messages(rng),
        "sensor_readings": _make_readings(rng),
        "stored_stations": _make_stored_stations(rng),
        "stored_windows": _make_stored_windows(rng),
        "map_requests": _make_map_requests(rng),
        "recent_readings": _make_readings(rng)[:2000],
    }


def _random_timestamp_string(rng: random.Random, time: datetime) -> str:
    return rng.choice(
        [f"{time.isoformat()}Z"] * 5
        + [
            time.isoformat(),
            f"{(time + 120 * MINUTE).isoformat()}+02:00",
            f"{(time - 210 * MINUTE).isoformat()}-03:30",
        ]
    )


def _make_reading(rng: random.Random, time: datetime, station: int) -> dict:
    sensor_id = rng.randrange(1, 5)
    row = reading(
        _random_timestamp_string(rng, time),
        station,
        rng.randrange(0, 40 * (1 + station % 4)) / 4,
        entry_id=sensor_id,
    )
    row["sensor_name"] = f"speed_dir{1 + sensor_id % 2}_lane{sensor_id}"
    if rng.random() < 0.25:
        row |= {
            "unit": "veh/h",
            "entry_id": 9,
            "sensor_name": f"flow_DIR{sensor_id % 3}",
            "value": float(rng.randrange(3000)),
        }
    if rng.random() < 0.2:
        field, values = rng.choice(
            [
                (
                    "event_time",
                    [
                        None,
                        "",
                        "2024-02-30T00:00:00Z",
                        "2024-10-28",
                        "2024-10-28 23:59:00",
                        "2024-10-28T23:59Z",
                        "soon",
                    ],
                ),
                ("station_id", [None, 99]),
                ("station_id_sensor_value", [None, 99]),
                ("entry_id", [None]),
                (
                    "sensor_name",
                    [
                        None,
                        "",
                        "Zebra",
                        "ä_dir2_dir1",
                        "～",
                        "\U0001f697",
                        'a "b" \\ \n',
                    ],
                ),
                ("unit", [None, "KM/H", "km/h ", "%"]),
                ("value", [None, -0.25, 0.0, 149.75, 150.0]),
            ]
        )
        row[field] = rng.choice(values)
    return row


def _make_readings(rng: random.Random) -> list:
    rows = []
    for start in (datetime(2024, 10, 28, 23, 35), datetime(2024, 10, 29, 5, 40)):
        for _ in range(1500):
            station = rng.choice([1] * 12 + [2] * 4 + _STATIONS)
            time = start + timedelta(
                seconds=rng.randrange(45 * 4) * 15,
                milliseconds=rng.choice([0, 0, 0, 250]),
            )
            delay = timedelta(
                microseconds=rng.choice(
                    [
                        0,
                        60_000_000,
                        60_000_999,
                        -1,
                        -300_000_000,
                        -301_000_000,
                        rng.randrange(10**9),
                    ]
                )
            )
            rows += [
                _make_reading(rng, time, station) | {"received_at": time + delay}
            ] * rng.choice([1, 1, 1, 3])
    late_arrival = {"received_at": datetime(2024, 10, 29, 6)}
    rows += [
        reading(datetime(2024, 10, 29, 5, 59), 1, value) | late_arrival
        for value in (math.nan, math.inf, -math.inf)
    ]
    rows += [
        reading(datetime(2024, 10, 29, 5, 59), 1, value, unit="veh/h") | late_arrival
        for value in (math.nan, math.inf, -1.0)
    ]
    rows += [
        reading(datetime(1970, 1, 1), 3) | late_arrival,
        reading(datetime(2024, 10, 28, 23, 50), 3) | late_arrival,
    ]
    # A sensor stuck for a day and a half except for one reading, and gaps on either side of each threshold.
    for step in range(220):
        time = (
            datetime(2024, 10, 27, 12)
            + 10 * step * MINUTE
            + (step > 200) * timedelta(seconds=1)
        )
        rows.append(
            reading(time, 20, 41.0 if step == 30 else 40.0) | {"received_at": time}
        )
    time = datetime(2024, 10, 27, 23, 41)
    for gap in (0, 3, 3.01, 6, 6, 7, 2):
        time += gap * MINUTE
        rows.append(reading(time, 21, gap) | {"received_at": time})
    return rows


def _make_reading_messages(rng: random.Random) -> list:
    payloads = []
    for _ in range(2500):
        published_at = datetime(2024, 10, 30, 23, 25) + timedelta(
            seconds=rng.randrange(60 * 6) * 10
        )
        time = published_at - timedelta(
            seconds=rng.choice([5, 20, 45, 120, 121, rng.randrange(1200)])
        )
        row = _make_reading(rng, time, rng.choice([1] * 30 + _STATIONS))
        if rng.random() < 0.1:
            type_mismatches = [
                {"value": "12"},
                {"value": "NaN"},
                {"value": True},
                {"entry_id": 1.0},
                {"entry_id": 2**70},
                {"station_id": "1"},
            ]
            row |= rng.choice(
                [
                    *type_mismatches,
                    {"sensor_name": 7},
                    {"extra": [1, {"a": None}]},
                    {"Unit": {}},
                    {"a.b`": 1.5},
                ]
            )
        if rng.random() < 0.03:
            del row[rng.choice(list(row))]
        payloads.append((published_at, row))
    midnight = datetime(2024, 10, 31)
    payloads += [
        (midnight, payload)
        for payload in [
            *MALFORMED_PAYLOADS,
            b" {} ",
            b'{"twice": 1, "once": null, "twice": "2"}',
        ]
    ]
    rng.shuffle(payloads)
    return [
        make_message(message_id, *payload)
        for message_id, payload in enumerate(payloads)
    ]


def _place(rng: random.Random, station_index: int) -> tuple:
    base_coords = offset_east(24.9, 60.2, 0.8 * station_index)
    return rng.choice(
        [base_coords] * 5
        + [
            offset_east(*base_coords, 0.1),
            (None, 60.0),
            (324728.0, 6671411.0),
            (24.0, -90.5),
        ]
    )


def _make_station_messages(rng: random.Random) -> list:
    payloads = [(datetime(2024, 10, 29), payload) for payload in MALFORMED_PAYLOADS]
    for _ in range(120):
        station_index = rng.randrange(len(_STATIONS))
        station = _STATIONS[station_index]
        longitude, latitude = _place(rng, station_index)
        record = {
            "station_id": rng.choice(
                [station] * 5 + [str(station), f"0{station}", f"{station} ", None]
            ),
            "longitude": longitude,
            "latitude": rng.choice([latitude] * 9 + [str(latitude)]),
            "altitude": rng.choice([0, 12.5, None]),
        }
        publish_times = [
            datetime(2024, 10, 26),
            datetime(2024, 10, 30, 23, 40),
            datetime(2024, 10, 31, 0, 5),
            datetime(2024, 11, 1),
        ]
        payloads.append(
            (
                rng.choice(
                    publish_times[: 1 + station_index % 4]
                    if station_index % 5
                    else publish_times[1:]
                ),
                record,
            )
        )
    rng.shuffle(payloads)
    return [
        make_message(message_id, *payload)
        for message_id, payload in enumerate(payloads)
    ]


def _make_stored_stations(rng: random.Random) -> list:
    records = []
    for station_index, station in enumerate(_STATIONS[:-2]):
        for _ in range(12):
            stored_at = (
                datetime(2024, 10, 24, 5)
                + rng.choice([0, 0, 3, 61, 1140, 2580, 2580, 3900]) * MINUTE
            )
            records.append(
                (
                    stored_at,
                    str(station),
                    *_place(rng, station_index),
                    rng.choice([0.0, 5.5, None, math.nan, math.inf]),
                )
            )
    edge_cases = {
        None: (24.9, 60.2),
        "07": (24.9, 60.21),
        "2 ": (24.91, 60.2),
        "ä": (math.nan, 60.0),
        "": (24.92, 60.201),
    }
    edge_cases |= {f"null-island-{i}": (0.0, 0.0) for i in range(7)} | {
        "beside-null-island": (0.001, 0.0)
    }
    edge_cases |= {
        f"date-line-{i}": offset_east(179.97, 10.0, i * (0.7 + i / 100))
        for i in range(9)
    }
    edge_cases |= {f"pole-{i}": (i * 83.0 - 170, 89.999 - i / 900) for i in range(5)}
    edge_cases |= {
        f"town-{i}": (25.5 + rng.gauss(0, 0.03), 61 + rng.gauss(0, 0.015))
        for i in range(60)
    }
    records += [
        (datetime(2024, 10, 21), station_id, *coords, 0.0)
        for station_id, coords in edge_cases.items()
    ]
    rng.shuffle(records)
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _make_stored_windows(rng: random.Random) -> list:
    time_ranges = [
        (datetime(2024, 10, 24, 4, 45), 40),
        (datetime(2024, 10, 24, 23, 40), 45),
        (datetime(2024, 10, 26, 23, 45), 110),
    ]
    time_ranges.append((datetime(2024, 10, 28, 23, 50), 17))
    rows = []
    for station in _STATIONS:
        state = rng.choice(_STATES)
        for start, minutes in time_ranges[: 2 if station == 9 else None]:
            for minute in range(minutes):
                if rng.random() < 0.2:
                    state = rng.choice(_STATES[:2] * 3 + _STATES)
                if rng.random() < (0.6 if station in (3, 4, 5) else 0.05):
                    continue
                speed = rng.choice(
                    [0.0, 0.125, 1.005, 2.675, 5.0, 15.0, 35.0, 149.995]
                    + [rng.uniform(0, 100)] * 12
                )
                row = (
                    station,
                    start + minute * MINUTE,
                    speed,
                    state,
                    rng.choice([0, 20, 21, 50, 51, 100, 101, 201]),
                )
                rows += [
                    row,
                    *rng.choice(
                        [[]] * 8 + [[row], [(*row[:2], speed / 2, "Full stop", 7)]]
                    ),
                ]
    # One multi-day series, and one traffic jam that spans two day boundaries.
    rows += [
        (
            30,
            datetime(2024, 10, 21, 22) + 5 * step * MINUTE,
            rng.uniform(0, 90),
            "Not congested",
            5,
        )
        for step in range(640)
    ]
    rows += [
        (31, datetime(2024, 10, 21, 23, 55) + step * MINUTE, 9.0, "Heavy traffic", 5)
        for step in range(1450)
    ]
    rows += [
        (32, datetime(1969, 12, 31, 23, 57) + step * MINUTE, 0.0, "Full stop", 101)
        for step in range(6)
    ]
    rng.shuffle(rows)
    return [window(record_id, *row) for record_id, row in enumerate(rows)]


def _make_map_requests(rng: random.Random) -> list:
    timestamp_strings = [
        None,
        "",
        " ",
        "yesterday",
        "2024-10-24",
        "2024-10-24T08",
        "2024-10-24 08:07",
        " 2024-10-24T08:07",
        "2024-10-24T08:07\n",
    ]
    timestamp_strings += [
        "2024-10-24T08:07",
        "2024-10-24T08:05",
        "2024-10-24T08:04:59.999",
        "2024-10-24T05:07Z",
        "2024-10-24T01:37-03:30",
    ]
    timestamp_strings += [
        "2024-10-24T08:07.5",
        "2024-10-24T24:00",
        "2024-02-30T08:00",
        "2024-10-25T03:02",
        "2024-10-25T00:00:00+00:00",
    ]
    timestamp_strings += [
        "2024-03-31T03:30",
        "2024-03-31T04:30",
        "2024-10-27T02:59",
        "2024-10-27T03:30",
        "2024-10-27T04:00",
        "1970-01-01T01:58",
    ]
    return [
        (
            request_id,
            datetime(2024, 10, 26, 23, 30, tzinfo=UTC)
            + timedelta(seconds=rng.randrange(9000)),
            text,
        )
        for request_id, text in enumerate(timestamp_strings * 2 + [None] * 20)
    ]


def _make_malformed_bodies(field: str) -> list:
    bodies = [
        "{}",
        "[]",
        "",
        "<html>",
        f'{{"{field}": [',
        f'{{"{field}": []}} tail',
        f'{{"{field}": []}}',
        f'[{{"{field}": []}}]',
    ]
    return [
        None,
        *bodies,
        *(json.dumps({field: value}) for value in (None, {}, "[]", "", 7)),
    ]


_NON_OBJECT_VALUES = [None, 7, "text", "", '{"id": 1}', [], [{"id": 1}], True]


def _make_snapshots(rng: random.Random) -> list:
    def make_sensor_value(time: datetime, station_id: int) -> object:
        if rng.random() < 0.05:
            return rng.choice(_NON_OBJECT_VALUES)
        row = _make_reading(rng, time, station_id)
        field_mapping = {
            "entry_id": "id",
            "station_id_sensor_value": "stationId",
            "sensor_name": "name",
            "event_time": "measuredTime",
        }
        fields = {
            field_mapping.get(name, name): row[name]
            for name in (*field_mapping, "unit", "value")
        } | {"shortName": rng.choice(["s", 3, None])}
        return fields | rng.choice(
            [{}] * 20
            + [
                {"value": "12"},
                {"id": 1.5},
                {"stationId": str(station_id)},
                {"more": {"id": 5}},
            ]
        )

    def make_station(time: datetime, station_id: int) -> object:
        base_station = {
            "id": station_id,
            "sensorValues": [make_sensor_value(time, station_id) for _ in range(5)],
        }
        edge_cases = [
            base_station | {"sensorValues": value} for value in (None, [], {}, "x", "")
        ] + [{"id": station_id}, base_station | {"id": str(station_id)}, {}]
        return rng.choice([base_station] * 60 + edge_cases + _NON_OBJECT_VALUES)

    snapshots = []
    for feed in ("north", "North"):
        fetched_at = datetime(2024, 10, 31, 5, 45)
        for _ in range(30):
            fetched_at += timedelta(seconds=rng.choice([0, 60, 60, 60, 90, 91]))
            body = json.dumps(
                {
                    "stations": [
                        make_station(fetched_at, station_id)
                        for station_id in _STATIONS[:6]
                    ]
                }
            )
            snapshots.append(
                (
                    feed,
                    fetched_at,
                    rng.choice([body] * 50 + _make_malformed_bodies("stations")),
                )
            )
    snapshots += [
        ("south", datetime(2024, 10, 29, 23, 55) + step * MINUTE, body)
        for step, body in enumerate(_make_malformed_bodies("stations") * 2)
    ]
    snapshots.append(("south", datetime(2024, 11, 2), '{"stations": []}'))
    return [(snapshot_id, *snapshot) for snapshot_id, snapshot in enumerate(snapshots)]


def _make_catalogs(rng: random.Random) -> list:
    def make_feature(station_index: int, station: int) -> object:
        longitude, latitude = _place(rng, station_index)
        base_feature = {
            "id": rng.choice([station] * 6 + [str(station), f"0{station}", None]),
            "geometry": {"coordinates": [longitude, latitude, 3]},
        }
        coord_variants = (
            None,
            [],
            [25.0, 61.0],
            "25,61,0",
            {},
            [25.5, 62, 0.0, 9.0],
            ["25", 61.0, None],
        )
        edge_cases = [
            base_feature | {"geometry": value}
            for value in (
                None,
                {},
                [],
                "x",
                *({"coordinates": value} for value in coord_variants),
            )
        ]
        return rng.choice(
            [base_feature] * 40
            + edge_cases
            + [{"id": station}, {}]
            + _NON_OBJECT_VALUES
        )

    def make_catalog() -> str:
        return json.dumps(
            {
                "features": [
                    make_feature(*entry)
                    for entry in rng.choices(list(enumerate(_STATIONS[:6])), k=9)
                ]
            }
        )

    bodies = [make_catalog() for _ in range(24)] + _make_malformed_bodies("features")
    rng.shuffle(bodies)
    return [
        (
            catalog_id,
            rng.choice(["north", "south"]),
            datetime(2024, 10, 30) + rng.randrange(6) * 400 * MINUTE,
            body,
        )
        for catalog_id, body in enumerate(bodies)
    ]
