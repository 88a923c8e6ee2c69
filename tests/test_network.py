"""Tests for spatial searches and flood fills against brute-force Python reference implementations."""

import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from roadflow.functions.geo import site
from roadflow.operators import network, proximity
from roadflow.operators.components import connected_components
from roadflow.plans import network as queries
from roadflow.plans.dataset import Dataset
from roadflow.plans.shared_sql import JAMMED, POSITIONS, WINDOWS
from roadflow.schemas import STORED_STATION, STORED_WINDOW
from tests.comparing import (
    assert_rows,
    assert_same_table,
    utc_time,
    run_sql,
    get_sql_statements,
    to_sorted_tuples,
)
from tests.datasets import MINUTE, offset_east, window


def haversine_km(a: tuple, b: tuple) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b[i] - a[i]) / 2) for i in (1, 0)
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                sin_half_dlat**2
                + math.cos(math.radians(a[1]))
                * math.cos(math.radians(b[1]))
                * sin_half_dlon**2
            )
        )
    )


def find_neighbours(places: dict) -> dict:
    return {
        a: [b for b in places if a != b and haversine_km(places[a], places[b]) <= 1]
        for a in places
    }


def groups(nodes, get_adjacent) -> list[set]:
    components, unvisited = [], set(nodes)
    while unvisited:
        frontier = {unvisited.pop()}
        components.append(set(frontier))
        while frontier:
            frontier = {
                neighbour
                for node in frontier
                for neighbour in get_adjacent(node)
                if neighbour in unvisited
            }
            unvisited -= frontier
            components[-1] |= frontier
    return components


def positions(data_dir: str) -> dict:
    return {
        station_id: (x, y)
        for station_id, x, y, _ in to_sorted_tuples(
            run_sql(f"WITH {POSITIONS} SELECT * FROM positions", data_dir)
        )
    }


@pytest.fixture(scope="module")
def places() -> dict:
    """Return coordinates for scattered stations and for dense clusters at three scales.

    One pair of clusters is just within the neighbour radius and another is just outside it.
    """
    rng = random.Random(2)

    def make_cluster(centre, spread, count):
        return [
            (
                centre[0] + rng.uniform(-spread, spread),
                centre[1] + rng.uniform(-spread, spread),
            )
            for _ in range(count)
        ]

    points = (
        make_cluster((25.0, 60.0), 0.1, 80)
        + make_cluster((25.0, 60.0), 1e-7, 20)
        + [(25.0, 60.0)] * 10
        + make_cluster((180.0, 0.0), 0.01, 12)
    )
    for latitude, distance in ((10.0, 1.19), (20.0, 1.22)):
        points += make_cluster((5.0, latitude), 0.001, 150) + make_cluster(
            offset_east(5.0, latitude, distance), 0.001, 150
        )
    return {
        str(index): ((x + 180) % 360 - 180, y) for index, (x, y) in enumerate(points)
    }


@pytest.fixture
def stations(frame, places):
    return frame(
        [
            (index, utc_time("00:00"), station_id, *coords, 0.0)
            for index, (station_id, coords) in enumerate(places.items())
        ],
        STORED_STATION,
    )


def test_nearest_neighbours_are_exact_at_any_density(stations, places):
    expected = []
    for station_id, coords in places.items():
        nearest = sorted(
            (haversine_km(coords, places[other_id]), other_id)
            for other_id in places
            if other_id != station_id
        )[:3]
        expected += [
            (station_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, 1)
            if distance <= 2
        ]
    assert_rows(
        proximity.find_nearest_neighbours(stations.withColumn("site", site()), 3, 2.0),
        expected,
    )


def test_site_pairs_are_complete_when_cells_are_sharded(monkeypatch, stations, places):
    monkeypatch.setattr(proximity, "_SITES_PER_SHARD", 16)
    pairs_df = (
        proximity.find_site_pairs(stations.withColumn("site", site()), 1.0)
        .select("site.*", "other_site.*")
        .toDF("a", "b", "c", "d")
    )
    assert sorted(to_sorted_tuples(pairs_df)) == sorted(
        (*a, *b)
        for a, b in itertools.product(set(places.values()), repeat=2)
        if haversine_km(a, b) <= 1
    )


def test_dense_clusters_are_connected_without_all_pairs_edges(stations, places):
    corridors = groups(places, find_neighbours(places).get)
    assert sorted(len(members) for members in corridors if len(members) >= 150) == [
        150,
        150,
        300,
    ]
    assert_rows(
        network.find_corridors(stations),
        [
            (station_id, min(members), len(members))
            for members in corridors
            for station_id in members
        ],
    )
    edges_df = proximity.build_proximity_edges(
        stations.select(stations.station_id.alias("node"), site().alias("site")), 1.0
    )
    assert edges_df.count() < 2 * len(places)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_random_edges(frame, edges_per_task):
    rng = random.Random(4)
    edges = (
        [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(400)]
        + [("hub", f"spoke{i}") for i in range(200)]
        + [("loop", "loop")]
    )
    edges += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(170)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_tuples(
        connected_components(frame(edges, "a string, b string"), edges_per_task)
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups(adjacency, adjacency.get))
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_jam_clusters(spark, dataset):
    jams = to_sorted_tuples(
        run_sql(
            f"WITH {WINDOWS} SELECT window_start, station_id, avg_speed FROM windows WHERE {JAMMED}",
            dataset,
        )
    )
    speeds = {(start, str(station_id)): speed for start, station_id, speed in jams}
    neighbours = find_neighbours(positions(dataset))

    def get_adjacent(node):
        start, station_id = node
        return [
            (start - MINUTE, station_id),
            (start + MINUTE, station_id),
            *((start, other_id) for other_id in neighbours.get(station_id, [])),
        ]

    expected = []
    for event in groups(speeds, get_adjacent):
        started_at, origin = min(
            (start, int(station_id)) for start, station_id in event
        )
        station_ids = {station_id for _, station_id in event}
        expected.append(
            (
                origin,
                started_at,
                max(event)[0] + 5 * MINUTE,
                len(station_ids),
                len(event),
                min(map(speeds.get, event)),
            )
        )
    assert_rows(queries.jam_clusters(spark, dataset), expected)
    data = Dataset(spark, dataset)
    assert_rows(
        network.find_jam_clusters(data.windows(), data.stations(), edges_per_task=8),
        expected,
    )


def test_corridors_match_sql_when_graph_spans_multiple_tasks(spark, awkward):
    data = Dataset(spark, awkward)
    for query_name, result_df in (
        ("road_corridors", network.find_corridors(data.stations(), edges_per_task=4)),
        (
            "corridor_congestion",
            network.corridor_congestion(
                data.windows(), data.stations(), edges_per_task=4
            ),
        ),
    ):
        assert_same_table(result_df, run_sql(get_sql_statements()[query_name], awkward))


def test_free_flow_speed_uses_all_station_windows(frame):
    stations_df = frame(
        [
            (0, utc_time("00:00"), str(n), *offset_east(25.0, 60.0, n / 2), 0.0)
            for n in (1, 2)
        ],
        STORED_STATION,
    )
    speeds = {1: [20.0, 80.0, 80.0, 80.0, 80.0, 40.0], 2: [2.0, 40.0]}
    windows = [
        window(
            0,
            station_id,
            utc_time("12:00") + minute * MINUTE,
            speed,
            "Full stop" if speed < 5 else "Not congested",
        )
        for station_id, series in speeds.items()
        for minute, speed in enumerate(series)
    ]
    assert_rows(
        network.corridor_congestion(frame(windows, STORED_WINDOW), stations_df),
        [
            ("1", utc_time("12:00"), 2, 1, 2.0, (1 / 20 + 1 / 5) / (1 / 80 + 1 / 40)),
            ("1", utc_time("12:05"), 1, 0, 40.0, 2.0),
        ],
    )


def test_jam_clusters_match_reference_for_dense_stations(frame, stations, places):
    jammed_by_minute = {
        minute: [
            station_id for station_id in places if int(station_id) % (minute + 1) == 0
        ]
        for minute in (0, 2, 6)
    }
    rows = [
        window(0, int(station_id), utc_time("12:00") + m * MINUTE, 3.0, "Full stop")
        for m in jammed_by_minute
        for station_id in jammed_by_minute[m]
    ]
    expected = []
    for minute, station_ids in jammed_by_minute.items():
        neighbours = find_neighbours(
            {station_id: places[station_id] for station_id in station_ids}
        )
        expected += [
            (utc_time("12:00") + minute * MINUTE, len(event))
            for event in groups(station_ids, neighbours.get)
        ]
    assert_rows(
        network.find_jam_clusters(frame(rows, STORED_WINDOW), stations).select(
            "started_at", "stations"
        ),
        expected,
    )


def test_jammed_minutes_and_component_labels_are_never_broadcast(
    monkeypatch, capsys, frame, stations, places
):
    for func_name in ("stash", "materialize"):
        original = getattr(proximity, func_name)
        monkeypatch.setattr(
            proximity,
            func_name,
            lambda df, original=original: df.explain("formatted") or original(df),
        )
    monkeypatch.setattr(
        network,
        "connected_components",
        lambda df, n: df.explain("formatted") or connected_components(df, n),
    )
    rows = [
        window(0, int(station_id), utc_time("12:00") + m * MINUTE, 3.0, "Full stop")
        for station_id in places
        for m in (0, 1)
    ]
    network.find_jam_clusters(frame(rows, STORED_WINDOW), stations).explain("formatted")
    broadcast_inputs = re.findall(
        r"^\(\d+\) BroadcastExchange\nInput \[\d+\]: (.*)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert broadcast_inputs
    assert not [
        columns
        for columns in broadcast_inputs
        if re.search("minute|component|first|second", columns)
    ]


def test_raises_when_subdivision_limit_is_exceeded(monkeypatch, stations):
    monkeypatch.setattr(proximity, "_MAX_HALVINGS", 1)
    with pytest.raises(RuntimeError, match="halvings"):
        network.find_corridors(stations)


def test_colocated_stations_are_paired_across_shards(monkeypatch, frame):
    monkeypatch.setattr(proximity, "_SITES_PER_SHARD", 2)
    stations_df = frame(
        [(0, utc_time("00:00"), str(n), 0.0, 0.0, 0.0) for n in range(9)],
        STORED_STATION,
    )
    rows = [
        window(0, n, utc_time("12:00") + (2 * n + step) * MINUTE, 3.0, state)
        for n in range(9)
        for step, state in enumerate(["Not congested", "Full stop"])
    ]
    propagated_by_pair = {
        (a, b): 0 < b - a <= 5 for a, b in itertools.permutations(range(9), 2)
    }
    assert_rows(
        network.measure_jam_propagation(frame(rows, STORED_WINDOW), stations_df),
        [
            (a, b, 1, int(propagated), 2.0 * (b - a) if propagated else None)
            for (a, b), propagated in propagated_by_pair.items()
        ],
    )


def test_jams_connect_only_through_simultaneously_jammed_stations(frame):
    """On each road, station 1 is a neighbour of both 0 and 2, but is never jammed at the same time as 2."""
    windows, stations = [], []
    for road in range(12):
        for position, (offset_km, minutes) in enumerate(
            [(0, range(6)), (0.15, range(2)), (1.1, range(4, 6))]
        ):
            station_id = 3 * road + position
            stations.append(
                (
                    0,
                    utc_time("00:00"),
                    str(station_id),
                    *offset_east(25.0, 50.0 + road, offset_km),
                    0.0,
                )
            )
            windows += [
                window(
                    0, station_id, utc_time("12:00") + minute * MINUTE, 3.0, "Full stop"
                )
                for minute in minutes
            ]
    events_df = network.find_jam_clusters(
        frame(windows, STORED_WINDOW), frame(stations, STORED_STATION)
    )
    assert_rows(events_df.select("stations", "windows"), [(2, 8), (1, 2)] * 12)


def reference_flood_fill(observations: list[tuple], places: dict) -> list[tuple]:
    neighbours = find_neighbours(places)
    speeds_by_start = defaultdict(dict)
    imputed_rows = []
    for start, observed_id, speed in observations:
        if start.minute % 5 == 0:
            speeds_by_start[start][str(observed_id)] = speed
    for start, known_speeds in speeds_by_start.items():
        for hops in itertools.count(1):
            neighbour_speeds = {
                station_id: [
                    known_speeds[other_id]
                    for other_id in neighbours[station_id]
                    if other_id in known_speeds
                ]
                for station_id in places
                if station_id not in known_speeds
            }
            estimates = {
                station_id: sum(speeds) / len(speeds)
                for station_id, speeds in neighbour_speeds.items()
                if speeds
            }
            if not estimates:
                break
            imputed_rows += [
                (start, station_id, speed, hops)
                for station_id, speed in estimates.items()
            ]
            known_speeds |= estimates
    return imputed_rows


def test_imputed_speeds_match_reference(spark, dataset):
    observations = to_sorted_tuples(
        run_sql(
            f"WITH {WINDOWS} SELECT window_start, station_id, avg_speed FROM windows",
            dataset,
        )
    )
    assert_rows(
        queries.silent_station_estimates(spark, dataset),
        reference_flood_fill(observations, positions(dataset)),
    )


def test_imputation_weights_colocated_stations_individually(frame):
    offsets_km = [0, 0, 0, 0.6, 0.6, 0.6, 0.9, 1.5, 1.5, 2.4, 3.3, 4.2, 9]
    places = {
        str(index): offset_east(25.0, 60.0, offset_km)
        for index, offset_km in enumerate(offsets_km)
    }
    observations = [
        (utc_time("12:00"), 0, 10.0),
        (utc_time("12:00"), 1, 20.0),
        (utc_time("12:00"), 3, 60.0),
        (utc_time("12:01"), 0, 5.0),
        (utc_time("12:05"), 11, 7.0),
    ]
    windows_df = frame(
        [
            window(0, station_id, start, speed)
            for start, station_id, speed in observations
        ],
        STORED_WINDOW,
    )
    stations_df = frame(
        [
            (0, utc_time("00:00"), station_id, *coords, 0.0)
            for station_id, coords in places.items()
        ],
        STORED_STATION,
    )
    assert_rows(
        network.impute_missing_speeds(windows_df, stations_df),
        reference_flood_fill(observations, places),
    )


def test_imputation_advances_multiple_hops_per_iteration(monkeypatch, frame):
    iterations = []
    original_is_empty = type(frame([], STORED_WINDOW)).isEmpty
    monkeypatch.setattr(
        type(frame([], STORED_WINDOW)),
        "isEmpty",
        lambda df: iterations.append(1) or original_is_empty(df),
    )
    stations_df = frame(
        [
            (0, utc_time("00:00"), str(n), *offset_east(25.0, 60.0, 0.9 * n), 0.0)
            for n in range(21)
        ],
        STORED_STATION,
    )
    estimates_df = network.impute_missing_speeds(
        frame([window(0, 0, utc_time("12:00"), 30.0)], STORED_WINDOW), stations_df
    )
    assert_rows(
        estimates_df, [(utc_time("12:00"), str(n), 30.0, n) for n in range(1, 21)]
    )
    assert len(iterations) == 5
