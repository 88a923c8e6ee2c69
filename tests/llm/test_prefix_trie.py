"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from roadflow.llm import prefix_trie
from roadflow.llm.prefix_trie import build_trie, conversation_paths
from roadflow.session import overridden
from tests.llm.samples import to_sorted_tuples

TURN = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
)


def in_order(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie(conversations: dict[int, tuple]) -> dict[tuple, tuple]:
    """Map each prefix to its NODE_COLUMNS values, followed by the IDs of the conversations that end there."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_bytes = defaultdict(int)
    for path in sorted(conv_ids_by_prefix, key=len, reverse=True):
        n_leaves[path] += not n_children[path]
        if path:
            saved_bytes[path] += (len(conv_ids_by_prefix[path]) - 1) * len(
                path[-1][1].encode()
            )
            n_children[path[:-1]] += 1
            n_leaves[path[:-1]] += n_leaves[path]
            saved_bytes[path[:-1]] += saved_bytes[path]
    return {
        path: (
            *(
                ids[0],
                len(path),
                conv_ids_by_prefix[path[:-1]][0] if path else None,
                len(ids),
            ),
            *(n_children[path], n_leaves[path], saved_bytes[path]),
            [conv_id for conv_id in ids if len(conversations[conv_id]) == len(path)],
        )
        for path, ids in conv_ids_by_prefix.items()
    }


def assert_trie(trie, conversations: dict[int, tuple]) -> None:
    nodes = reference_trie(conversations).values()
    assert to_sorted_tuples(trie.nodes, *NODE_COLUMNS) == sorted(
        (node[:-1] for node in nodes), key=repr
    )
    assert to_sorted_tuples(trie.ends) == sorted(
        ((*node[:2], conv_id) for node in nodes for conv_id in node[-1]), key=repr
    )


def make_edge_case_turns() -> list[tuple]:
    return [
        *[(1, 5, "user", "Größe 字"), (1, None, None, None), (1, -3, "user", "")],
        *[
            (2, 0, "", ""),
            (2, 1, "user", None),
            (2, 2**62, "user", "Größe 字"),
            (2, 2**62, "user", "Größe 字"),
        ],
        *[(-3, 7, "user", "b"), (-3, 7, "user", "a"), (-3, 7, "assistant", "z")],
        *[
            (4, 0, "assistant", "z"),
            (4, 1, "user", "a"),
            (4, 2, "user", "long " * 100_000),
        ],
        *[
            (5, 0, "a", "b:c"),
            (6, 0, "a:b", "c"),
            (2**62, None, None, None),
            (None, 0, "user", "a"),
        ],
    ]


def make_branching_turns(seed: int, n_conversations: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "user", "tool"]),
            rng.choice(["é", "é", "é", "no", "yes"]),
        )
        for conv_id in rng.sample(range(-500, 500), n_conversations)
        for turn in range(rng.randint(1, 7))
    ]


@pytest.mark.parametrize("turns_per_container", [1, 12, 100_000])
def test_trie_is_independent_of_burst_threshold(corpus, turns_per_container):
    rows = make_branching_turns(turns_per_container)
    assert_trie(
        build_trie(conversation_paths(corpus(rows, TURN)), turns_per_container),
        in_order(rows),
    )


def test_hot_prefix_does_not_skew_partitions_with_low_broadcast_limit(
    monkeypatch, spark, corpus
):
    monkeypatch.setattr(prefix_trie, "_BROADCAST_HEADS", 2)
    rows = make_branching_turns(0, 30) + [
        (conv_id, 0, "user", "same") for conv_id in range(1000, 1300)
    ]
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        trie = build_trie(conversation_paths(corpus(rows, TURN)), 12)
        assert_trie(trie, in_order(rows))
        assert (
            trie.ends.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 200
        )


def test_builds_nodes_and_texts_from_edge_case_turns(corpus):
    conflicting_columns = dict.fromkeys(
        ["depth", "place", "count", "node", "parent", "turn_id", "before"], lit("x")
    )
    turns = corpus(make_edge_case_turns(), TURN).withColumns(conflicting_columns)
    trie = build_trie(conversation_paths(turns), 3)
    assert_trie(trie, in_order(make_edge_case_turns()))
    nodes = reference_trie(in_order(make_edge_case_turns()))
    expected = [
        (*node[:2], *(path[-1] if path else (None, None)))
        for path, node in nodes.items()
    ]
    assert to_sorted_tuples(
        trie.nodes_with_texts(turns), "conv_id", "depth", "role", "text"
    ) == sorted(expected, key=repr)


def test_container_size_is_bounded_for_duplicates_snapshots_and_long_conversations(
    monkeypatch, corpus
):
    monkeypatch.setattr(prefix_trie, "_TURNS_PER_STRETCH", 16)
    duplicates = [
        (conv_id, turn, "user", "same") for conv_id in range(200) for turn in range(3)
    ]
    snapshots = [
        (1000 - length, turn, "user", str(turn))
        for length in range(1, 40)
        for turn in range(length)
    ]
    rows = (
        duplicates
        + snapshots
        + [(2000, turn, "user", str(turn)) for turn in range(160)]
    )
    paths = conversation_paths(corpus(rows, TURN))
    assert_trie(build_trie(paths, 20), in_order(rows))
    containers = (
        prefix_trie._burst_containers(paths, 20).filter("NOT is_head").groupBy("node")
    )
    assert (
        max(
            row.turns
            for row in containers.agg(
                expr("sum(n_turns - depth + 1) AS turns")
            ).collect()
        )
        == 20
    )


def test_conversations_without_turns_end_at_root(corpus):
    paths = conversation_paths(
        corpus([(conv_id, 0, "user", "hi") for conv_id in (1, 2, 3)], TURN)
    )
    assert_trie(
        build_trie(paths.filter("depth = 0 OR conv_id = 3")),
        {1: (), 2: (), 3: (("user", "hi"),)},
    )
    assert_trie(build_trie(paths.filter("depth = 0")), {1: (), 2: (), 3: ()})


def test_empty_input_produces_empty_trie(corpus):
    assert_trie(build_trie(conversation_paths(corpus([], TURN))), {})
