"""A trie over conversation turns, used to find shared prefixes that training only needs to encode once.

It is built as a burst trie (Heinz, Zobel and Williams, 2002). All conversations start in one container. A
container with too many turns bursts: its root becomes a head (an upper-level node of the trie), and its suffixes
are split into one container per next turn. The remaining containers are hash-partitioned into shards, then sorted
and scanned to build their nodes. Heads can have any number of members, so they are computed by aggregation
instead. As a result, no common prefix, heavily duplicated conversation or very long conversation has to fit in
a single task. Joins to heads broadcast the largest heads to avoid shuffling their members to one partition.

Turns are identified by 128-bit digests, so the trie is built without their text.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from roadflow.llm import words as w
from roadflow.llm.corpus import (
    compute_num_groups,
    skew_aware_left_join,
    text,
    with_prefix_sums,
)
from roadflow.session import stash

TURNS_PER_CONTAINER = 4096

_BROADCAST_HEADS = 100_000
_TURNS_PER_SHARD = 250_000
_TURNS_PER_STRETCH = 10_000
_HALVES = ("high", "low")
_NODE = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
    "turn_id",
]
_SWEPT = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved bigint, turn_id binary, parent binary, ending array<bigint>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, including the empty prefix.

    A node's members are the conversations that share its prefix.

    ``nodes`` has one row per node, keyed by its smallest member ``conv_id`` and its ``depth`` in turns:

    - ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    - ``turn_id``: the turn that leads to the node;
    - ``n_convs`` and ``n_children``: the number of members and child nodes;
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself;
    - ``saved``: the sum of ``(n_convs - 1) * size`` over the turns in its subtree.

    ``ends`` has one row per conversation: its ID as ``member``, and the ``conv_id`` and ``depth`` of its
    terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def nodes_with_texts(self, turns_df: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, given the turns the trie was built from."""
        texts_df = (
            _filled(turns_df)
            .select(_turn_id().alias("turn_id"), "role", "text")
            .distinct()
        )
        return self.nodes.join(texts_df, "turn_id", "left").select(
            *_NODE, "role", "text"
        )


def conversation_paths(turns_df: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, depth, turn_id, size)`` rows.

    Each conversation gets a row at depth 0 followed by one row per turn, ordered by ``turn`` (nulls first) with
    ties broken by role and text. Duplicate rows count as separate turns. A null role or text is treated as empty,
    rows with a null ``conv_id`` are dropped, and other columns are ignored. ``size`` is the text length in
    UTF-8 bytes.
    """
    normalized_df = _filled(turns_df)
    # Text is only needed as a tiebreaker between turns with the same turn number.
    ties_df = stash(
        normalized_df.groupBy("conv_id", "place").count().filter("count > 1")
    )
    hashed_df = normalized_df.join(ties_df, ["conv_id", "place"], "left").select(
        "conv_id",
        "place",
        when(col("count") > 1, struct("role", "text")).alias("wording"),
        struct(expr(f"place.turn div {_TURNS_PER_STRETCH}").alias("turns")).alias(
            "stretch"
        ),
        _turn_id().alias("turn_id"),
        octet_length("text").cast("long").alias("size"),
    )
    ranked_df = with_prefix_sums(
        stash(hashed_df), ["conv_id"], ["place", "wording"], before=lit(1)
    )
    depth = col("before") + 1
    is_turn = col("depth") > 0
    return ranked_df.withColumn(
        "depth", explode(sequence(when(depth > 1, depth).otherwise(0), depth))
    ).select(
        "conv_id",
        "depth",
        when(is_turn, col("turn_id")).alias("turn_id"),
        when(is_turn, col("size")).otherwise(0).alias("size"),
    )


def build_trie(
    paths_df: DataFrame, turns_per_container: int = TURNS_PER_CONTAINER
) -> PrefixTrie:
    """Build a trie from the output of ``conversation_paths``. ``size`` may also be a token count.

    A conversation with only its depth-0 row ends at the root. Empty input produces a trie with no root.
    A container bursts when it exceeds ``turns_per_container`` or the average number of turns per shard,
    whichever is smaller. This threshold does not affect the result.
    """
    if turns_per_container < 1:
        raise ValueError("a container must hold a turn")
    paths_df = stash(paths_df.select("conv_id", "depth", "turn_id", "size"))
    n_rows = paths_df.count()
    n_shards = compute_num_groups(paths_df, n_rows, _TURNS_PER_SHARD)
    visited_df = _burst_containers(
        paths_df, min(turns_per_container, n_rows // n_shards)
    )
    head_paths_df = visited_df.filter("is_head")

    roots_df = (
        visited_df.filter("NOT is_head")
        .groupBy("conv_id")
        .agg(F.min(struct("depth", "node", "parent")).alias("top"))
    )
    container_root = when(col("depth") == col("top.depth"), col("top"))
    suffixes_df = (
        paths_df.join(roots_df, "conv_id")
        .filter("depth >= top.depth")
        .select(
            *paths_df.columns,
            container_root["parent"].alias("parent"),
            pmod(xxhash64("top.node"), lit(n_shards)).cast("int").alias("shard"),
        )
    )
    lower_df = stash(
        suffixes_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard_nodes, _SWEPT)
    )

    heads_df = stash(
        head_paths_df.groupBy("node", "parent", "depth", "turn_id").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.max("size").alias("size"),
        )
    )
    terminal_df = head_paths_df.filter("depth = n_turns").select(
        "node", col("conv_id").alias("member")
    )
    head_ends_df = skew_aware_left_join(
        terminal_df, heads_df, "node", "n_convs", _BROADCAST_HEADS
    )
    container_ends_df = lower_df.select(
        "conv_id", "depth", explode("ending").alias("member")
    )
    upper_df = _build_upper_nodes(
        heads_df,
        lower_df.filter("parent IS NOT NULL").drop("parent_conv_id"),
        head_paths_df,
    )
    return PrefixTrie(
        lower_df.filter("parent IS NULL").select(*_NODE).union(upper_df.select(*_NODE)),
        container_ends_df.union(head_ends_df.select(*container_ends_df.columns)),
    )


def _filled(turns_df: DataFrame) -> DataFrame:
    # Wrap the turn number in a struct so that nulls sort first and joins on it are null-safe.
    return turns_df.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        struct(col("turn").cast("long").alias("turn")).alias("place"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text().alias("text"),
    )


def _turn_id() -> Column:
    return unhex(
        substring(
            sha2(concat_ws(":", octet_length("role"), "role", "text"), 256), 1, 32
        )
    )


def _burst_containers(paths_df: DataFrame, turns_per_container: int) -> DataFrame:
    """Traverse each conversation from the root until it ends or reaches a container that does not burst.

    Returns the visited rows of ``paths_df`` with the conversation's ``n_turns``, the ``node`` and ``parent``
    IDs, and an ``is_head`` flag. Each pass bursts four times as many levels as the previous one, so a long
    shared prefix takes few passes. Node IDs are derived from two prefix sums of (depth, turn) hashes, so
    segments of a conversation can be summed independently.
    """
    hashes = {
        half: xxhash64(lit(half), "depth", "turn_id").cast("decimal(20,0)")
        for half in _HALVES
    }
    parent_sums = {
        half: (col(half) + col(f"{half}_above")).cast("decimal(37,0)")
        for half in _HALVES
    }
    node_sums = {
        f"{half}_above": (parent_sums[half] + hashes[half]).cast("decimal(37,0)")
        for half in _HALVES
    }
    parent, node = (
        unhex(md5(concat_ws(":", *sums.values()))) for sums in (parent_sums, node_sums)
    )

    frontier_df = paths_df.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    frontier_df = frontier_df.withColumns(dict.fromkeys(node_sums, lit(0)))
    pass_dfs, min_depth, max_depth = [], 0, 1
    while not pass_dfs or not frontier_df.isEmpty():
        levels_df = paths_df.filter(col("depth").between(min_depth, max_depth)).join(
            frontier_df, "conv_id"
        )
        segmented_df = levels_df.withColumn(
            "stretch", expr(f"depth div {_TURNS_PER_STRETCH}")
        )
        # Repartition, or Spark would keep each conversation in the single partition the join put it in.
        sums_df = with_prefix_sums(
            segmented_df.repartition("conv_id", "stretch"),
            ["conv_id"],
            ["depth"],
            **hashes,
        )
        visited_df = stash(
            sums_df.withColumns({"parent": parent, "node": node} | node_sums).drop(
                "stretch", *_HALVES
            )
        )
        loads_df = visited_df.groupBy("node", "depth").agg(
            F.sum(col("n_turns") - col("depth") + 1).alias("load")
        )
        heads_df = stash(
            loads_df.filter(
                (col("load") > turns_per_container) | (col("depth") == 0)
            ).drop("depth")
        )
        joined_df = skew_aware_left_join(
            visited_df, heads_df, "node", "load", _BROADCAST_HEADS
        )
        pass_dfs.append(joined_df.withColumn("is_head", col("load").isNotNull()))
        frontier_df = pass_dfs[-1].filter(
            f"is_head AND depth = {max_depth} AND depth < n_turns"
        )
        frontier_df = frontier_df.select("conv_id", "n_turns", *node_sums)
        min_depth, max_depth = max_depth + 1, max_depth + 4 * (
            max_depth - min_depth + 1
        )
    return reduce(DataFrame.unionByName, pass_dfs)


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build the nodes of a shard's containers by sorting and scanning their suffixes.

    A turn starts a new node unless its suffix matches the previous suffix up to and including that turn. Nodes
    therefore appear in preorder, and each node's members and subtree are contiguous ranges.
    """
    (turns,) = (
        shard.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    offsets = w.run_bounds(turns["conv_id"].to_numpy())
    # Only the first turn of a suffix has a parent set, which separates containers under different heads.
    parent_codes, turn_codes = (
        turns[name].dictionary_encode("encode").indices.to_numpy()
        for name in ("parent", "turn_id")
    )
    symbols = parent_codes.astype(np.int64) * len(turns) + turn_codes
    order = pc.sort_indices(
        w.binary_array(symbols.view(np.uint8), offsets * symbols.itemsize)
    ).to_numpy()
    lengths = np.diff(offsets)[order]
    row_indices = w.concat_ranges(offsets[order], lengths)
    turns, symbols, offsets = (
        turns.take(row_indices),
        symbols[row_indices],
        w.offsets_of(lengths),
    )

    positions = np.arange(len(turns))
    suffix_ids = np.repeat(np.arange(len(lengths)), lengths)
    level = positions - offsets[suffix_ids]
    previous_length = np.r_[0, lengths][suffix_ids]
    is_mismatch = (level >= previous_length) | (
        symbols != symbols[positions - previous_length]
    )
    is_new_node = (
        np.maximum.accumulate(np.where(is_mismatch, positions, -1))
        >= offsets[suffix_ids]
    )
    node_offsets = w.offsets_of(is_new_node)
    first_rows = np.flatnonzero(is_new_node)
    by_level = np.argsort(level, kind="stable")
    node_ids = np.empty(len(turns), np.int64)
    node_ids[by_level] = node_offsets[
        by_level[np.maximum.accumulate(np.where(is_new_node[by_level], positions, 0))]
    ]

    conv_ids = turns["conv_id"].to_numpy()
    n_nodes = len(first_rows)
    n_convs = np.bincount(node_ids)
    min_conv_ids = conv_ids[first_rows]
    np.minimum.at(min_conv_ids, node_ids, conv_ids)
    is_container_root = level[first_rows] == 0
    parent_ids = node_ids[first_rows - 1]
    n_children = np.bincount(parent_ids[~is_container_root], minlength=n_nodes)
    subtree_ends = node_offsets[offsets[suffix_ids[first_rows] + n_convs]]
    node_metrics = n_children == 0, (n_convs - 1) * turns["size"].to_numpy()[first_rows]
    n_leaves, saved = (
        sums[subtree_ends] - sums[:-1] for sums in map(w.offsets_of, node_metrics)
    )
    last_rows = offsets[1:] - 1
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": turns["depth"].take(first_rows),
            "parent_conv_id": pa.array(
                min_conv_ids[parent_ids], mask=is_container_root
            ),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved": saved,
            "turn_id": turns["turn_id"].take(first_rows),
            "parent": turns["parent"].take(first_rows),
            "ending": w.list_array(
                conv_ids[last_rows],
                np.searchsorted(node_ids[last_rows], np.arange(n_nodes + 1)),
            ),
        }
    )


def _build_upper_nodes(
    heads_df: DataFrame, roots_df: DataFrame, head_paths_df: DataFrame
) -> DataFrame:
    """Compute subtree metrics for the heads, and join heads and container roots to their parents.

    The metrics of each head, and of each container as a whole, are attributed to its smallest member. A head's
    subtree total is then the sum of its members' contributions at its depth or deeper, regardless of how many
    levels the subtree has.
    """
    child_counts_df = (
        heads_df.select("parent")
        .union(roots_df.select("parent"))
        .groupBy(col("parent").alias("node"))
        .count()
    )
    head_counts_df = heads_df.join(child_counts_df, "node", "left").withColumn(
        "n_children", coalesce("count", lit(0))
    )
    metrics = {
        "n_leaves": (col("n_children") == 0).cast("long"),
        "saved": (col("n_convs") - 1) * col("size"),
    }
    metrics_df = (
        head_counts_df.withColumns(metrics)
        .select("conv_id", "depth", *metrics)
        .union(roots_df.select("conv_id", "depth", *metrics))
    )
    rollup_df = metrics_df.unionByName(
        head_paths_df.select("conv_id", "depth", "node"), allowMissingColumns=True
    )
    rollup_df = rollup_df.withColumn(
        "stretch", -expr(f"depth div {_TURNS_PER_STRETCH}")
    )
    sum_cols = {f"{name}_below": col(name) for name in metrics}
    subtree_totals_df = (
        with_prefix_sums(
            stash(rollup_df),
            ["conv_id"],
            [desc("depth"), asc_nulls_first("node")],
            **sum_cols,
        )
        .groupBy("node")
        .agg(*(F.sum(f"{name}_below").alias(name) for name in metrics))
    )
    parents_df = heads_df.select("node", "conv_id", "n_convs").toDF(
        "parent", "parent_conv_id", "parent_n_convs"
    )
    nodes_df = head_counts_df.join(subtree_totals_df, "node").unionByName(
        roots_df, allowMissingColumns=True
    )
    return skew_aware_left_join(
        nodes_df, parents_df, "parent", "parent_n_convs", _BROADCAST_HEADS
    )
