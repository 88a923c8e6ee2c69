"""Burkhard-Keller trees (BK-trees) of 64-bit fingerprints, stored as flat arrays and built and searched in batches."""

from collections.abc import Iterator

import numpy as np

from roadflow.llm.words import concat_ranges, run_bounds

_VISITS_AT_ONCE = 250_000


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each node's parent index within its tree, where ``offsets`` split distinct fingerprints into trees.

    A tree's first node is its root, with parent -1. Among nodes at the same distance from a parent, the first
    becomes its child and the rest go into that child's subtree. All trees are built together, level by level.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(nodes)))
    while len(pending):
        edge_keys = _edge_key(
            parents[pending], distance(nodes[pending], nodes[parents[pending]])
        )
        order = np.argsort(edge_keys, kind="stable")
        pending = pending[order]
        run_offsets = run_bounds(edge_keys[order])
        children = np.repeat(pending[run_offsets[:-1]], np.diff(run_offsets))
        should_descend = pending != children
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return np.where(roots == np.arange(len(nodes)), -1, parents - roots)


def search(
    nodes: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    trees: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, node indices), matching each query to its tree's nodes within ``radius``.

    From a node at distance ``d``, only the edges from ``d - radius`` to ``d + radius`` are followed. By
    the triangle inequality, no other subtree can contain a match.
    """
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(offsets[:-1], np.diff(offsets)))[children]
    edge_keys = _edge_key(parent_idx, distance(nodes[children], nodes[parent_idx]))
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]
    stack = [(np.arange(len(queries)), offsets[trees])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_AT_ONCE:
            stack += zip(
                np.array_split(query_idx, 2), np.array_split(node_idx, 2), strict=True
            )
            continue
        distances = distance(queries[query_idx], nodes[node_idx])
        yield query_idx[distances <= radius], node_idx[distances <= radius]
        starts = np.searchsorted(
            edge_keys, _edge_key(node_idx, np.maximum(distances - radius, 0))
        )
        counts = (
            np.searchsorted(
                edge_keys,
                _edge_key(node_idx, np.minimum(distances + radius, 64)),
                "right",
            )
            - starts
        )
        if counts.any():
            stack.append(
                (np.repeat(query_idx, counts), children[concat_ranges(starts, counts)])
            )


def _edge_key(parent: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parent * 65 + distances
