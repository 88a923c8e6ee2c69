import random

import numpy as np
import pytest
import xxhash

from roadflow.llm import bk_trees
from roadflow.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    drop_null_ids,
    make_edge_case_documents,
    make_random_text,
    to_sorted_tuples,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(rows, radius=4):
    """Label each (ID, unsigned fingerprint) pair with the smallest ID in its connected component."""
    clusters = []
    for doc_id, bits in rows:
        matches = [
            group
            for group in clusters
            if any((bits ^ other).bit_count() <= radius for _, other in group)
        ]
        clusters = [group for group in clusters if group not in matches] + [
            sum(matches, [(doc_id, bits)])
        ]
    return [
        (doc_id, bits, min(group)[0]) for group in clusters for doc_id, bits in group
    ]


def make_similar_fingerprints(seed, count):
    """Generate unsigned fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 3, 4, 4, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def documents():
    text = make_random_text(1, 600)
    near_duplicates = [
        (100 + n, text.replace(split_words(text)[n], "changed")) for n in range(20)
    ]
    return [
        *make_edge_case_documents(),
        *near_duplicates,
        (200, text.upper()),
        (201, "É a"),
        (202, "é A"),
        (203, "a b c d e"),
    ]


def test_clusters_match_all_pairs_reference(corpus):
    expected = reference_clusters(
        [(doc_id, fingerprint(text)) for doc_id, text, *_ in drop_null_ids(documents())]
    )
    assert (200, fingerprint(make_random_text(1, 600)), 100) in expected
    actual = to_sorted_tuples(cluster_near_duplicates(corpus(documents())))
    assert actual == sorted(
        ((doc_id, f"{bits:016x}", cluster_id) for doc_id, bits, cluster_id in expected),
        key=repr,
    )

    deduplicated_df = drop_near_duplicates(corpus(documents()))
    assert deduplicated_df.columns == corpus([]).columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {cluster_id for *_, cluster_id in expected}
    )


@pytest.mark.parametrize(
    ("shard_size", "broadcast_nodes"), [(256, 0), (8, 10**6), (8, 0)]
)
def test_clustering_preserves_connectivity_in_skewed_buckets(
    corpus, shard_size, broadcast_nodes
):
    rows = list(enumerate(make_similar_fingerprints(1, 500)))
    input_df = corpus(
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in rows],
        "doc_id bigint, value bigint",
    )
    clusters_df = cluster_fingerprints(
        input_df.selectExpr("doc_id", "value AS bits"), 4, shard_size, broadcast_nodes
    )
    assert to_sorted_tuples(clusters_df) == sorted(
        (
            (n, to_signed_int64(bits), cluster_id)
            for n, bits, cluster_id in reference_clusters(rows)
        ),
        key=repr,
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**9, 10**11])
def test_similar_fingerprints_share_a_bucket_for_any_corpus_size(count):
    rng = random.Random(count)
    masks = bucket_masks(count, 4)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) <= 128


def test_bk_tree_search_matches_full_scan_with_fewer_comparisons(monkeypatch):
    nodes = np.array(
        [to_signed_int64(bits) for bits in set(make_similar_fingerprints(2, 900))]
    )
    bounds = np.array([0, 1, 300, len(nodes)])
    tree_ids = np.arange(len(nodes)) % 3
    parents = bk_trees.build_trees(nodes, bounds)
    within_radius = bk_trees.distance(nodes[:, None], nodes[None, :]) <= 4
    in_tree = tree_ids[:, None] == np.repeat(np.arange(3), np.diff(bounds))
    comparison_counts = []
    original_distance = bk_trees.distance
    monkeypatch.setattr(
        bk_trees,
        "distance",
        lambda a, b: comparison_counts.append(len(a)) or original_distance(a, b),
    )
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 1000)
    matches = [
        pair
        for batch in bk_trees.search(nodes, parents, bounds, nodes, tree_ids, 4)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & in_tree), strict=True)
    )
    assert sum(comparison_counts) < in_tree.sum() / 2


def test_empty_corpus_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []
