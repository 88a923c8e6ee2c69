"""Near-duplicate clustering with SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, then bucketed by enough combinations of their bit blocks that any two
within the Hamming radius share a bucket (Manku, Jain and Das Sarma, 'Detecting near-duplicates for web
crawling', 2007). Each bucket is split into shards of bounded size. Each shard builds a BK-tree and queries
it locally with its own fingerprints. When a bucket has multiple shards, its trees are broadcast to the
other shards if their total size is small enough, and shuffled otherwise. Tasks emit only the edges needed
to connect their local components, rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from roadflow.llm import bk_trees
from roadflow.llm import words as w
from roadflow.llm.corpus import broadcast_if_small, filter_documents_by_id, texts
from roadflow.operators.components import connected_components, merge_local_components
from roadflow.session import stash

SHARD_SIZE = 256
MAX_BROADCAST_NODES = 2_000_000

_SEED = 42
_BUCKET_SIZE = 64
_NODES_PER_BATCH = 100_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash fingerprint (``bits``) for each row.

    A-Z is lowercased and each shingle, including repeats, is hashed with XXH64 (seed 42). A bit is set if it is
    set in more than half the hashes. Text shorter than a shingle counts as one shingle; text with no words gives 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in w.split_text_batches(batches):
            words = w.Words.of(pc.ascii_lower(batch["text"]))
            n_shingles = np.where(
                words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
            )
            doc_idx, starts = np.repeat(
                np.arange(len(batch)), n_shingles
            ), w.concat_ranges(words.bounds[:-1], n_shingles)
            data, offsets = w.buffers(words.spaced)
            ends = (
                offsets[np.minimum(starts + shingle_words, words.bounds[1:][doc_idx])]
                - 1
            )
            shingles = map(
                data.tobytes().__getitem__,
                map(slice, memoryview(offsets[starts]), memoryview(ends)),
            )
            hashes = np.fromiter(
                (xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles),
                "<u8",
                len(starts),
            )
            bit_counts = [
                np.bincount(doc_idx * 256 + byte, minlength=len(batch) * 256).reshape(
                    -1, 256
                )
                @ _BITS_OF_BYTE
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
            bits = np.packbits(
                2 * np.hstack(bit_counts) > n_shingles[:, None],
                axis=1,
                bitorder="little",
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": bits.view("<i8").ravel()}
            )

    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return texts(documents).mapInArrow(
        fingerprint_batches, "doc_id bigint, bits bigint"
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    document id in the connected component. Empty texts are clustered like any others. Rows with duplicate
    ids are each clustered by their own text.
    """
    clusters = cluster_fingerprints(
        stash(compute_fingerprints(documents, shingle_words)), max_distance
    )
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row for the smallest document id in each cluster, preserving all columns."""
    clusters = cluster_near_duplicates(documents, shingle_words, max_distance)
    return filter_documents_by_id(
        documents, stash(clusters.filter("doc_id = component_id").select("doc_id"))
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    broadcast_limit: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``bits``.

    ``shard_size`` and ``broadcast_limit`` (in tree nodes) affect performance only, not the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    deduplicated = stash(
        fingerprints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_edges(deduplicated, max_distance, shard_size, broadcast_limit)
    members = deduplicated.join(
        connected_components(edges).toDF("bits", "component"), "bits", "left"
    )
    members = stash(members.withColumn("component", coalesce("component", "bits")))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    # Materialize so that Spark can split skewed partitions in the join below when a fingerprint is a hot key.
    labels = stash(
        members.join(component_ids, "component").select("bits", "component_id")
    )
    return fingerprints.join(labels, "bits").select("doc_id", "bits", "component_id")


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one mask.

    With ``radius + n`` blocks, at least ``n`` must match. ``n`` grows with the fingerprint count to keep buckets small.
    """
    key_bits = math.log2(max(n_fingerprints / _BUCKET_SIZE, 1))
    n_key_blocks = next(
        (n for n in range(1, 4) if 64 * n / (radius + n) >= key_bits), 4
    )
    bounds = [
        64 * block // (radius + n_key_blocks)
        for block in range(radius + n_key_blocks + 1)
    ]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(block_masks, n_key_blocks)
    ]


def _find_edges(
    fingerprints: DataFrame, radius: int, shard_size: int, broadcast_limit: int
) -> DataFrame:
    masks = bucket_masks(fingerprints.count(), radius)
    buckets = array(
        *(xxhash64(lit(mask), col("bits").bitwiseAND(mask)) for mask in masks)
    )
    entries = fingerprints.select("bits", explode(buckets).alias("bucket"))
    oversized_buckets = stash(
        entries.groupBy("bucket").count().filter(col("count") > shard_size)
    )
    shards = (
        entries.join(oversized_buckets, "bucket", "left")
        .withColumn("shards", coalesce(ceil(col("count") / shard_size), lit(1)))
        .groupBy(
            "bucket",
            "shards",
            pmod(xxhash64("bits", "bucket"), "shards").alias("shard"),
        )
        .agg(sort_array(collect_set("bits")).alias("nodes"))
        .filter("size(nodes) > 1 OR shards > 1")
    )
    trees = stash(
        shards.mapInArrow(
            _build_trees,
            "bucket long, shards long, shard long, nodes array<long>, parents array<long>",
        )
    )

    shared_trees = trees.filter("shard < shards - 1").select(
        "bucket", "shard", "nodes", "parents"
    )
    n_shared_nodes = oversized_buckets.agg(F.sum("count")).first()[0] or 0
    earlier_shard = explode(sequence(lit(0), col("shard") - 1))
    probes = trees.filter("shard > 0").select(
        "bucket", col("nodes").alias("probes"), earlier_shard.alias("shard")
    )
    cross_shard = probes.join(
        broadcast_if_small(shared_trees, n_shared_nodes, broadcast_limit),
        ["bucket", "shard"],
    )
    searches = trees.select(
        "nodes", "parents", col("nodes").alias("probes")
    ).unionByName(cross_shard.drop("bucket", "shard"))
    return searches.mapInArrow(
        lambda batches: _search_trees(batches, radius), "a bigint, b bigint"
    ).distinct()


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), w.offsets_of(
        pc.list_value_length(lists).to_numpy()
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, bounds = _flatten_lists(batch["nodes"])
        yield batch.append_column(
            "parents", w.list_array(bk_trees.build_trees(nodes, bounds), bounds)
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Query each row's tree with its probes and emit edges to the smallest fingerprint in each local component."""
    for input_batch in batches:
        for start, end in pairwise(
            w.run_bounds(
                _flatten_lists(input_batch["probes"])[1][:-1] // _NODES_PER_BATCH
            ).tolist()
        ):
            batch = input_batch[start:end]
            (nodes, bounds), (probes, probe_bounds) = _flatten_lists(
                batch["nodes"]
            ), _flatten_lists(batch["probes"])
            tree_idx = np.repeat(np.arange(len(batch)), np.diff(probe_bounds))
            values, codes = np.unique(np.r_[probes, nodes], return_inverse=True)
            roots = np.arange(len(values))
            for probe, node in bk_trees.search(
                nodes,
                _flatten_lists(batch["parents"])[0],
                bounds,
                probes,
                tree_idx,
                radius,
            ):
                roots = merge_local_components(
                    codes[probe], codes[len(probes) + node], roots
                )
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )
