"""Connected components for graphs of arbitrary diameter."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from roadflow.session import stash

EDGES_PER_TASK = 200_000

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member node.

    Edges are given as string or numeric columns ``a`` and ``b``. Each iteration finds the local
    components of every partition and contracts each to a single node. Representatives are chosen by
    hash, so even a long path shrinks by a constant factor per iteration (Bögeholz, Brand and Todor,
    'In-database connected component analysis', 2020). A task holds at most about ``edges_per_task`` edges.
    """
    edges = stash(edges.select("a", "b"))
    edge_count = edges.count()
    mappings = []
    while edge_count > edges_per_task:
        iteration = len(mappings)
        local_labels = stash(
            _label_components_per_partition(
                edges, math.ceil(edge_count / edges_per_task), iteration
            )
        )
        mapping = local_labels.groupBy("node").agg(
            F.min(struct("priority", "component")).component.alias("component")
        )
        mappings.append(mapping)
        contracted = (
            local_labels.select("node", col("component").alias("other"))
            .join(mapping.toDF("node", "a"), "node")
            .join(mapping.toDF("other", "b"), "other")
            .filter("a != b")
            .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
            .distinct()
        )
        edges = stash(contracted)
        edge_count = edges.count()

    labels = _label_components_per_partition(edges, 1, len(mappings)).select(
        "node", "component"
    )
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def merge_local_components(
    a: np.ndarray, b: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Run union-find over edges ``a``-``b``; ``roots`` maps each node index to the smallest in its component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_components_per_partition(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Label each node with the lowest-priority node reachable from it within the same partition."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.concatenate(
            [table["a_priority"].to_numpy(), table["b_priority"].to_numpy()]
        )
        priority_order = np.argsort(priority)
        a, b = np.split(np.argsort(priority_order)[codes], 2)
        roots = merge_local_components(a, b, np.arange(len(priority)))
        nodes = endpoints.dictionary.take(priority_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(roots),
                "priority": priority[priority_order][roots],
            }
        )

    prioritized = edges.withColumns(
        {f"{endpoint}_priority": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return prioritized.repartition(num_partitions, "a", "b").mapInArrow(
        label_partition, f"node {node_type}, component {node_type}, priority bigint"
    )
