"""Exact top-k search by inner product, with the no-random-access algorithm.

Candidates are partitioned into shards of bounded size, one per task. Each task builds its ``SortedLists`` once
and runs all queries against them. Exact scores are computed only for a shard's top candidates, and the results
of all shards are merged per query.

The more a few components dominate the scores, the earlier a search terminates. The cost still grows with queries
times candidates, as it does for any exact high-dimensional search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from roadflow.llm.sorted_lists import SortedLists, cast_integers
from roadflow.llm.words import concat_ranges
from roadflow.session import stash

COMPONENTS_PER_SHARD = 1 << 20

_QUERIES_PER_BATCH = 128
_EXACT_FLOAT_LIMIT = 2**52
# Vectors with a larger component are searched separately, so they don't force slow big-integer math on the rest.
_MAGNITUDE_THRESHOLD = 2**14
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "overflow": pa.int64(),
        "score": pa.int64(),
        "depth": pa.float64(),
    }
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, which represents it exactly at any magnitude."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflows = _is_finite(x) & ~_is_finite(scaled)
        floored = when(F.abs(scaled) < _EXACT_FLOAT_LIMIT, floor(scaled).cast("double"))
        return floored.when(
            overflows, raise_error("a scaled component fits no double")
        ).otherwise(scaled)

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates for each query, breaking ties by the smaller id.

    Both inputs have ``vec_id`` and an integer-valued ``vector``, typed as integers in both or as doubles in both.
    A query never matches the candidate with the same id. Shorter vectors are treated as zero-padded. Rows with a
    null or non-finite id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Scores are exact at any magnitude, and an error is raised if a returned score overflows a long.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``, and ``depth``, the fraction of the
    shard's sorted lists that was scanned. ``components_per_shard`` limits task memory and does not affect the matches.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = stash(_clean_vectors(queries))
    candidates = stash(_clean_vectors(candidates))
    count, dimensions = candidates.agg(
        F.count("*"), greatest(F.max(array_size("vector")), lit(1))
    ).first()
    num_shards = max(math.ceil(count * dimensions / components_per_shard), 1)
    sharded_candidates = candidates.select(
        "*", lit(False).alias("asks"), pmod(F.hash("vec_id"), num_shards).alias("shard")
    )
    replicated_queries = queries.select(
        "*", lit(True), explode(sequence(lit(0), lit(num_shards - 1)))
    )
    shard_results = (
        sharded_candidates.union(replicated_queries)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("asks", "vec_id")
        .mapInArrow(
            lambda batches: _search_shard(batches, dimensions, k),
            from_arrow_schema(_TOP_K_SCHEMA),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error("a score does not fit a long")
    )
    top_matches = shard_results.withColumn("rank", rank).filter(col("rank") <= k)
    return top_matches.select(
        "query_id", "rank", "vec_id", score.alias("score"), "depth"
    )


def _is_finite(x: Column) -> Column:
    return coalesce(F.abs(x.cast("double")) < math.inf, lit(False))


def _clean_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "bigint"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    vectors = df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", _is_finite)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class _Vectors:
    """A matrix of row vectors aligned with ``ids``. ``reach`` is an exclusive upper bound on component magnitude."""

    ids: np.ndarray
    rows: np.ndarray
    reach: int


def _split_by_magnitude(
    table: pa.Table | pa.RecordBatch, dimensions: int
) -> Iterator[_Vectors]:
    """Yield low- and high-magnitude vectors separately, truncated to ``dimensions``, the maximum candidate length."""
    vectors = pc.list_slice(table["vector"], 0, dimensions)
    components = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if (components % 1).any():
        raise ValueError("components must be whole numbers")
    matrix = np.zeros((len(table), dimensions), components.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(table)) * dimensions, lengths)
    ] = components
    max_abs = np.abs(matrix.astype(np.float64)).max(axis=1)
    for mask in (max_abs < _MAGNITUDE_THRESHOLD, max_abs >= _MAGNITUDE_THRESHOLD):
        if mask.any():
            yield _Vectors(
                table["vec_id"].to_numpy()[mask],
                matrix[mask],
                int(max_abs[mask].max()) + 1,
            )


def _search_shard(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer and index a shard's candidates, which are sorted first, then stream the queries against them."""
    candidate_batches, shard_indexes = [], None
    for batch in batches:
        query_batch = batch.filter(batch["asks"])
        if len(query_batch) < len(batch):
            candidate_batches.append(batch[: len(batch) - len(query_batch)])
        if shard_indexes is None and len(query_batch):
            groups = (
                _split_by_magnitude(
                    pa.Table.from_batches(candidate_batches), dimensions
                )
                if candidate_batches
                else ()
            )
            shard_indexes = [
                (candidates, SortedLists.of(candidates.rows)) for candidates in groups
            ]
        for start in range(0, len(query_batch), _QUERIES_PER_BATCH):
            for queries in _split_by_magnitude(
                query_batch[start : start + _QUERIES_PER_BATCH], dimensions
            ):
                yield from (
                    _select_top_k(queries, candidates, index, k)
                    for candidates, index in shard_indexes
                )


def _select_top_k(
    queries: _Vectors, candidates: _Vectors, index: SortedLists, k: int
) -> pa.RecordBatch:
    # Floats are much faster than Python integers, and exact as long as all score bounds stay below the limit.
    dtype = (
        np.float64
        if 4 * candidates.rows.size * queries.reach * candidates.reach
        < _EXACT_FLOAT_LIMIT
        else object
    )
    query_matrix = cast_integers(queries.rows, dtype)
    # Fetch one extra candidate in case a query matches itself.
    top_idx, depth = index.best(query_matrix, min(k + 1, len(candidates.ids)))
    query_idx, match_idx = np.nonzero(candidates.ids[top_idx] != queries.ids[:, None])
    candidate_idx = top_idx[query_idx, match_idx]
    exact_scores = cast_integers(
        (
            query_matrix[query_idx]
            * cast_integers(candidates.rows[candidate_idx], dtype)
        ).sum(axis=1),
        object,
    )
    clipped_scores = exact_scores.clip(-(2**63), 2**63 - 1)
    overflow = np.sign(exact_scores - clipped_scores).astype(np.int64)
    scores = clipped_scores.astype(np.int64)
    return pa.record_batch(
        [
            queries.ids[query_idx],
            candidates.ids[candidate_idx],
            overflow,
            scores,
            depth[query_idx],
        ],
        _TOP_K_SCHEMA,
    )
