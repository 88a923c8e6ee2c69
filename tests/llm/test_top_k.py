import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from roadflow.llm.sorted_lists import SortedLists, cast_integers
from roadflow.llm.top_k import quantize, top_k
from tests.llm.samples import to_sorted_tuples

VECTORS = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results, key=repr)


def search(corpus, queries, candidates, k, **options):
    result_df = top_k(
        corpus(queries, VECTORS), corpus(candidates, VECTORS), k, **options
    )
    return to_sorted_tuples(result_df, "query_id", "rank", "vec_id", "score")


@pytest.mark.parametrize("reach", [1, 100, 5 * 10**8])
def test_sharded_search_is_exact_with_ties_and_large_scores(corpus, reach):
    rng = random.Random(reach)
    vectors = [
        (n, [rng.randint(-reach, reach) for _ in range(6)]) for n in range(-20, 280)
    ]
    assert search(
        corpus, vectors[::2], vectors, 5, components_per_shard=700
    ) == reference_top_k(vectors[::2], vectors, 5)


def test_handles_nulls_duplicate_ids_and_mixed_dimensions(corpus):
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (3, []),
        (4, [0, 0, 7]),
        (5, [-1]),
        (8, [2**61 + 1, 0]),
    ]
    invalid_rows = [(2, [1, 2]), (5, [9, 9]), (6, None), (7, [1, None]), (None, [3, 3])]
    longer_queries = [(9, [1, 1, 1, 1])]
    actual = search(
        corpus,
        valid_rows + invalid_rows + longer_queries,
        valid_rows + invalid_rows,
        9,
        components_per_shard=3,
    )
    assert actual == reference_top_k(valid_rows + longer_queries, valid_rows, 9)


def test_long_overflow_raises_only_for_returned_scores(corpus):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [1e7, 0.0]),
        (3, [-1e30, 0.0]),
        (4, [1.0, 1e30]),
        (5, [math.nan]),
    ]
    vectors_df = corpus(rows, "vec_id bigint, x array<float>").select(
        "vec_id", quantize(col("x")).alias("vector")
    )
    result_df = top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 3, components_per_shard=4
    )
    assert to_sorted_tuples(result_df, "rank", "vec_id", "score") == [
        (1, 2, 655_360_000_000),
        (2, 4, 65_536),
        (3, 1, 32_768),
    ]
    with pytest.raises(SparkRuntimeException, match="does not fit a long"):
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 4).collect()


@given(
    st.integers(1, 300),
    st.integers(1, 6),
    st.integers(0, 30),
    st.sampled_from([np.float64, object]),
)
@settings(deadline=None, derandomize=True)
def test_sorted_lists_top_k_matches_brute_force(count, dimensions, max_abs, dtype):
    rng = np.random.default_rng(count)
    k = min(count, 3)
    queries, vectors = (
        rng.integers(-max_abs, max_abs + 1, (num_rows, dimensions))
        for num_rows in (7, count)
    )
    top_indices, _ = SortedLists.of(vectors).best(cast_integers(queries, dtype), k)
    assert np.array_equal(
        np.sort(top_indices),
        np.sort(np.argsort(-(queries @ vectors.T), kind="stable")[:, :k]),
    )


def test_sorted_lists_search_terminates_early_on_skewed_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    original_read = SortedLists.read
    read_sizes = []
    vectors = np.floor(100 * rng.pareto(1.2, (8000, 16))) * rng.choice(
        [-1, 1], (8000, 16)
    )
    queries = rng.integers(-50, 51, (100, 16)).astype(float)
    monkeypatch.setattr(
        SortedLists,
        "read",
        lambda self: (
            read_sizes.append(chunk[0].size) or chunk for chunk in original_read(self)
        ),
    )
    top_indices, depths = SortedLists.of(vectors).best(queries, 5)
    assert np.array_equal(
        np.sort(top_indices),
        np.sort(np.argsort(-(queries @ vectors.T), kind="stable")[:, :5]),
    )
    assert sum(read_sizes) == depths.max() * vectors.size
    assert np.median(depths) < 0.1 and depths.mean() < 0.2


def test_returns_no_rows_for_self_match_or_empty_input(corpus):
    rows = [(1, [1])]
    assert (
        search(corpus, rows, rows, 5)
        == search(corpus, [], rows, 5)
        == search(corpus, rows, [], 5)
        == []
    )


def test_quantize_floors_values_without_overflow(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.inf, None, 2.0**100],)], "x array<float>"
    )
    assert df.select(quantize(col("x"))).first()[0] == [128, -1, math.inf, None, 2**108]
