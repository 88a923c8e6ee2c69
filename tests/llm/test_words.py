from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import words as w
from roadflow.llm.heavy_hitters import find_frequent_keys, summarize
from tests.llm.samples import split_words

TEXTS = st.lists(
    st.none() | st.text("ab é字\t\n\v\f\r\x1c\x00 ", max_size=30), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_reference(texts):
    words = w.Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in words.spaced.to_pylist()] == [
        f"{word} " for word in expected
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words.hashes().tolist(), expected, strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 9))))
@settings(deadline=None)
def test_array_compression_round_trips(pairs):
    columns = np.array(pairs, np.int64).reshape(-1, 2).T
    assert w.decompress(w.compress(*columns), 2).tolist() == columns.tolist()


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(
        ["x" * (w.SLICE_BYTES // 3)] * 5 + ["y" * 2 * w.SLICE_BYTES, None, ""]
    )
    slices = list(w.slice_by_bytes(texts))
    assert len(slices) > 2
    assert [
        text for row_slice in slices for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=6), st.integers(1, 5)
)
@settings(deadline=None)
def test_heavy_hitter_summary_has_bounded_size_and_error(batches, num_counters):
    (summary,) = summarize(
        (np.array(batch, np.int64) for batch in batches), num_counters
    )
    weights = dict(zip(*summary.to_pydict().values(), strict=True))
    counts = Counter(key for batch in batches for key in batch)
    assert len(weights) <= num_counters
    assert all(
        0 <= count - weights.get(key, 0) <= counts.total() / (num_counters + 1)
        for key, count in counts.items()
    )


def test_heavy_hitter_summaries_merge_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=5).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 ELSE id END AS key"
    )
    keys = [row.key for row in find_frequent_keys(df, 4).collect()]
    assert keys[0] == -1 and len(keys) <= 4
