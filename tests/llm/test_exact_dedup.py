import hashlib
from collections import defaultdict

import pytest

from roadflow.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.samples import (
    drop_null_ids,
    make_edge_case_documents,
    to_sorted_tuples,
    split_words,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in drop_null_ids(rows):
        groups[hashlib.sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            (doc_id, min(group)[1], len(group), rank == 0, digest)
            for digest, group in groups.items()
            for rank, (_, doc_id) in enumerate(sorted(group))
        ),
        key=repr,
    )


def make_documents_with_duplicates():
    duplicates = [
        (100 + n, "a much copied text" + " " * (n == 7 or n == 9)) for n in range(60)
    ]
    return [
        *make_edge_case_documents(),
        *duplicates,
        duplicates[7],
        (200, "amuchcopiedtext"),
        (201, "A much copied text"),
    ]


@pytest.mark.parametrize("counters", [1, 8192])
def test_marks_duplicates_regardless_of_detected_heavy_hitters(corpus, counters):
    assert to_sorted_tuples(
        mark_exact_duplicates(corpus(make_documents_with_duplicates()), counters)
    ) == reference_exact_dedup(make_documents_with_duplicates())


def test_keeps_one_row_per_group_and_preserves_columns(corpus):
    documents_df = corpus(make_documents_with_duplicates())
    deduplicated_df = drop_exact_duplicates(documents_df, counters=2)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == sorted(
        (
            (row[0],)
            for row in reference_exact_dedup(make_documents_with_duplicates())
            if row[3]
        ),
        key=repr,
    )
    assert set(to_sorted_tuples(deduplicated_df)) <= set(to_sorted_tuples(documents_df))


def test_filters_frequent_duplicates_before_shuffle(corpus):
    plan = (
        drop_exact_duplicates(corpus(make_documents_with_duplicates()))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.index("Exchange hashpartitioning(text_sha256")
        < plan.index("Filter NOT")
        < plan.index("BroadcastHashJoin")
    )


def test_empty_input_returns_no_rows(corpus):
    assert (
        mark_exact_duplicates(corpus([])).collect()
        == drop_exact_duplicates(corpus([])).collect()
        == []
    )
