import random

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import substring_dedup
from roadflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    get_longest_per_id,
    make_edge_case_documents,
    make_random_text,
    split_words,
)


def reference_substring_dedup(rows, window):
    seen, result = set(), {}
    for doc_id, (_, text, *_) in sorted(get_longest_per_id(rows).items()):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        result[doc_id] = (
            " ".join(
                word for position, word in enumerate(words) if position not in removed
            ),
            len(words),
            removed,
        )
    return result


def check(corpus, rows, window, **options):
    actual = {}
    for row in remove_repeated_passages(corpus(rows), window, **options).collect():
        removed = [
            position for span in row.removed for position in range(span.start, span.end)
        ]
        assert len(removed) == row.n_removed and row.doc_id not in actual
        actual[row.doc_id] = (row.text, row.n_words, set(removed))
    assert actual == reference_substring_dedup(rows, window)


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 3000, "tasks": 1}], ids=["one level", "two levels"]
)
def test_matches_reference_for_edge_cases_and_shared_passages(corpus, options):
    passage = make_random_text(1, 60)
    shared_passage_rows = [
        (
            100 + n,
            f"{make_random_text(n + 50, n)} {passage} {make_random_text(n + 500, 20)} {passage}",
        )
        for n in range(40)
    ]
    boundary_rows = [
        (300, make_random_text(2, 13)),
        (301, f"x {make_random_text(2, 12)} y"),
        (302, f"x {make_random_text(2, 13)} y"),
    ]
    check(
        corpus,
        [*make_edge_case_documents(), *shared_passage_rows, *boundary_rows],
        13,
        **options,
    )


@pytest.mark.parametrize("window", [1, 2, 7])
def test_matches_reference_when_all_minimizers_are_frequent(corpus, window):
    rng = random.Random(window)
    check(
        corpus,
        [(n, make_random_text(n, rng.randrange(40), vocabulary=3)) for n in range(60)],
        window,
        bucket_bytes=2000,
    )


def test_bucket_buffer_stays_bounded_when_many_tasks_emit_same_passage(monkeypatch):
    kmer_counts = []
    original_judge = substring_dedup._judge
    monkeypatch.setattr(
        substring_dedup,
        "_judge",
        lambda kmers, k: kmer_counts.append(len(kmers.starts))
        or original_judge(kmers, k),
    )
    batches = [
        pa.record_batch({"doc_id": [n], "text": [make_random_text(1, 13)]})
        for n in reversed(range(200))
    ]
    shuffle_blocks = substring_dedup._emit_shuffle_blocks(
        batches, 13, 1, np.empty(0, np.int64)
    )
    spans = pa.Table.from_batches(
        substring_dedup._find_duplicate_spans(shuffle_blocks, 13, limit=500)
    ).to_pylist()
    assert {tuple(span.values()) for span in spans} == {
        (n, 0, 13) for n in range(1, 200)
    }
    assert max(kmer_counts) < 10


def test_shuffle_block_size_is_independent_of_bucket_count():
    batch = pa.record_batch(
        {
            "doc_id": list(range(100)),
            "text": [make_random_text(n, 2000) for n in range(100)],
        }
    )
    coarse_blocks, fine_blocks = (
        next(
            substring_dedup._emit_shuffle_blocks(
                [batch], 13, 256, np.empty(0, np.int64), fanout
            )
        )
        for fanout in (1, 2000)
    )
    assert (
        len(coarse_blocks) == len(fine_blocks)
        and fine_blocks.nbytes < 1.1 * coarse_blocks.nbytes
    )


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substring_dedup.w,
        "hash_values",
        lambda values: np.zeros(len(values), np.uint64),
    )
    batch = pa.record_batch(
        {"doc_id": [1, 2, 3], "text": ["a b c", "d e f", "x a b c"]}
    )
    shuffle_blocks = substring_dedup._emit_shuffle_blocks(
        [batch], 3, 1, np.empty(0, np.int64)
    )
    spans = pa.Table.from_batches(
        substring_dedup._find_duplicate_spans(shuffle_blocks, 3, limit=500)
    )
    assert spans.to_pylist() == [{"doc_id": 3, "start": 1, "end": 4}]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_documents(corpus, rows):
    check(corpus, rows, 13)
