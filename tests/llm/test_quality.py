from collections import Counter
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import quality
from roadflow.llm.boosting import BoostedTrees
from roadflow.llm.quality import (
    STATISTIC_NAMES,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tests.llm.samples import drop_null_ids, make_edge_case_documents, make_random_text

LABELS = "doc_id bigint, label int"


def test_trees_learn_feature_interaction_and_match_manual_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    model = BoostedTrees.fit(rows[:3000], labels[:3000])
    predicted = model.probabilities(rows[3000:])
    assert ((predicted > 0.5) == labels[3000:]).mean() > 0.97

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if rows[3000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert predicted[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_splits_match_brute_force_threshold_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 8, (600, 3)).astype(float)
    labels = (rng.random(600) < (rows[:, 0] * rows[:, 2] + rows[:, 1]) / 50).astype(
        float
    )
    model = BoostedTrees.fit(rows, labels, trees=3, depth=2, rate=0.5)
    margins = np.full(600, model.base)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        probs = 1 / (1 + np.exp(-margins))

        def compute_leaf_weight(mask, probs=probs):
            return (labels - probs)[mask].sum() / (
                (probs * (1 - probs))[mask].sum() + 1
            )

        def compute_gain(mask, right, probs=probs):
            return sum(
                compute_leaf_weight(child) * (labels - probs)[child].sum()
                for child in (mask & ~right, mask & right)
            )

        node_masks = [np.ones(600, bool)]
        for node in range(3):
            mask, right = node_masks[node], rows[:, features[node]] > thresholds[node]
            gains = [
                compute_gain(mask, rows[:, feature] > value)
                for feature in range(3)
                for value in range(8)
            ]
            assert compute_gain(mask, right) == pytest.approx(max(gains))
            node_masks += [mask & ~right, mask & right]
        assert leaves == pytest.approx(
            [0.5 * compute_leaf_weight(mask) for mask in node_masks[3:]]
        )
        margins += sum(
            leaf * mask for leaf, mask in zip(leaves, node_masks[3:], strict=True)
        )
    assert model.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-margins)))


def reference_statistics(text: bytes) -> list[float]:
    def normalize(count: float, items) -> float:
        return count / max(len(items), 1)

    def measure_diversity(items: list) -> list[float]:
        return [
            normalize(len(set(items)), items),
            normalize(max(Counter(items).values(), default=0), items),
        ]

    words = text.split()
    lines = [line.strip() for line in text.split(b"\n") if line.strip()]
    lengths = [len(word) for word in words]
    return [
        *(len(words), len(lines)),
        *(
            normalize(sum(byte in byte_class for byte in text), text)
            for byte_class in quality._BYTE_CLASSES.values()
        ),
        *(normalize(sum(lengths), words), pstdev(lengths or [0])),
        *(
            normalize(sum(n <= 3 for n in lengths), words),
            normalize(sum(n >= 20 for n in lengths), words),
        ),
        *(
            *measure_diversity(words),
            *measure_diversity(list(zip(words, words[1:], words[2:]))),
        ),
        *(
            normalize(len(words), lines),
            measure_diversity(lines)[0],
            normalize(sum(line[-1] in b".!?\"'" for line in lines), lines),
        ),
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([*"aB1.!(<#é \t\n", "a b ", "long" * 5])).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, derandomize=True)
def test_statistics_match_python_reference(texts):
    expected = np.array([reference_statistics(text.encode()) for text in texts])
    assert quality._compute_statistics(pa.array(texts)) == pytest.approx(
        expected, abs=1e-6
    )


def test_computes_statistics_for_short_and_null_texts(corpus):
    actual = dict(
        compute_document_statistics(
            corpus([(1, "Go go.\n\nGo go.\n#1"), (2, None)])
        ).collect()
    )
    stats_by_name = dict(zip(STATISTIC_NAMES, actual[1], strict=True))
    expected = {
        "words": 5,
        "lines": 3,
        "share_of_upper_case": 2 / 17,
        "share_of_symbols": 1 / 17,
        "mean_word_length": 12 / 5,
        "share_of_distinct_words": 3 / 5,
        "share_of_commonest_word": 2 / 5,
        "share_of_distinct_lines": 2 / 3,
        "share_of_finished_lines": 2 / 3,
    }
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)
    assert actual[2] == [0] * len(STATISTIC_NAMES)


def test_model_separates_corrupted_from_clean_text_on_held_out_rows(corpus):
    # Synthetic texts, with every third one deliberately corrupted.
    texts = {
        n: make_random_text(n, 20 + n % 70).replace(" ", "%%% " if n % 3 == 0 else " ")
        for n in range(100, 400)
    }
    statistics = compute_document_statistics(
        corpus([*texts.items(), *make_edge_case_documents()])
    )
    labels = [(n, int(n % 3 > 0)) for n in range(100, 300)]
    labels += [(101, 1), (102, None), (103, 7), (None, 1), (9999, 0)]
    scores = score_quality(
        statistics, fit_quality_model(statistics, corpus(labels, LABELS), max_rows=150)
    ).collect()
    assert len(scores) == len(texts) + len(drop_null_ids(make_edge_case_documents()))
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        (row.score >= 0.7) == (row.doc_id % 3 > 0)
        for row in scores
        if 300 <= row.doc_id < 400
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_scores_default_to_one_half_without_labels(corpus, rows):
    statistics = compute_document_statistics(corpus(rows))
    scores = score_quality(
        statistics, fit_quality_model(statistics, corpus([], LABELS))
    ).collect()
    assert [row.score for row in scores] == [0.5] * len(rows)
