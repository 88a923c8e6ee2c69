"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from roadflow.llm import quality_rules, quantile_sketch, queries
from roadflow.llm.quality_rules import (
    COUNT_COLUMNS,
    SIGNALS,
    Rules,
    apply_quality_rules,
    fit_thresholds,
    evaluate_rules,
    filter_by_thresholds,
    compute_quality_counts,
    sketch_signals,
)
from tests.llm.samples import (
    drop_null_ids,
    make_edge_case_documents,
    make_random_text,
    to_sorted_tuples,
    split_words,
)

RULES = Rules(min_documents=20)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_quantile(values: list[float], probability: float) -> float:
    return sorted(values)[math.ceil(probability * len(values)) - 1]


def make_text_with_symbols(seed: int, symbol_ratio: float) -> str:
    """Generate text in which each word ends in a symbol with probability `symbol_ratio`."""
    rng = random.Random(seed)
    return " ".join(
        word[:-1] + "#" if rng.random() < symbol_ratio else word
        for word in make_random_text(seed, 200).split()
    )


def make_mixed_corpus() -> list[tuple]:
    news = [(n, make_text_with_symbols(n, 0), "en", "news") for n in range(70)]
    code = [(n, make_text_with_symbols(n, 0.5), "en", "code") for n in range(100, 120)]
    long_word_docs = [
        (n, make_random_text(n, 200).replace("w", "wortwortwort"), None, None)
        for n in range(200, 220)
    ]
    outliers = [
        (300, make_text_with_symbols(0, 0.5), "en", "news"),
        (301, make_random_text(1, 200), None, None),
    ]
    singleton_groups = [
        (302, "#" + make_text_with_symbols(2, 0), "en", "blog"),
        (303, make_random_text(3, 90), "fi", "news"),
    ]
    return news + code + long_word_docs + outliers + singleton_groups


@given(
    st.lists(
        st.text("ab é字😀#<\n\n  \r\t\v\f\x1c\x85\xa0", max_size=60),
        min_size=1,
        max_size=8,
    )
)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_counts_match_python_reference(texts):
    actual = quality_rules._count(
        pa.array(["skipped\nskipped", *texts])[1:]
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_counts(text) for text in texts
    ]


def test_computes_counts_and_verdicts_for_edge_case_rows(corpus):
    conflicting_columns = dict.fromkeys(
        ["n_words", "group", "limits", "counts", "kept", "signal"], lit("x")
    )
    verdicts = apply_quality_rules(
        corpus(make_edge_case_documents()).withColumns(conflicting_columns)
    )
    expected = [
        (row[0], *reference_counts(row[1]), row[0] == 9)
        for row in drop_null_ids(make_edge_case_documents())
    ]
    assert to_sorted_tuples(verdicts, "doc_id", *COUNT_COLUMNS, "kept") == sorted(
        expected, key=repr
    )


def test_base_rules_at_boundary_values(corpus):
    def make_text(n_repeated: int, n_words: int) -> str:
        return " ".join(
            ["again"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    rows = list(
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(50, 100), make_text(51, 100)]
        )
    )
    verdicts = apply_quality_rules(corpus(rows))
    assert to_sorted_tuples(verdicts, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_merged_sketches_estimate_quantiles_within_relative_error(corpus):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 5) for _ in range(2000)]
    df = corpus(
        [(n % 7, "all", value) for n, value in enumerate([*values, None])],
        "part int, k string, v double",
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["k", "part"], col("v")), ["k"]
    )
    assert to_sorted_tuples(merged) == to_sorted_tuples(
        quantile_sketch.build_sketch(df.coalesce(1), ["k"], col("v"))
    )
    probabilities = {
        f"p{percent}": percent / 100 for percent in (1, 13, 14, 25, 50, 75, 99, 100)
    }
    actual = quantile_sketch.estimate_quantiles(merged, ["k"], **probabilities).first()
    assert actual.weight == len(values)
    for name, probability in probabilities.items():
        assert actual[name] == pytest.approx(
            reference_quantile(values, probability), rel=quantile_sketch.RELATIVE_ERROR
        )


def test_thresholds_use_iqr_fences_of_most_specific_group_with_enough_documents(corpus):
    rows = make_mixed_corpus()
    thresholds = fit_thresholds(
        sketch_signals(compute_quality_counts(corpus(rows)), RULES), RULES
    ).collect()
    basis_by_group = {(row.lang, row.source): row.basis for row in thresholds}
    assert [
        basis_by_group[group]
        for group in [("en", "code"), (None, None), ("en", "blog"), ("fi", "news")]
    ] == ["group", "group", "language", "corpus"]
    for actual in thresholds:
        n_keys = {"group": 2, "language": 1, "corpus": 0}[actual.basis]
        group_counts = [
            dict(zip(COUNT_COLUMNS, reference_counts(row[1])))
            for row in rows
            if row[2:][:n_keys] == actual[:n_keys]
        ]
        for signal in SIGNALS:
            values = [
                counts[signal.count] / counts[signal.per] for counts in group_counts
            ]
            q1 = reference_quantile(values, 0.25)
            q3 = reference_quantile(values, 0.75)
            margin = 3 * max(q3 - q1, signal.least_spread)
            expected = (q1 - margin if signal.two_sided else 0, q3 + margin)
            assert tuple(actual[signal.name]) == pytest.approx(
                expected, abs=0.07 * q3 + 1e-12
            )


@pytest.mark.parametrize("broadcast_groups", [1, 100])
def test_applies_thresholds_per_language_and_source(corpus, broadcast_groups):
    counts = compute_quality_counts(corpus(make_mixed_corpus()))
    verdicts = evaluate_rules(
        counts,
        fit_thresholds(sketch_signals(counts, RULES), RULES),
        RULES,
        broadcast_groups,
    )
    assert verdicts.count() == len(make_mixed_corpus())
    assert to_sorted_tuples(verdicts.filter("NOT kept"), "doc_id", "outlying") == [
        (300, ["symbols"]),
        (301, ["word_length"]),
    ]


def test_fitted_thresholds_filter_new_corpus(corpus):
    sketches = [
        sketch_signals(
            compute_quality_counts(corpus(make_mixed_corpus()[part::2])), RULES
        )
        for part in range(2)
    ]
    new_documents = corpus(
        [
            (n, make_text_with_symbols(n, 0.5), "en", source)
            for n, source in enumerate(["news", "code", "unseen"])
        ]
    )
    filtered = filter_by_thresholds(
        new_documents, fit_thresholds(sketches[0].union(sketches[1]), RULES), RULES
    )
    assert to_sorted_tuples(filtered) == to_sorted_tuples(
        new_documents.filter("source != 'news'")
    )


def test_rules_separate_low_and_high_quality_sample_documents(spark, sample):
    verdicts = queries.quality_verdicts(spark, sample)
    expected = [
        (row.doc_id, *reference_counts(row.text))
        for row in queries.table(spark, sample, "documents").collect()
    ]
    assert to_sorted_tuples(verdicts, *verdicts.columns[:6]) == sorted(
        (row[:4] + row[5:] for row in expected), key=repr
    )
    labelled = verdicts.filter("NOT base_failed").join(
        queries.table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        to_sorted_tuples(labelled.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.2


def test_empty_corpus_produces_no_verdicts(corpus):
    assert apply_quality_rules(corpus([])).collect() == []
