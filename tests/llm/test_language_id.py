import math
import random
import time
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from roadflow.llm.viterbi import decode_labels
from tests.llm.samples import drop_null_ids, make_edge_case_documents

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ür", "en", "ig"],
    "cc": ["да", "ни", "ко", "ру"],
}


def make_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(corpus):
    rows = [
        (n, make_language_text(lang, 30, n), lang)
        for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 40)
    ]
    return fit_language_model(
        corpus([*rows, (900, "ka", None), (901, "ka", "und"), (902, None, "bb")]), 30
    )


def predict(corpus, model, rows):
    return {
        row.doc_id: row for row in identify_languages(corpus(rows), model).collect()
    }


def test_identifies_language_of_held_out_texts(corpus, model):
    assert model.languages == ["aa", "bb", "cc"]
    expected = dict(enumerate(list(SYLLABLES) * 20))
    predictions = predict(
        corpus,
        model,
        [
            (n, make_language_text(lang, 1 + n, 1000 + n).title())
            for n, lang in expected.items()
        ],
    )
    assert {n: row.lang for n, row in predictions.items()} == expected
    assert min(row.score for row in predictions.values()) > 0.5


def test_splits_multilingual_text_into_spans(corpus, model):
    parts = [
        f"« {make_language_text('bb', 30)} ",
        f"{make_language_text('aa', 8)} sch {make_language_text('aa', 60)} 12\n",
        "руко!",
    ]
    (row,) = predict(corpus, model, [(1, "".join(parts))]).values()
    spans = [("".join(parts)[span.start : span.end], span.lang) for span in row.spans]
    assert spans == list(zip(parts, ["bb", "aa", "cc"], strict=True))
    assert row.lang == "aa" and 0.5 < row.score < 0.8


def test_handles_edge_case_texts(corpus, model):
    rows = [
        *make_edge_case_documents(),
        (20, "12 + 3 = 15 😀"),
        (21, "Ελληνικά γράμματα"),
    ]
    assert identify_languages(corpus(rows), model).count() == len(drop_null_ids(rows))
    predictions = predict(corpus, model, rows)
    assert all(tuple(predictions[n])[1:] == ("und", 0, []) for n in (1, 2, 3, 20))
    assert (predictions[21].lang, predictions[21].score) == ("aa", 0)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_filter_drops_only_documents_with_unknown_language(corpus, model):
    documents = corpus(
        [
            (1, make_language_text("cc", 5)),
            (2, "kalo"),
            (3, "123"),
            (4, None),
            (5, "Ελληνικά"),
            (None, "kalo"),
        ]
    )
    filtered = filter_by_language_score(documents, model, 0.25)
    assert filtered.columns == documents.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 2]


@pytest.mark.parametrize("rows", [[], [(1, "kalo", None)]])
def test_predicts_undetermined_without_training_labels(corpus, rows):
    predictions = predict(corpus, fit_language_model(corpus(rows)), rows)
    assert [tuple(row) for row in predictions.values()] == [(1, "und", 0, [])] * len(
        rows
    )


@given(
    st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=4),
    st.integers(0, 6),
    st.integers(0, 99),
)
@settings(deadline=None)
def test_viterbi_matches_brute_force_optimum(texts, penalty, seed):
    scores = np.random.default_rng(seed).integers(-6, 1, (6, 3)).astype(float)
    bounds = np.cumsum([0, *map(len, texts)])
    labels = decode_labels(
        scores, np.array(sum(texts, []), int), bounds, penalty, stretch=1 + seed % 7
    )

    def score_path(words, path):
        return scores[words, list(path)].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for words, (start, end) in zip(texts, pairwise(bounds), strict=True):
        best_score = max(
            score_path(words, path) for path in product(range(3), repeat=len(words))
        )
        assert score_path(words, labels[start:end]) == best_score


@pytest.mark.parametrize("spread", [0.01, 0.3, 4.0])
def test_chunked_decoding_matches_unchunked_decoding(spread):
    rng = np.random.default_rng(0)
    scores = -spread * rng.random((50, 3))
    word_ids = rng.integers(0, 50, 6000)
    bounds = np.array([0, 10, 10, 6000])
    assert np.array_equal(
        *(
            decode_labels(scores, word_ids, bounds, 2.0, chunk_size)
            for chunk_size in (100, 6000)
        )
    )


def test_decoding_time_is_comparable_for_one_long_text_and_many_short_texts():
    rng = np.random.default_rng(0)
    scores = -8 * rng.random((5000, 4)) * [0.2, 1, 1, 1]
    word_ids = rng.integers(0, 5000, 10**6)

    def time_decoding(words_per_text: int) -> float:
        start = time.thread_time()
        decode_labels(
            scores, word_ids, np.arange(0, len(word_ids) + 1, words_per_text), 12.0
        )
        return time.thread_time() - start

    assert min(map(time_decoding, [10**6] * 3)) < 5 * min(map(time_decoding, [500] * 3))


def test_sharded_model_respects_size_limit_and_matches_unsharded_model(corpus):
    def make_text(lang: int, seed: int) -> str:
        syllables = [
            "".join(random.Random(f"{lang} {n}").choices("abcdefghijklmnoprstuvz", k=3))
            for n in range(5)
        ]
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(40))

    train_df = corpus([(n, make_text(n % 300, n), f"l{n % 300}") for n in range(600)])
    test_rows = [
        *((n, make_text(n, 1000 + n)) for n in range(300)),
        (300, f"{make_text(1, 0)} {make_text(99, 0)} {make_text(99, 1)}"),
    ]
    sharded, unsharded = (
        fit_language_model(train_df, part_bytes=size) for size in (4 << 20, 1 << 30)
    )
    assert (
        len(unsharded.parts) == 1
        and max(part.value.nbytes for part in sharded.parts) <= 4 << 20
    )
    predictions = predict(corpus, sharded, test_rows)
    assert predictions == predict(corpus, unsharded, test_rows)
    assert [span.lang for span in predictions.pop(300).spans] == ["l1", "l99"]
    assert {n: row.lang for n, row in predictions.items()} == {
        n: f"l{n}" for n in range(300)
    }
    monolingual = fit_language_model(train_df.filter("lang = 'l0'"))
    assert np.array_equal(
        next(monolingual.log_probabilities()), next(sharded.log_probabilities())
    )


def test_predictions_match_reference_naive_bayes(corpus):
    def extract_ngrams(word: str) -> list[str]:
        padded = f" {word} "
        return [
            *word,
            *(
                padded[start : start + n]
                for n in (2, 3, 4)
                for start in range(len(padded) - n + 1)
            ),
        ]

    train_rows = [
        (1, "abba ab ba ab", "x"),
        (2, "abba baba bab ba", "y"),
        (3, "ab bab", "x"),
    ]
    counts = defaultdict(Counter)
    for _, text, lang in train_rows:
        counts[lang].update(
            ngram for word in text.split() for ngram in extract_ngrams(word)
        )

    def score_word(word: str) -> np.ndarray:
        log_probs = [
            sum(
                math.log(0.99 * c[g] / c.total() + 0.01 / 2**16)
                for g in extract_ngrams(word)
            )
            / 4
            for c in counts.values()
        ]
        return np.maximum(np.array(log_probs) - max(log_probs), -8)

    texts = list(enumerate(["abba", "ba", "bab ba", "abba ab", "baba", "ba abba bab"]))
    predictions = predict(corpus, fit_language_model(corpus(train_rows)), texts)
    for doc_id, text in texts:
        likelihoods = np.exp(sum(map(score_word, text.split())))
        assert predictions[doc_id].lang == list(counts)[likelihoods.argmax()]
        assert predictions[doc_id].score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=1e-4
        )
