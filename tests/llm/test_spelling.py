"""Tests for grouping spelling variants. All misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from roadflow.llm import spelling
from roadflow.llm.position_index import END, NO_POSITION, PositionIndex
from roadflow.llm.spelling import count_words, group_spellings, extract_words
from roadflow.session import overridden
from tests.llm.samples import drop_null_ids, make_edge_case_documents, to_sorted_tuples

WORD = "word string, n bigint"


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_len = len(commonprefix([a, b]))
    return (
        a != b
        and len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def reference_groups(counts: dict[str, int], candidates=None) -> list[tuple]:
    """Group spellings by comparing each word with all others, or with ``candidates(word)`` if provided."""
    neighbors = {
        a: [
            b
            for b in (candidates(a) if candidates else counts)
            if is_one_edit_apart(a, b)
        ]
        for a in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    rows = (
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )
    return sorted(rows, key=repr)


@given(
    st.integers(1, 6).flatmap(
        lambda n: st.lists(st.text("abé", min_size=n, max_size=n + 1), max_size=200)
    )
)
@settings(deadline=None, derandomize=True)
def test_index_finds_exactly_the_strings_at_edit_distance_one(strings):
    strings = sorted(strings, key=len)
    lengths = np.array([len(string) for string in strings])
    width = lengths.max(initial=0) + 1
    for probe_len, target_len in (
        (probe_len, target_len)
        for probe_len in set(lengths)
        for target_len in set(lengths)
    ):
        index = PositionIndex.of(
            np.array(
                [[*map(ord, text), *[END] * (width - len(text))] for text in strings]
            )
        )
        probes, targets = np.flatnonzero(lengths == probe_len), np.flatnonzero(
            lengths == target_len
        )
        start, end, position_limit = (
            np.full(len(probes), value)
            for value in (targets[0], targets[-1] + 1, width)
        )
        counts, first_matches = index.one_edit_away(
            probes, start, end, target_len - probe_len, position_limit
        )
        expected = [
            [
                target
                for target in targets
                if is_one_edit_apart(strings[probe], strings[target])
            ]
            for probe in probes
        ]
        assert counts.tolist() == [len(matches) for matches in expected]
        assert first_matches.tolist() == [
            min(matches, default=NO_POSITION) for matches in expected
        ]


@pytest.mark.parametrize("words_per_block", [1, 30, 100_000])
def test_groups_are_independent_of_block_size(corpus, words_per_block):
    rng = random.Random(words_per_block)
    words = ("".join(rng.choices("aabé😀", k=rng.randint(0, 7))) for _ in range(1500))
    counts = {word: 2 ** rng.randrange(12) for word in words}
    assert to_sorted_tuples(
        group_spellings(corpus(list(counts.items()), WORD), 2, words_per_block)
    ) == reference_groups(counts)


def test_common_prefix_does_not_create_oversized_blocks(corpus):
    rng = random.Random(0)
    words = {
        "overwhelming" + "".join(rng.choices("abcd", k=rng.randint(5, 6)))
        for _ in range(1500)
    }
    entries_df = spelling._assign_blocks(
        corpus([(word, 1) for word in words], WORD), 50
    )
    assert (
        entries_df.groupBy("length", "start", "width", "context")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 50
    )


def test_null_forms_do_not_cause_partition_skew(spark, corpus):
    counts = {f"{number}-{number}": 1 for number in range(400)} | {
        "a" * length: 2**length for length in range(1, 5)
    }
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        grouped_df = group_spellings(corpus(list(counts.items()), WORD))
        assert to_sorted_tuples(grouped_df) == reference_groups(counts)
        assert (
            grouped_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 200
        )


def test_long_chain_of_forms_resolves_to_single_root(corpus):
    counts = {"a" * length: 2**length for length in range(1, 41)}
    grouped_df = group_spellings(corpus(list(counts.items()), WORD))
    assert to_sorted_tuples(grouped_df) == reference_groups(counts)
    assert to_sorted_tuples(grouped_df.select("root").distinct()) == [("a" * 40,)]


def test_handles_ties_duplicates_nulls_and_very_long_words(corpus):
    long_word = "ab" * 10_000
    rows = [
        ("hause", 2),
        ("hause", 1),
        ("house", 6),
        ("haúse", 6),
        ("cause", 6),
        ("mouse", 4),
        ("mouse", None),
    ]
    rows += [
        (None, 9),
        ("louse", None),
        ("douse", 0),
        (long_word, 9),
        (long_word[:777] + long_word[778:], 3),
        (long_word * 2, 3),
    ]
    vocabulary_df = corpus(rows, WORD).withColumns(
        dict.fromkeys(["form", "root", "length", "start"], lit("x"))
    )
    counts = {"hause": 3, "house": 6, "haúse": 6, "cause": 6, "mouse": 4} | dict(
        rows[-3:]
    )
    actual = to_sorted_tuples(group_spellings(vocabulary_df))
    assert actual == reference_groups(counts)
    assert ("hause", "cause", "cause", 3, 3, 6) in actual


def test_extracts_letter_sequences_and_lowercases_only_ascii(corpus):
    rows = [
        *make_edge_case_documents(),
        (20, "ÉTÉS Étés étés, AGAIN again2again a×b÷cd Ābcdefg " * 2),
    ]
    tokens = (
        token
        for row in drop_null_ids(rows)
        for token in re.findall("[A-Za-zÀ-ÿ]+", row[1] or "")
    )
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens
    )
    expected = [(word, n) for word, n in counts.items() if len(word) >= 4 and n >= 2]
    assert to_sorted_tuples(count_words(extract_words(corpus(rows)), 4, 2)) == sorted(
        expected, key=repr
    )
    assert {"ÉtÉs", "Étés", "étés", "a×b÷cd", "bcdefg"} < set(dict(expected))


def test_empty_corpus_returns_no_words(corpus):
    grouped_df = group_spellings(count_words(extract_words(corpus([]))))
    assert (grouped_df.columns, grouped_df.count()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        0,
    )
