import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import tokenizing
from roadflow.llm.packing import assemble_sequences, best_two_fit, pack
from roadflow.llm.tokenizing import ID_TYPE, tokenize_documents, get_tokenizer_path
from tests.llm.samples import drop_null_ids, make_edge_case_documents, to_sorted_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(WORDS))


@pytest.mark.parametrize(("name", "word_by_word"), [(WORDS, True), (BYTES, False)])
def test_piece_token_ids_match_tokenizer_output(corpus, name, word_by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    rows = [*make_edge_case_documents(), (20, "a " * 63), (21, "a " * 64)]
    for doc_id, text, *_ in drop_null_ids(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece = np.array(ids[start : start + 64], ID_TYPE)
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    pieces = tokenize_documents(
        corpus(rows), get_tokenizer_path(name), 1, 64, word_by_word
    )
    assert to_sorted_tuples(pieces) == sorted(expected, key=repr)


@given(
    st.lists(
        st.lists(st.text() | st.text("'sΣé \n  <|>1."), min_size=1, max_size=4),
        max_size=3,
    )
)
@settings(deadline=None)
def test_cached_word_encoder_matches_full_text_encoding(word_tokenizer, batches):
    encoder = tokenizing._CachedWordEncoder(word_tokenizer)
    for texts in batches:
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_word_by_word_mode_rejects_tokenizer_that_encodes_whitespace(corpus):
    with pytest.raises(ValueError, match="white space"):
        tokenize_documents(
            corpus([]), get_tokenizer_path(BYTES), 1, 64, word_by_word=True
        )


def test_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone needs three sequences: 5 + 4, 4 + 3 + 2 and 2.
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[piece] for piece in sequence] for sequence in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 30)))
def test_packs_each_piece_once_within_capacity(lengths):
    sequences = list(best_two_fit(lengths, 30))
    assert sorted(piece for sequence in sequences for piece in sequence) == list(
        range(len(lengths))
    )
    assert all(
        sum(lengths[piece] for piece in sequence) <= 30 for sequence in sequences
    )


@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_brute_force_pair_search(lengths):
    remaining, expected = sorted(lengths), []
    while remaining:
        sequence = []
        while candidates := [
            length for length in remaining if length <= 30 - sum(sequence)
        ]:
            sequence.append(candidates[-1])
            remaining.remove(candidates[-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= 30 - sum(sequence[:-1])
        ]
        if pairs and len(sequence) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair))
            remaining = sorted([*remaining, sequence.pop()])
            for length in reversed(best_pair):
                sequence.append(length)
                remaining.remove(length)
        expected.append(sequence)
    assert [
        [lengths[piece] for piece in sequence] for sequence in best_two_fit(lengths, 30)
    ] == expected


def test_equal_length_pieces_are_packed_in_reverse_order():
    assert list(best_two_fit([5, 5, 5, 5], 10)) == [[3, 2], [1, 0]]


def test_sequences_follow_order_column_across_shards(corpus):
    rng = random.Random(0)
    rows = [
        (position, rng.randint(1, 200)) for position in rng.sample(range(1000), 1000)
    ]
    packed = (
        pack(corpus(rows, "place bigint, length int"), 256, 100, "place")
        .sort("sequence_id", "offset")
        .collect()
    )
    shard_ids = [row.place // 100 for row in packed]
    first_positions = [row.place for row in packed if row.offset == 0]
    assert (len(packed), shard_ids, first_positions) == (
        1000,
        sorted(shard_ids),
        sorted(first_positions),
    )


def test_shards_pack_tightly_without_gaps(corpus):
    rng = random.Random(0)
    rows = [(n % 900, rng.randint(1, 200), "kept", -1) for n in range(3000)] + [
        (None, 256, None, -1)
    ] * 2
    pieces = corpus(rows, "doc_id bigint, length int, number string, offset int")
    packed = pack(pieces, 256, pieces_per_shard=1000).collect()
    assert sorted(map(repr, (row[:3] for row in packed))) == sorted(
        repr(row[:3]) for row in rows
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 256
    assert len(sequence_lengths) <= 1.02 * math.ceil(
        sum(sequence_lengths.values()) / 256
    )


def test_document_tokens_round_trip_through_sequences(corpus, word_tokenizer):
    rows = [(n, "some words " * n) for n in range(8)]
    sequences = assemble_sequences(
        pack(
            tokenize_documents(corpus(rows), get_tokenizer_path(WORDS), 1, 16, True), 16
        )
    )
    actual = {}
    for row in sequences.collect():
        actual |= zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:]),
            strict=True,
        )
    assert {n: ids.tolist() for n, ids in actual.items()} == {
        n: [*word_tokenizer.encode(text).ids, 1] for n, text in rows
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(corpus, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(corpus([(5,), (length,)], "length int"), 10)


def test_empty_corpus_produces_no_sequences(corpus):
    assert (
        pack(
            tokenize_documents(corpus([]), get_tokenizer_path(WORDS), 1, 16, True), 16
        ).collect()
        == []
    )
