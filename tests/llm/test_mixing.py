from collections import Counter, defaultdict
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import array, lit, pmod, xxhash64

from roadflow.llm.mixing import plan_mix, assign_cyclic_weights
from tests.llm.samples import (
    get_longest_per_id,
    make_edge_case_documents,
    make_random_text,
    to_sorted_tuples,
    round_usage_counts,
    split_words,
)

BLOCK = 16


def rows():
    sources = ["a", "a", "a", "b", "Z", "é", None]
    random_rows = [
        (100 + n, make_random_text(n, 1 + n % 50), None, sources[n % 7])
        for n in range(300)
    ]
    return [
        *(row for row in make_edge_case_documents() if row[0] != 9),
        *random_rows,
        (99, "", None, "wordless"),
    ]


def reference_targets(sizes, weights, budget, max_repeats):
    targets, remaining = {}, budget * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, unassigned))
            for source in unassigned
        }
        capped = {
            source: max_repeats * sizes[source]
            for source in shares
            if shares[source] > max_repeats * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def mix(corpus):
    documents = corpus(rows())
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, [5, 2, 1]),
        1.5,
        2,
        block_words=BLOCK,
    )


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.pieces.collect(), key=lambda piece: (piece.slot, piece.offset))


def test_source_word_counts_match_targets(mix):
    documents = get_longest_per_id(rows())
    sizes = Counter()
    for _, text, _, source in documents.values():
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            ["Z", "a", "b", "c", "wordless", "é", None],
            [5, 2, 1, 5, 2, 1, 5],
            strict=True,
        )
    )
    targets = reference_targets(sizes, weights, 1.5, 2)
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert sorted(row.doc_id for row in usage) == sorted(documents)
    for row in usage:
        assert (row.size, row.source_size) == (
            len(split_words(documents[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_are_single_source_with_at_most_one_partial_per_source(pieces):
    blocks = defaultdict(list)
    for piece in pieces:
        assert piece.offset == sum(previous.n_words for previous in blocks[piece.slot])
        blocks[piece.slot].append(piece)
    assert all(len({piece.source for piece in block}) == 1 for block in blocks.values())
    partial_block_sources = [
        block[0].source
        for block in blocks.values()
        if sum(piece.n_words for piece in block) != BLOCK
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    schedule = [piece.source for piece in pieces if piece.offset == 0]
    totals, seen = Counter(schedule), Counter()
    for count, source in enumerate(schedule, 1):
        seen[source] += 1
        assert all(
            abs(seen[name] - count * total / len(schedule)) < 5
            for name, total in totals.items()
        )


def test_schedule_and_usage_match_python_reference(mix, pieces):
    epoch_hashes = array(
        *(xxhash64(lit(0), lit(epoch), "doc_id") for epoch in range(2))
    ).alias("draws")
    documents = (
        mix.usage()
        .select("*", epoch_hashes, pmod(xxhash64("source"), lit(256)).alias("turn"))
        .collect()
    )
    n_partitions = int(mix.sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = {}
    for source, source_rows in groupby(
        sorted(documents, key=lambda row: (row.turn, row.source or "")),
        lambda row: row.source,
    ):
        source_rows, word_doc_ids = list(source_rows), []
        for epoch in range(2):
            source_rows.sort(
                key=lambda row: (row.draws[epoch] % n_partitions, row.draws[epoch])
            )
            word_doc_ids += [row.doc_id for row in source_rows for _ in range(row.size)]
        blocks[source] = list(
            batched(word_doc_ids[: int(source_rows[0].target + 0.5)], BLOCK)
        )
    block_sources = [source for source in blocks for _ in blocks[source]]
    bits = (len(block_sources) - 1).bit_length()
    slot_to_block = {slot: int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits)}
    expected = [
        (slot, n)
        for slot, index in slot_to_block.items()
        if index < len(block_sources)
        for n in blocks[block_sources[index]].pop(0)
    ]

    assert [
        (piece.slot, piece.doc_id) for piece in pieces for _ in range(piece.n_words)
    ] == expected
    sampled_words = Counter(doc_id for _, doc_id in expected)
    first_slots = {doc_id: slot for slot, doc_id in reversed(expected)}
    assert all(
        (row.taken, row.first_slot)
        == (sampled_words[row.doc_id], first_slots.get(row.doc_id))
        for row in documents
    )


def test_handles_high_cardinality_sources(spark):
    documents = spark.sql(
        "SELECT id doc_id, repeat('a ', 1 + id % 40) text, hex(id) source FROM range(100000)"
    )
    sizes = {f"{n:X}": 1 + n % 40 for n in range(100_000)}
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = (
        plan_mix(documents, assign_cyclic_weights(documents, [5, 2, 1]), 1.5, 2)
        .targets.toArrow()
        .to_pylist()
    )
    scale = max(row["target"] / row["weight"] for row in targets)
    assert {row["source"]: row["weight"] for row in targets} == weights
    assert all(
        abs(row["target"] - min(2 * sizes[row["source"]], scale * row["weight"])) < 1e-9
        for row in targets
    )
    assert sum(row["target"] for row in targets) == pytest.approx(
        1.5 * sum(sizes.values())
    )


def test_mix_is_independent_of_input_order_and_partitioning(corpus, mix):
    documents = corpus(rows()[::-1]).repartition(5)
    repartitioned_mix = plan_mix(
        documents,
        assign_cyclic_weights(documents, [5, 2, 1]),
        1.5,
        2,
        block_words=BLOCK,
    )
    assert to_sorted_tuples(repartitioned_mix.pieces) == to_sorted_tuples(mix.pieces)


def test_mixed_documents_are_intact_and_match_rounded_usage(corpus, mix):
    documents = corpus(rows())
    originals = get_longest_per_id(rows())
    mixed = mix.documents(documents)
    assert mixed.columns == documents.columns
    actual = mixed.collect()
    assert all(row.text == originals[row.doc_id][1] for row in actual)
    assert Counter(row.doc_id for row in actual) == round_usage_counts(
        mix.usage().collect()
    )


@pytest.mark.parametrize(
    ("budget", "max_repeats", "copies"),
    [(0.25, 2, 0), (0.75, 2, 1), (1.25, 2, 1), (1.5, 2, 2), (2, 1.75, 1)],
)
def test_last_document_is_included_in_full_or_dropped(
    spark, budget, max_repeats, copies
):
    input_rows = [(1, "één twee  drie vier", "x", 99)]
    documents = spark.createDataFrame(
        input_rows, "doc_id long, text string, source string, n int"
    )
    mixed = plan_mix(
        documents, assign_cyclic_weights(documents, [1]), budget, max_repeats
    ).documents(documents)
    assert mixed.dtypes == documents.dtypes
    assert to_sorted_tuples(mixed) == input_rows * copies


def test_unweighted_sources_are_skipped_and_repeat_cap_overrides_budget(spark, corpus):
    documents = corpus(
        [(1, "a b c", None, "x"), (2, "d e", None, "y"), (3, "f", None, "z")]
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", None)], "source string, weight double"
    )
    usage = plan_mix(documents, weights, budget=10, max_repeats=2.5).usage()
    assert to_sorted_tuples(usage, "doc_id", "target", "taken") == [
        (1, 7.5, 7),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


@pytest.mark.parametrize("given", [[], [(1, None, None, None)]])
def test_corpus_without_words_produces_empty_mix(corpus, given):
    documents = corpus(given)
    mix = plan_mix(documents, assign_cyclic_weights(documents, [1]))
    assert to_sorted_tuples(mix.usage()) == [(1, 0, 0, 0.0, 0, None, None)] * len(given)
    assert mix.documents(documents).collect() == []
