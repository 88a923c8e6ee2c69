"""Spelling variant grouping: map each rare variant to a much more frequent word at edit distance 1.

Words of two consecutive lengths form a block, which a task searches with a ``PositionIndex``. Neighbouring
words share the prefix and suffix around their edit, so oversized blocks are split recursively by which half
of the positions contains the edit and by the characters outside that half. Each pair of neighbours is matched
in exactly one block, so the search is exact and scales with the vocabulary size rather than quadratically.
Tasks return a neighbour count and the best neighbour per word instead of emitting all pairs.
"""

import string
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from roadflow.llm import words as w
from roadflow.llm.corpus import compute_num_groups, texts
from roadflow.llm.position_index import END, NO_POSITION, PositionIndex
from roadflow.session import stash, materialize_result

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
WORDS_PER_BLOCK = 4096

_POSITIONS_PER_BLOCK = 4096
_ENTRIES_PER_SHARD = 250_000
_ENTRIES_PER_INDEX = 4096
_BLOCK_KEY = ["width", "length", "start", "context"]
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "nearest": pa.string(),
        "nearest_n": pa.int64(),
    }
)


def extract_words(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letters`` is a regex character class without the brackets. Input rows are not deduplicated.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    raw_word = col("run")
    # translate() is much slower than lower(), but is needed to leave non-ASCII uppercase letters unchanged.
    lowercased = when(
        octet_length(raw_word) == char_length(raw_word), lower(raw_word)
    ).otherwise(translate(raw_word, string.ascii_uppercase, string.ascii_lowercase))
    return (
        texts(documents)
        .select("doc_id", explode(matches).alias("run"))
        .select("doc_id", lowercased.alias("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.filter((char_length("word") >= min_length) & (col("n") >= min_count))


def group_spellings(
    vocabulary: DataFrame, min_ratio: int = 2, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its likely preferred spelling.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point. Output columns:

    - ``word``, ``n`` and ``n_near``, the number of neighbours;
    - ``form`` and ``form_n``: the most frequent neighbour (ties broken by code-point order) and its count, or
      nulls unless it is at least ``min_ratio`` times as frequent as the word;
    - ``root``: the last word in the chain of ``form`` links, or the word itself if ``form`` is null.

    Counts are summed per word. Null words and words without a positive count are dropped, and other columns
    are ignored. Words may be of any length. ``words_per_block`` affects performance only, not the result.
    """
    if min_ratio <= 1 or words_per_block < 1:
        raise ValueError(
            "a form must be more frequent than its variants, and a block must hold a word"
        )
    counts = vocabulary.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = stash(counts.filter("word IS NOT NULL AND n > 0"))
    word_forms = materialize_result(
        words.sparkSession,
        lambda: _with_preferred_forms(words, min_ratio, words_per_block),
    )
    # Most words have a null form. Fall back to the word itself so that null join keys do not skew one task.
    keyed = word_forms.withColumn("lead", coalesce("form", "word"))
    return keyed.join(
        _find_roots(word_forms).withColumnRenamed("form", "lead"), "lead", "left"
    ).select(
        "word", "form", coalesce("root", "lead").alias("root"), "n", "n_near", "form_n"
    )


def _with_preferred_forms(
    words: DataFrame, min_ratio: int, words_per_block: int
) -> DataFrame:
    entries = _assign_blocks(words, words_per_block)
    n_shards = compute_num_groups(words, entries.count(), _ENTRIES_PER_SHARD)
    sharded = entries.withColumn(
        "shard", pmod(xxhash64(*_BLOCK_KEY), lit(n_shards)).cast("int")
    )
    neighbours = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: pa.Table.from_batches(
                _search_shard(shard), _NEIGHBOUR_SCHEMA
            ),
            "word string, n_near bigint, nearest string, nearest_n bigint",
        )
    )
    sort_key = when(
        col("n_near") > 0,
        struct((-col("nearest_n")).alias("rarity"), "nearest", "nearest_n"),
    )
    aggregated = (
        words.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            F.min(sort_key).alias("best"),
        )
    )
    form = when(col("best.nearest_n") >= col("n") * min_ratio, col("best"))
    return aggregated.select(
        "word",
        "n",
        "n_near",
        form["nearest"].alias("form"),
        form["nearest_n"].alias("form_n"),
    )


def _assign_blocks(words: DataFrame, words_per_block: int) -> DataFrame:
    """Explode each word into one row per block in which it can have neighbours.

    A block contains words of ``length`` and ``length + 1`` characters. It covers the pairs that first differ within
    ``width`` positions from ``start``, and its words share a ``context``, the characters outside that range. A
    single-position block cannot be split, but its size is bounded by the alphabet.
    """
    word_length = char_length("word")
    start = col("start")
    width = col("width")
    context = concat(left("word", start), right("word", col("length") - start - width))
    half = shiftright(width, 1)
    halves = array(
        *(array(*part) for part in ((start, half), (start + half, width - half)))
    )
    entries = (
        words.select(
            "word", "n", explode(array(word_length, word_length - 1)).alias("length")
        )
        .filter("length >= 0")
        .withColumns({"start": lit(0), "width": col("length"), "context": lit("")})
    )
    finalized = []
    while True:
        sizes = entries.groupBy(*_BLOCK_KEY).count()
        oversized = stash(
            sizes.filter(
                ((col("count") > words_per_block) & (width > 1))
                | (width > _POSITIONS_PER_BLOCK)
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(entries.join(oversized, _BLOCK_KEY, "left_anti"))
        # Drop blocks that contain a single very long word, since they cannot produce a match.
        to_split = entries.join(
            oversized.filter("count > 1"), _BLOCK_KEY, "left_semi"
        ).withColumn("half", explode(halves))
        narrowed = to_split.withColumns(
            {"start": col("half")[0], "width": col("half")[1]}
        ).drop("half")
        entries = stash(narrowed.withColumn("context", context))


def _search_shard(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Search a shard for neighbours in batches of equal-width blocks."""
    shard = shard.append_column(
        "longer", pc.greater(pc.utf8_length(shard["word"]), shard["length"])
    )
    # Sort by descending frequency so that the lowest set bit in a bitset identifies the best match.
    order = [
        *((name, "ascending") for name in (*_BLOCK_KEY, "longer")),
        ("n", "descending"),
        ("word", "ascending"),
    ]
    (entries,) = shard.sort_by(order).combine_chunks().to_batches()
    keys = [entries[name].dictionary_encode().indices.to_numpy() for name in _BLOCK_KEY]
    bounds = w.run_bounds(*keys)
    for first, last in pairwise(
        w.run_bounds(keys[0][bounds[:-1]], bounds[:-1] // _ENTRIES_PER_INDEX)
    ):
        yield _search_blocks(
            entries[bounds[first] : bounds[last]],
            bounds[first : last + 1] - bounds[first],
        )


def _search_blocks(entries: pa.RecordBatch, block_bounds: np.ndarray) -> pa.RecordBatch:
    """Count each entry's neighbours within its block and select the best. Shorter words must come first in a block."""
    width = entries["width"][0].as_py()
    frequencies = entries["n"].to_numpy()
    is_longer = entries["longer"].to_numpy(zero_copy_only=False)
    index = PositionIndex.of(
        _to_code_point_matrix(
            entries["word"], entries["start"].to_numpy(), width + is_longer, width + 2
        )
    )
    n_shorter = np.add.reduceat(~is_longer, block_bounds[:-1], dtype=np.int64)
    bounds = block_bounds[:-1], block_bounds[:-1] + n_shorter, block_bounds[1:]
    first, middle, end = (np.repeat(bound, np.diff(block_bounds)) for bound in bounds)
    # An insertion at the end of a word is handled by the block that covers the last position.
    edit_limit = width + (
        entries["start"].to_numpy() + width == entries["length"].to_numpy()
    )

    by_frequency = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(by_frequency)
    counts = np.zeros(len(frequencies), np.int64)
    best_rank = np.full(len(frequencies), NO_POSITION)
    searches = (
        (0, ~is_longer, first, middle),
        (1, ~is_longer, middle, end),
        (-1, is_longer, first, middle),
    )
    for shift, probe_mask, starts, ends in searches:
        if len(probes := np.flatnonzero(probe_mask & (starts < ends))):
            n_matches, first_match = index.one_edit_away(
                probes, starts[probes], ends[probes], shift, edit_limit[probes]
            )
            counts[probes] += n_matches
            np.minimum.at(
                best_rank, probes[n_matches > 0], ranks[first_match[n_matches > 0]]
            )
    matched = np.flatnonzero(counts)
    nearest = by_frequency[best_rank[matched]]
    words = entries["word"]
    return pa.record_batch(
        [
            words.take(matched),
            counts[matched],
            words.take(nearest),
            frequencies[nearest],
        ],
        _NEIGHBOUR_SCHEMA,
    )


def _to_code_point_matrix(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray, n_cols: int
) -> np.ndarray:
    """Return a substring of each word as a row of code points, padded with ``END``."""
    code_points = np.frombuffer(
        w.buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    offsets = w.offsets_of(pc.utf8_length(words).to_numpy())[:-1] + starts
    rows = np.full((len(words), n_cols), END, np.int32)
    rows.ravel()[w.concat_ranges(np.arange(len(words)) * n_cols, lengths)] = (
        code_points[w.concat_ranges(offsets, lengths)]
    )
    return rows


def _find_roots(word_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``form`` that is itself a variant of another word.

    Uses pointer jumping, which doubles the distance covered per iteration. Counts grow geometrically along a
    chain, so only a few iterations are needed.
    """
    links = word_forms.filter("form IS NOT NULL").select(
        col("word").alias("form"), col("form").alias("root")
    )
    links = stash(links.join(word_forms.select("form").distinct(), "form", "left_semi"))
    while True:
        next_hops = links.select(col("form").alias("root"), col("root").alias("beyond"))
        joined = stash(links.join(next_hops, "root", "left"))
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return links
        links = joined.select("form", coalesce("beyond", "root").alias("root"))
