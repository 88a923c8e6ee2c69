"""Cross-document substring deduplication using super-k-mer partitioning.

A window is a fixed number of consecutive words in a document. Its minimiser is the smallest hash of its
short n-grams, so identical windows always share a minimiser and adjacent windows usually do. Consecutive
windows with the same minimiser are shuffled to its bucket as a single string, a super-k-mer. This shuffles
about three copies of the text instead of one per word of the window. Each bucket is sorted to group identical
windows. Matches are verified against the text, so hash collisions cannot cause false removals.

Three measures prevent bucket skew from repeated passages or n-grams: super-k-mers are deduplicated map-side
within each batch, windows with a frequent minimiser are partitioned by their own hashes, and each bucket
incrementally discards the duplicates it has already found.

A large corpus has far more buckets than tasks. Shuffle blocks are then partitioned by task, so they stay large
enough to compress well. Each task splits its blocks by bucket, and Spark sorts the smaller blocks on disk.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm import words as w
from roadflow.llm.corpus import (
    corpus_bytes,
    compute_num_groups,
    texts,
    deduplicated_texts,
)
from roadflow.llm.heavy_hitters import SUMMARY_SCHEMA, merge_summaries, summarize
from roadflow.session import shuffle_partitions

BUCKET_BYTES = 8 << 20
TASKS = 256

_PHRASE_WORDS = 3
_COPIES_OF_TEXT = 3
_COUNTERS = 1 << 15
_BYTES_PER_WORD = 8
# Larger text batches produce larger shuffle blocks, which compress better.
_BYTES_PER_MAILING = 4 << 20

# A shuffle block with null ``packed`` holds duplicate spans that were already found map-side.
_PARCELS = pa.schema(
    {"address": pa.int32(), "places": pa.binary(), "packed": pa.binary()}
)
_CUTS = "doc_id bigint, start bigint, end bigint"
_RESULT = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
    tasks: int = TASKS,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are compared on the original text. Repeats within a document and texts shorter than a window
    are kept. Rows with duplicate ids are deduplicated by keeping the longest text.

    Returns one row per document: ``doc_id``, ``text`` (the remaining words joined by spaces), ``n_words``,
    ``n_removed`` and ``removed`` (the removed word ranges). ``bucket_bytes`` limits memory use without affecting
    the result. Buckets are distributed over up to ``tasks`` tasks, or the shuffle partition count if larger.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    packed_bytes = _COPIES_OF_TEXT * corpus_bytes(documents)
    n_buckets = compute_num_groups(documents, packed_bytes, bucket_bytes)
    kmers_per_bucket = packed_bytes / n_buckets / (window * _BYTES_PER_WORD)
    hot_keys = _frequent_minimisers(
        texts(documents), window, max(2, kmers_per_bucket / 4)
    )
    unique_docs = deduplicated_texts(documents)
    tasks, schema = min(
        n_buckets, max(tasks, shuffle_partitions(documents.sparkSession))
    ), from_arrow_schema(_PARCELS)
    buckets_per_task = -(-n_buckets // tasks)
    mapped = unique_docs.mapInArrow(
        lambda batches: _emit_shuffle_blocks(
            batches, window, tasks, hot_keys, buckets_per_task
        ),
        schema,
    )
    blocks = mapped.repartitionById(tasks, "address")
    if buckets_per_task > 1:
        bucket_blocks = blocks.mapInArrow(
            lambda batches: _split_by_bucket(batches, 2 * bucket_bytes), schema
        )
        blocks = bucket_blocks.sortWithinPartitions("address")
    duplicate_spans = (
        blocks.mapInArrow(
            lambda batches: _find_duplicate_spans(batches, window, 2 * bucket_bytes),
            _CUTS,
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("cuts"))
    )
    return unique_docs.join(duplicate_spans, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT
    )


@dataclass(frozen=True)
class _SuperKmers:
    """A columnar batch of super-k-mers: ``packed`` text, document id, starting word offset and bucket."""

    packed: pa.Array
    doc_ids: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray

    def __getitem__(self, idx: np.ndarray) -> "_SuperKmers":
        return _SuperKmers(
            self.packed.take(idx),
            self.doc_ids[idx],
            self.starts[idx],
            self.buckets[idx],
        )

    @classmethod
    def of(cls, parts: list["_SuperKmers"]) -> "_SuperKmers":
        return cls(
            pa.concat_arrays([part.packed for part in parts]),
            np.concatenate([part.doc_ids for part in parts]),
            np.concatenate([part.starts for part in parts]),
            np.concatenate([part.buckets for part in parts]),
        )

    @classmethod
    def unwrapped(cls, block: dict) -> "_SuperKmers":
        doc_ids, starts, sizes, buckets = w.decompress(block["places"], 4)
        return cls(
            w.binary_array(w.decompress_bytes(block["packed"]), w.offsets_of(sizes)),
            doc_ids,
            starts,
            buckets,
        )

    def parcels(self, partition_ids: np.ndarray) -> Iterator[dict]:
        """Yield one compressed shuffle block per run of super-k-mers with the same partition id."""
        data, offsets = w.buffers(self.packed)
        metadata = np.array([self.doc_ids, self.starts, np.diff(offsets), self.buckets])
        for start, end in pairwise(w.run_bounds(partition_ids).tolist()):
            packed = w.compress_bytes(data[offsets[start] : offsets[end]])
            yield {
                "address": int(partition_ids[start]),
                "places": w.compress(*metadata[:, start:end]),
                "packed": packed,
            }


def _compute_minimisers(
    words: w.Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the minimiser of every window."""
    ngram_size = min(_PHRASE_WORDS, window)
    min_hashes = w.hash_ngrams(hashes, ngram_size)
    covered = ngram_size
    while covered < window:
        step = min(covered - ngram_size + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    starts = words.runs(window)
    return starts, w.splitmix64(min_hashes[starts]).view(np.int64)


def _run_bounds(
    starts: np.ndarray, keys: np.ndarray, doc_idx: np.ndarray, window: int
) -> np.ndarray:
    """Split windows into length-capped runs with the same key and document. Only repetitive text reaches the cap."""
    bounds = w.run_bounds(keys, doc_idx[starts])
    max_run = 4 * window
    n_splits = (np.diff(bounds) + max_run - 1) // max_run
    return np.r_[
        np.repeat(bounds[:-1], n_splits)
        + max_run * w.concat_ranges(np.zeros_like(n_splits), n_splits),
        len(starts),
    ]


def _frequent_minimisers(
    documents: DataFrame, window: int, min_count: float
) -> np.ndarray:
    """Find minimisers with at least ``min_count`` super-k-mers. The result size is bounded by ``_COUNTERS``."""

    def iter_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in w.split_text_batches(batches):
            words = w.Words.of(batch["text"])
            starts, keys = _compute_minimisers(words, words.hashes(), window)
            yield keys[_run_bounds(starts, keys, words.owners, window)[:-1]]

    summaries = documents.select("text").mapInArrow(
        lambda batches: summarize(iter_minimisers(batches), _COUNTERS), SUMMARY_SCHEMA
    )
    hot_keys = merge_summaries(summaries, _COUNTERS).filter(col("weight") >= min_count)
    return np.array([row.key for row in hot_keys.collect()], np.int64)


def _emit_shuffle_blocks(
    batches: Iterator[pa.RecordBatch],
    window: int,
    tasks: int,
    hot_keys: np.ndarray,
    buckets_per_task: int = 1,
) -> Iterator[pa.RecordBatch]:
    """For each text batch, yield one compressed shuffle block per task plus the duplicate spans found map-side."""
    for batch in w.split_text_batches(batches, _BYTES_PER_MAILING):
        words = w.Words.of(batch["text"])
        hashes, doc_idx = words.hashes(), words.owners
        starts, keys = _compute_minimisers(words, hashes, window)
        is_hot = np.isin(keys, hot_keys)
        keys[is_hot] = w.hash_ngrams(hashes, window)[starts[is_hot]].view(np.int64)
        bounds = _run_bounds(starts, keys, doc_idx, window)
        bucket, task = np.divmod(keys[bounds[:-1]] % (tasks * buckets_per_task), tasks)
        order = np.argsort(task, kind="stable")
        task = task[order]
        first = starts[bounds[:-1]][order]
        length = np.diff(bounds)[order] + window - 1
        doc_ids = batch["doc_id"].to_numpy()[doc_idx[first]]
        word_offsets = first - words.bounds[doc_idx[first]]
        kmers = _SuperKmers(
            words.joined(first, length), doc_ids, word_offsets, bucket[order]
        )

        is_dup = _duplicate_mask(
            kmers.packed.dictionary_encode().indices.to_numpy(), kmers.doc_ids
        )
        spans = _merge_ranges(
            kmers.doc_ids[is_dup],
            kmers.starts[is_dup],
            kmers.starts[is_dup] + length[is_dup],
        )
        span_block = {
            "address": batch["doc_id"][0].as_py() % tasks,
            "places": w.compress(*spans),
        }
        to_shuffle = np.flatnonzero(~is_dup)
        yield pa.RecordBatch.from_pylist(
            [span_block, *kmers[to_shuffle].parcels(task[to_shuffle])], _PARCELS
        )


def _iter_shuffle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (block for batch in batches for block in batch.to_pylist())


def _split_by_bucket(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's shuffle blocks by bucket, flushing whenever the buffer exceeds ``limit`` bytes."""

    def repack_by_bucket(kmers: _SuperKmers) -> pa.RecordBatch:
        kmers = kmers[np.argsort(kmers.buckets, kind="stable")]
        return pa.RecordBatch.from_pylist(list(kmers.parcels(kmers.buckets)), _PARCELS)

    buffer, buffer_bytes = [], 0
    for block in _iter_shuffle_blocks(batches):
        if block["packed"] is None:
            yield pa.RecordBatch.from_pylist([block], _PARCELS)
            continue
        buffer.append(_SuperKmers.unwrapped(block))
        buffer_bytes += buffer[-1].packed.nbytes
        if buffer_bytes > limit:
            yield repack_by_bucket(_SuperKmers.of(buffer))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield repack_by_bucket(_SuperKmers.of(buffer))


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from shuffle blocks, which must be sorted by bucket."""
    for _, blocks in groupby(_iter_shuffle_blocks(batches), itemgetter("address")):
        for spans in _find_bucket_duplicate_spans(blocks, window, limit):
            yield pa.record_batch(list(spans), ["doc_id", "start", "end"])


def _find_bucket_duplicate_spans(
    blocks: Iterator[dict], window: int, limit: int
) -> Iterator[Iterable[np.ndarray]]:
    """Yield one bucket's duplicate spans, evicting fully duplicated super-k-mers when over ``limit`` bytes."""
    buffer, buffer_bytes = [], 0
    for block in blocks:
        if block["packed"] is None:
            yield w.decompress(block["places"], 3)
            continue
        buffer.append(_SuperKmers.unwrapped(block))
        buffer_bytes += buffer[-1].packed.nbytes
        if buffer_bytes > limit:
            spans, retained = _judge(_SuperKmers.of(buffer), window)
            yield spans
            buffer = [retained]
            buffer_bytes = retained.packed.nbytes
            limit = max(limit, 2 * retained.packed.nbytes)
    if buffer:
        yield _judge(_SuperKmers.of(buffer), window)[0]


def _judge(
    kmers: _SuperKmers, window: int
) -> tuple[tuple[np.ndarray, ...], _SuperKmers]:
    """Return the spans duplicated from an earlier document, and the super-k-mers with any non-duplicate window."""
    words = w.Words.of(kmers.packed)
    starts = words.runs(window)
    hashes = w.hash_ngrams(words.hashes(), window)[starts]
    order = np.argsort(hashes)
    same_hash = hashes[order[1:]] == hashes[order[:-1]]
    candidates = starts[
        np.sort(order[np.r_[False, same_hash] | np.r_[same_hash, False]])
    ]
    kmer_idx = words.owners[candidates]
    text_codes = (
        words.joined(candidates, np.full(len(candidates), window))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_dup = _duplicate_mask(text_codes, kmers.doc_ids[kmer_idx])
    candidates = candidates[is_dup]
    kmer_idx = kmer_idx[is_dup]
    span_starts = kmers.starts[kmer_idx] + candidates - words.bounds[kmer_idx]
    keep_mask = (
        np.bincount(kmer_idx, minlength=len(kmers.starts)) < words.counts - window + 1
    )
    return (
        _merge_ranges(kmers.doc_ids[kmer_idx], span_starts, span_starts + window),
        kmers[np.flatnonzero(keep_mask)],
    )


def _duplicate_mask(text_codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose text also occurs in a document with a smaller id."""
    order = np.lexsort((doc_ids, text_codes))
    bounds = w.run_bounds(text_codes[order])
    is_dup = np.empty(len(order), bool)
    is_dup[order] = doc_ids[order] > np.repeat(
        doc_ids[order[bounds[:-1]]], np.diff(bounds)
    )
    return is_dup


def _merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    shift = np.cumsum(np.r_[True, doc_ids[1:] != doc_ids[:-1]][: len(doc_ids)]) << 32
    max_ends = np.maximum.accumulate(ends + shift)
    bounds = w.run_bounds(np.cumsum(starts + shift > np.r_[-1, max_ends][:-1]))
    return doc_ids[bounds[:-1]], starts[bounds[:-1]], (max_ends - shift)[bounds[1:] - 1]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.split_text_batches(batches):
        words = w.Words.of(batch["text"])
        span_doc_idx = np.repeat(
            np.arange(len(batch)),
            pc.list_value_length(batch["cuts"]).fill_null(0).to_numpy(),
        )
        spans = batch["cuts"].flatten()
        doc_idx, starts, ends = _merge_ranges(
            span_doc_idx, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )
        keep_mask = np.ones(len(words.spaced), bool)
        keep_mask[w.concat_ranges(words.bounds[doc_idx] + starts, ends - starts)] = (
            False
        )
        n_removed = np.bincount(doc_idx, ends - starts, len(batch)).astype(np.int64)
        data, offsets = w.buffers(words.spaced.filter(keep_mask))
        remaining_text = w.binary_array(
            data, offsets[w.offsets_of(words.counts - n_removed)]
        ).cast(pa.string())
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.ascii_rtrim(remaining_text, " "),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": w.list_array(
                    removed_spans, np.searchsorted(doc_idx, np.arange(len(batch) + 1))
                ),
            }
        )
