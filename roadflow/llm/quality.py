"""A quality classifier using gradient-boosted trees over document-level text statistics.

The statistics are computed in a single pass without a shuffle, and reused for both training and scoring.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from roadflow.llm import words as w
from roadflow.llm.boosting import BoostedTrees
from roadflow.llm.corpus import texts

MAX_TRAINING_ROWS = 30_000

_SAMPLING_RANGE = 1 << 40
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "markup": b"<>[]{}|\\/=_`~^",
    "symbols": b"#$%&*+@",
    "blanks": b" \t\r\v\f",
    "line_feeds": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTIC_NAMES = (
    "words",
    "lines",
    *(f"share_of_{byte_class}" for byte_class in _BYTE_CLASSES),
    "mean_word_length",
    "word_length_spread",
    "share_of_short_words",
    "share_of_long_words",
    "share_of_distinct_words",
    "share_of_commonest_word",
    "share_of_distinct_triples",
    "share_of_commonest_triple",
    "words_per_line",
    "share_of_distinct_lines",
    "share_of_finished_lines",
)


def compute_document_statistics(documents_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, a feature array in ``STATISTIC_NAMES`` order.

    Ratios with a zero denominator are 0, so empty texts still get valid statistics.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.split_text_batches(batches):
            features = _compute_statistics(batch["text"]).astype(np.float32)
            feature_arrays = w.list_array(
                features.ravel(), np.arange(len(batch) + 1) * len(STATISTIC_NAMES)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "statistics": feature_arrays}
            )

    return texts(documents_df).mapInArrow(
        extract_features, "doc_id bigint, statistics array<float>"
    )


def fit_quality_model(
    stats_df: DataFrame, labels_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train a binary classifier on the documents with a ``label`` of 0 or 1.

    The trees are fitted on a deterministic random sample of at most ``max_rows`` labelled rows. Null and
    invalid labels are ignored, and multiple labels for the same document are averaged.
    """
    targets_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    labelled_df = stats_df.join(targets_df, "doc_id").withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE))
    )
    # Downsample first so the final sort sees roughly max_rows rows, regardless of how many are labelled.
    sampled_df = labelled_df.filter(
        col("draw") < _SAMPLING_RANGE * 1.2 * max_rows / max(labelled_df.count(), 1)
    )
    examples = sampled_df.orderBy("draw", "statistics").limit(max_rows).toArrow()
    return BoostedTrees.fit(
        _to_feature_matrix(examples["statistics"]), examples["label"].to_numpy()
    )


def score_quality(stats_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probabilities(
                        _to_feature_matrix(batch["statistics"])
                    ),
                }
            )

    return stats_df.select("doc_id", "statistics").mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _to_feature_matrix(feature_arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(feature_arrays)
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
        .astype(np.float64)
    )


def _compute_statistics(text_array: pa.Array) -> np.ndarray:
    n_docs = len(text_array)
    data, offsets = w.buffers(text_array)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.int32)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = (
        np.repeat(np.arange(n_docs, dtype=np.int32) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    class_counts = np.bincount(flat_indices, minlength=n_docs * n_classes).reshape(
        n_docs, n_classes
    )[:, :-1]

    words = w.Words.of(text_array)
    doc_indices, hashes = words.owners, words.hashes()
    lengths = pc.binary_length(words.spaced).to_numpy() - 1.0
    trigram_starts = words.runs(3)

    doc_lines = pc.split_pattern(text_array, "\n")
    lines = pc.ascii_trim_whitespace(doc_lines.flatten())
    non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_blank)
    line_doc_indices = np.repeat(np.arange(n_docs), pc.list_value_length(doc_lines))[
        non_blank
    ]
    line_data, line_offsets = w.buffers(lines)
    has_end_punctuation = np.isin(line_data[line_offsets[1:] - 1], list(b".!?\"'"))
    line_counts = np.bincount(line_doc_indices, minlength=n_docs)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, n_docs) / np.maximum(words.counts, 1)

    return np.column_stack(
        [
            words.counts,
            line_counts,
            class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            average_over_words(lengths),
            np.sqrt(
                np.maximum(
                    average_over_words(lengths**2) - average_over_words(lengths) ** 2, 0
                )
            ),
            average_over_words(lengths <= 3),
            average_over_words(lengths >= 20),
            *_diversity_ratios(doc_indices, hashes, n_docs),
            *_diversity_ratios(
                doc_indices[trigram_starts],
                w.hash_ngrams(hashes, 3)[trigram_starts],
                n_docs,
            ),
            words.counts / np.maximum(line_counts, 1),
            _diversity_ratios(line_doc_indices, w.hash_values(lines), n_docs)[0],
            np.bincount(line_doc_indices, has_end_punctuation, n_docs)
            / np.maximum(line_counts, 1),
        ]
    )


def _diversity_ratios(
    doc_indices: np.ndarray, hashes: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct-item ratio and the relative frequency of its most common item."""
    hash_bits = np.uint64(40)
    keys = doc_indices.astype(np.uint64) << hash_bits | hashes >> (
        np.uint64(64) - hash_bits
    )
    keys, key_counts = np.unique(keys, return_counts=True)
    key_doc_indices = (keys >> hash_bits).astype(np.int64)
    max_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_counts, key_doc_indices, key_counts)
    item_counts = np.maximum(np.bincount(doc_indices, minlength=n_docs), 1)
    return (
        np.bincount(key_doc_indices, minlength=n_docs) / item_counts,
        max_counts / item_counts,
    )
