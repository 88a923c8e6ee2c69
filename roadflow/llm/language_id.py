"""Language identification with span detection for mixed-language text.

Each word's script restricts its candidate languages, which are scored with a naive Bayes model over character
n-grams. Viterbi decoding then finds the best label sequence for the whole text, with a penalty for every
language switch. The document's language is the one whose spans contain the most letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from roadflow.llm import words as w
from roadflow.llm.corpus import drop_null_ids, text, texts
from roadflow.llm.viterbi import decode_labels
from roadflow.session import stash

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2000
PART_BYTES = 32 << 20
SWITCH_PENALTY = 12.0

# Unicode ranges of the major scripts. All other letters fall into one catch-all script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(_SCRIPT_RANGES)
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_ORDERS = (1, 2, 3, 4)
_NUM_FEATURES = 1 << 16
# Layout of a language's count vector: n-gram counts, followed by letter counts per script.
_COUNTS_PER_LANGUAGE = _NUM_FEATURES + _OTHER_SCRIPT + 1
# The score matrix is words x languages, so text slices shrink above this many languages to bound memory.
_LANGUAGES_PER_SLICE = 16
# Cap per-word evidence so that one word cannot outweigh the penalty for switching language and back.
_MAX_EVIDENCE = 8.0
_SPAN_SCHEMA = (
    StructType().add("start", "long").add("end", "long").add("lang", "string")
)
_PREDICTION_SCHEMA = (
    StructType()
    .add("lang", "string")
    .add("score", "double")
    .add("spans", ArrayType(_SPAN_SCHEMA))
)


@dataclass(frozen=True)
class LanguageModel:
    """A script mask and a row of hashed n-gram log probabilities for each of the ``languages``.

    The log probabilities are broadcast in ``parts`` of bounded size, so a model is only valid within its session.
    """

    languages: list[str]
    scripts: np.ndarray
    parts: list[Broadcast]

    def log_probabilities(self) -> Iterator[np.ndarray]:
        """Yield one row per language. The first part is cached in memory; the rest are read from executor disk."""
        for index, part in enumerate(self.parts):
            # With I/O encryption enabled, Spark passes the broadcast value directly and leaves no file to read.
            on_disk = index > 0 and not hasattr(part, "_value")
            yield from part.load_from_path(part._path) if on_disk else part.value


def fit_language_model(
    documents: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    part_bytes: int = PART_BYTES,
) -> LanguageModel:
    """Fit a model on the documents that have a ``lang`` other than ``und``.

    Each language is trained on a deterministic random sample of about ``documents_per_language`` whole documents.
    Any number of languages is supported, at 256 KiB each. They are counted, broadcast and scored in parts of
    at most ``part_bytes``, with at least one language per part. The part size does not affect predictions.
    """
    labelled_df = texts(documents, col("lang").cast("string").alias("lang")).filter(
        col("lang") != UNDETERMINED
    )
    doc_counts = (
        labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang").collect()
    )
    languages = [row.lang for row in doc_counts]
    scripts = np.zeros((len(languages), _OTHER_SCRIPT + 1), bool)
    parts = []
    if not languages:
        return LanguageModel(languages, scripts, parts)

    languages_per_part = max(part_bytes // (4 * _NUM_FEATURES), 1)
    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = get(
        lit([documents_per_language / row["count"] for row in doc_counts]), language_id
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40) < sample_fraction
    )
    partial_counts_df = sample_df.select(
        "text", language_id.alias("language")
    ).mapInArrow(
        lambda batches: _count(batches, languages_per_part),
        "cell bigint, amount double",
    )
    counts_df = stash(
        partial_counts_df.groupBy("cell").agg(F.sum("amount").alias("amount"))
    )
    for start in range(0, len(languages), languages_per_part):
        end = min(start + languages_per_part, len(languages))
        log_probabilities, scripts[start:end] = _estimate_parameters(
            counts_df, start, end
        )
        parts.append(documents.sparkSession.sparkContext.broadcast(log_probabilities))
    return LanguageModel(languages, scripts, parts)


def predict_language(
    text_col: Column, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Predict the language of a text column as a struct of ``lang``, ``score`` and ``spans``.

    ``score``, from 0 to 1, is the fraction of letters in the predicted language times the model's confidence
    in them; it is 0 for a script that no trained language uses. ``spans`` segment the text by language, as
    character ranges. Ties go to the language with more training documents. A text without letters, or any
    text if the model has no languages, is ``und`` with score 0 and no spans.
    """
    max_bytes = (
        w.SLICE_BYTES
        * _LANGUAGES_PER_SLICE
        // max(len(model.languages), _LANGUAGES_PER_SLICE)
        + 1
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(batch[rows], model, switch_penalty)
                for rows in w.slice_by_bytes(batch, max_bytes)
            ]
        )

    return predict(text_col)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` and ``spans`` for every row; see ``predict_language``."""
    predictions_df = texts(documents).select(
        "doc_id", predict_language(col("text"), model, switch_penalty).alias("language")
    )
    return predictions_df.select("doc_id", "language.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``. Preserves all columns and does not shuffle."""
    return drop_null_ids(documents).filter(
        predict_language(text(), model)["score"] > max(min_score, 0.0)
    )


@dataclass(frozen=True)
class _Spellings:
    """Character-level features of distinct words.

    ``letters`` and ``script`` hold each word's letter count and dominant script. ``features`` holds the hashed
    n-grams, and ``owners`` the word index of each n-gram.
    """

    letters: np.ndarray
    script: np.ndarray
    features: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, spaced_words: pa.Array) -> "_Spellings":
        lowered = pc.utf8_lower(spaced_words.cast(pa.large_string()))
        code_points = np.frombuffer(
            (" " + w.buffers(lowered)[0].tobytes().decode()).encode("utf-32-le"), "<u4"
        )
        word_idx = np.r_[
            np.repeat(np.arange(len(lowered)), pc.utf8_length(lowered).to_numpy()),
            len(lowered),
        ]
        script_ids = _get_script_ids(code_points)
        is_letter = script_ids >= 0
        n_scripts = _OTHER_SCRIPT + 1
        by_script = np.bincount(
            word_idx[is_letter] * n_scripts + script_ids[is_letter],
            minlength=len(lowered) * n_scripts,
        )
        by_script = by_script.reshape(-1, n_scripts)

        # Treat non-letters as boundaries: an n-gram may start or end with one but not cross it.
        symbols = np.where(is_letter, code_points, 1).astype(np.uint64)
        features, owners = [], []
        for order in _NGRAM_ORDERS:
            n_windows = max(len(code_points) - order + 1, 0)
            is_valid = (
                is_letter[:n_windows] | is_letter[order - 1 :]
                if order <= 2
                else np.ones(n_windows, bool)
            )
            for offset in range(1, order - 1):
                is_valid &= is_letter[offset : offset + n_windows]
            features.append(
                (
                    w.hash_ngrams(symbols, order)[is_valid] % np.uint64(_NUM_FEATURES)
                ).astype(np.int32)
            )
            owners.append(word_idx[:n_windows][is_valid].astype(np.int32))
        return cls(
            by_script.sum(axis=1),
            by_script.argmax(axis=1),
            np.concatenate(features),
            np.concatenate(owners),
        )


def _get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the script id of each code point, or -1 for non-letters."""
    lookup = np.full(int(code_points.max()) + 1, _OTHER_SCRIPT, np.int8)
    for script_id, ranges in enumerate(_SCRIPT_RANGES.values()):
        for first, last in ranges:
            lookup[first : last + 1] = script_id
    observed = np.flatnonzero(np.bincount(code_points))
    lookup[
        [
            code_point
            for code_point in observed.tolist()
            if not chr(code_point).isalpha()
        ]
    ] = -1
    return lookup[code_points]


def _count(
    batches: Iterator[pa.RecordBatch], max_buffered_languages: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and letters per language, flushing the least recently used language when the buffer overflows."""
    counts_by_language: dict[int, np.ndarray] = {}

    def flush_lru() -> pa.RecordBatch:
        language_id = next(iter(counts_by_language))
        counts = counts_by_language.pop(language_id)
        nonzero_idx = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "cell": language_id * _COUNTS_PER_LANGUAGE + nonzero_idx,
                "amount": counts[nonzero_idx],
            }
        )

    for batch in w.split_text_batches(batches):
        for language_id in batch["language"].unique().to_pylist():
            codes, vocab = w.Words.of(
                batch["text"].filter(pc.equal(batch["language"], language_id))
            ).encoded()
            spellings = _Spellings.of(vocab)
            word_counts = np.bincount(codes, minlength=len(vocab))
            ngram_counts = np.bincount(
                spellings.features, word_counts[spellings.owners], _NUM_FEATURES
            )
            letter_counts = np.bincount(
                spellings.script, word_counts * spellings.letters, _OTHER_SCRIPT + 1
            )
            counts_by_language[language_id] = (
                counts_by_language.pop(language_id, 0.0)
                + np.r_[ngram_counts, letter_counts]
            )
            if len(counts_by_language) > max_buffered_languages:
                yield flush_lru()
    while counts_by_language:
        yield flush_lru()


def _estimate_parameters(
    counts_df: DataFrame, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram log probabilities and script masks for language ids in ``[start, end)``."""
    cells = counts_df.filter(
        col("cell").between(
            start * _COUNTS_PER_LANGUAGE, end * _COUNTS_PER_LANGUAGE - 1
        )
    ).toArrow()
    counts = np.zeros((end - start, _COUNTS_PER_LANGUAGE))
    counts.ravel()[cells["cell"].to_numpy() - start * _COUNTS_PER_LANGUAGE] = cells[
        "amount"
    ].to_numpy()
    ngram_counts = counts[:, :_NUM_FEATURES]
    letter_counts = counts[:, _NUM_FEATURES:]
    # Interpolate with a uniform distribution: unlike additive smoothing, its effect is independent of training size.
    probs = (
        0.99 * ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / _NUM_FEATURES
    )
    return np.log(probs).astype(
        np.float32
    ), letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True)


def _score_words(
    spellings: _Spellings, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-language scores, shifted so the best is 0, and whether any language uses its script."""
    n_words = len(spellings.letters)
    scores = np.column_stack(
        [
            np.bincount(spellings.owners, row[spellings.features], n_words)
            for row in model.log_probabilities()
        ]
    )
    is_candidate = model.scripts.T[spellings.script]
    has_known_script = is_candidate.any(axis=1)
    scores = np.where(is_candidate, scores / len(_NGRAM_ORDERS), -np.inf)
    scores[~has_known_script] = 0
    scores -= scores.max(axis=1, keepdims=True)
    return (
        np.where(np.isinf(scores), -np.inf, np.maximum(scores, -_MAX_EVIDENCE)),
        has_known_script,
    )


def _predict(batch: pa.Array, model: LanguageModel, switch_penalty: float) -> pa.Array:
    n_docs, n_langs = len(batch), len(model.languages)
    if not n_langs:
        return pa.array(
            [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * n_docs,
            to_arrow_type(_PREDICTION_SCHEMA),
        )
    words = w.Words.of(batch)
    codes, vocab = words.encoded()
    spellings = _Spellings.of(vocab)
    scores, has_known_script = _score_words(spellings, model)
    alpha_word_idx = np.flatnonzero(spellings.letters[codes])
    codes, doc_idx, bounds = (
        codes[alpha_word_idx],
        words.owners[alpha_word_idx],
        np.searchsorted(alpha_word_idx, words.bounds),
    )
    labels = decode_labels(scores, codes, bounds, switch_penalty)

    letter_counts = spellings.letters[codes]
    coverage = np.bincount(
        doc_idx * n_langs + labels,
        letter_counts * has_known_script[codes],
        n_docs * n_langs,
    ).reshape(n_docs, n_langs)
    top_lang = coverage.argmax(axis=1)
    in_top_lang = labels == top_lang[doc_idx]
    logits = np.column_stack(
        [
            np.bincount(doc_idx[in_top_lang], column[codes[in_top_lang]], n_docs)
            for column in scores.T
        ]
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    letter_fraction = coverage.max(axis=1) / np.maximum(
        np.bincount(doc_idx, letter_counts, n_docs), 1
    )
    score = letter_fraction * odds[np.arange(n_docs), top_lang] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    run_starts = w.run_bounds(doc_idx, labels)[:-1]
    starts, ends = _span_ranges(batch, alpha_word_idx[run_starts], doc_idx[run_starts])
    spans = pa.StructArray.from_arrays(
        [starts, ends, lang_names.take(labels[run_starts])], ["start", "end", "lang"]
    )
    span_lists = w.list_array(
        spans, np.searchsorted(doc_idx[run_starts], np.arange(n_docs + 1))
    )
    lang = lang_names.take(np.where(np.diff(bounds) > 0, top_lang, n_langs))
    return pa.StructArray.from_arrays(
        [lang, score, span_lists], ["lang", "score", "spans"]
    )


def _span_ranges(
    batch: pa.Array, first_word_idx: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and end character offsets, given its first word. A text's spans cover all of it."""
    data, offsets = w.newline_terminated_buffers(batch)
    is_space = w.is_whitespace(data)
    positions = np.flatnonzero(~is_space & np.r_[True, is_space[:-1]])[first_word_idx]
    continuation_idx = np.flatnonzero((data & 0xC0) == 0x80)
    positions = positions - np.searchsorted(continuation_idx, positions)
    offsets = offsets - np.searchsorted(continuation_idx, offsets)
    doc_bounds = w.run_bounds(doc_idx)
    starts = positions - offsets[doc_idx]
    starts[doc_bounds[:-1]] = 0
    ends = np.roll(starts, -1)
    ends[doc_bounds[1:] - 1] = (np.diff(offsets) - 1)[doc_idx[doc_bounds[:-1]]]
    return starts, ends
