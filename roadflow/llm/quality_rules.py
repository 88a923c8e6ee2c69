"""Quality rules with adaptive thresholds per language and source.

No single cutoff suits all text: German words are long, and programming forums are full of symbols. Each
signal is therefore sketched per language and source, and a document fails if it lies far outside its group's
interquartile range (Tukey's fences). Unlike a fixed percentile cutoff, this removes nothing from a clean group.
Groups with too few documents fall back to the merged sketches of their language, then of the whole corpus.

Documents must also have ``lang`` and ``source`` columns, in which null is a valid group key. Rows are evaluated
without deduplication, so duplicates count towards the sketches and get the same result. Thresholds are
inclusive. Document text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    create_map,
    explode,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from roadflow.llm import quantile_sketch
from roadflow.llm import words as w
from roadflow.llm.corpus import drop_null_ids, skew_aware_left_join, text, row_struct
from roadflow.session import stash

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_GROUP_KEY = ["lang", "source"]
_MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class Signal:
    """A ratio of two ``COUNT_COLUMNS``, flagged when too high or, if ``two_sided``, also when too low.

    ``least_spread`` is a floor on the interquartile range. Without it, a single symbol would fail a document in
    a group where most have none, as would any deviation from a heavily duplicated text.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, which is null for a text without words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.08),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.08),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for the document quality checks.

    The base rules apply to every group: a document needs at least ``min_words`` words, of which at most
    ``max_repeat_percent`` percent are repeated. Each of the ``signals`` may lie up to ``reach`` times the
    interquartile range outside the quartiles. A group uses its own quartiles if it has at least
    ``min_documents`` non-blank documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_documents: int = 100


def compute_quality_counts(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, any ``extra_cols`` and the ``COUNT_COLUMNS`` for each row.

    - ``n_words`` and ``word_chars``: words, and the code points they contain;
    - ``n_symbols``: characters listed in ``SYMBOLS``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a ``REPEAT_WINDOW``-gram that occurs more than once in the text.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [_count(texts[batch_slice]) for batch_slice in w.slice_by_bytes(texts)]
            )

    key_cols = F.col("doc_id").cast("long"), *(
        F.col(name).cast("string") for name in _GROUP_KEY
    )
    counts_df = drop_null_ids(documents_df).select(
        *key_cols, *extra_cols, compute_counts(text()).alias("counts")
    )
    return counts_df.select("*", "counts.*").drop("counts")


def sketch_signals(counts_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal``. Union two results to combine their corpora."""
    signal_map = create_map(
        *(col for signal in rules.signals for col in (lit(signal.name), signal.value()))
    )
    signals_df = counts_df.select(
        *_GROUP_KEY, explode(signal_map).alias("signal", "value")
    )
    return quantile_sketch.build_sketch(
        signals_df, [*_GROUP_KEY, "signal"], F.col("value")
    )


def fit_thresholds(sketches_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the ``documents`` count and a ``(low, high)`` struct per signal for each language and source.

    ``basis`` records which level supplied the quartiles: 'group', 'language' or 'corpus'.
    """
    sketches_df = stash(sketches_df)

    def estimate_quartiles(basis: str, *keys: str) -> DataFrame:
        merged_df = quantile_sketch.merge(sketches_df, [*keys, "signal"])
        quartiles_df = quantile_sketch.estimate_quantiles(
            merged_df, [*keys, "signal"], lower=0.25, upper=0.75
        )
        summary = struct(lit(basis).alias("basis"), "weight", "lower", "upper").alias(
            basis
        )
        return quartiles_df.select(
            *(struct(key).alias(key) for key in keys), "signal", summary
        )

    def null_if_undersized(basis: str) -> Column:
        return when(F.col(basis)["weight"] >= rules.min_documents, F.col(basis))

    def compute_bounds(signal: Signal) -> Column:
        q1, q3 = (
            F.max(when(F.col("signal") == signal.name, F.col(name)))
            for name in ("lower", "upper")
        )
        margin = greatest(q3 - q1, lit(signal.least_spread)) * rules.reach
        lower_bound = q1 - margin if signal.two_sided else lit(0.0)
        return struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    resolved_quartiles_df = (
        estimate_quartiles("group", *_GROUP_KEY)
        .join(
            estimate_quartiles("language", "lang").join(
                estimate_quartiles("corpus"), "signal"
            ),
            ["lang", "signal"],
        )
        .withColumn(
            "chosen",
            coalesce(
                null_if_undersized("group"), null_if_undersized("language"), "corpus"
            ),
        )
        .select(
            "lang.lang",
            "source.source",
            "signal",
            F.col("group.weight").alias("documents"),
            "chosen.*",
        )
    )
    return resolved_quartiles_df.groupBy(*_GROUP_KEY).agg(
        F.max("documents").alias("documents"),
        F.min("basis").alias("basis"),
        *map(compute_bounds, rules.signals),
    )


def evaluate_rules(
    counts_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Rules = Rules(),
    broadcast_groups: int = _MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Add ``base_failed``, ``outlying`` (the names of outlier signals) and ``kept`` (true if all checks pass).

    Groups without thresholds are only checked against the base rules. Thresholds for the ``broadcast_groups``
    largest groups are broadcast to avoid skew, so only rows from the remaining small groups are shuffled.
    """
    names = [signal.name for signal in rules.signals]
    limits_df = stash(
        thresholds_df.select(
            struct(*_GROUP_KEY).alias("group"),
            "documents",
            struct(*names).alias("limits"),
        )
    )
    joined_df = skew_aware_left_join(
        counts_df.withColumn("group", struct(*_GROUP_KEY)),
        limits_df,
        "group",
        "documents",
        broadcast_groups,
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        F.col("n_repeat_words") * 100 > n_words * rules.max_repeat_percent
    )
    results_df = joined_df.select(
        *counts_df.columns,
        base_failed.alias("base_failed"),
        array_compact(array(*map(flag_outlier, rules.signals))).alias("outlying"),
    )
    return results_df.withColumn(
        "kept", ~F.col("base_failed") & (size("outlying") == 0)
    )


def apply_quality_rules(documents_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute quality counts, fit thresholds on all documents and run ``evaluate_rules``. Text is read only once."""
    counts_df = stash(compute_quality_counts(documents_df))
    return evaluate_rules(
        counts_df, fit_thresholds(sketch_signals(counts_df, rules), rules), rules
    )


def filter_by_thresholds(
    documents_df: DataFrame, thresholds_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return the rows that pass the rules, with all their columns. Thresholds may come from another corpus."""
    return (
        evaluate_rules(
            compute_quality_counts(documents_df, row_struct()), thresholds_df, rules
        )
        .filter("kept")
        .select("row.*")
    )


def _count(texts: pa.Array) -> pa.Array:
    data, offsets = w.newline_terminated_buffers(texts)
    words = w.Words.of(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    is_word_char_start = ((data & 0xC0) != 0x80) & ~w.is_whitespace(data)
    word_chars, n_symbols = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
        for mask in (is_word_char_start, is_symbol[data])
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            word_chars,
            n_symbols,
            *_count_lines(texts),
            _count_repeated_words(words),
        ],
        COUNT_COLUMNS,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = (
        pc.list_parent_indices(doc_lines).to_numpy()[non_blank].astype(np.int64)
    )
    line_codes = lines.dictionary_encode().indices.to_numpy()[non_blank]
    distinct_line_doc_indices = np.unique(doc_indices * len(lines) + line_codes) // len(
        lines
    )
    line_counts = np.bincount(doc_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_line_doc_indices, minlength=len(texts)
    )


def _count_repeated_words(words: w.Words) -> np.ndarray:
    word_codes, vocabulary = words.encoded()
    ngram_starts = words.runs(REPEAT_WINDOW)
    doc_indices = words.owners
    # Dictionary-encode n-grams by document and then one word at a time to avoid hash collisions.
    ngram_ids = doc_indices[ngram_starts]
    for offset in range(REPEAT_WINDOW):
        composite_keys = (
            ngram_ids.astype(np.int64) * len(vocabulary)
            + word_codes[ngram_starts + offset]
        )
        ngram_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.counts))
