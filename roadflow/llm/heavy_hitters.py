"""Single-pass heavy-hitter detection in bounded memory (Misra and Gries, 'Finding repeated elements', 1982)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def summarize(batches: Iterable[pa.Array], counters: int) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary of 64-bit keys: at most ``counters`` rows of ``key`` and ``weight``.

    Whenever there are more keys than counters, the ``counters + 1``-th largest weight is subtracted from all
    weights. After ``n`` input keys, a weight underestimates the true count by at most ``n / (counters + 1)``.
    """
    keys = np.empty(0, np.int64)
    weights = np.empty(0, np.int64)
    for batch in batches:
        batch_keys, batch_counts = np.unique(np.asarray(batch), return_counts=True)
        keys, inverse = np.unique(np.r_[keys, batch_keys], return_inverse=True)
        weights = np.bincount(inverse, np.r_[weights, batch_counts]).astype(np.int64)
        if len(keys) > counters:
            weights -= np.partition(weights, -counters - 1)[-counters - 1]
            keys = keys[weights > 0]
            weights = weights[weights > 0]
    yield pa.record_batch({"key": keys, "weight": weights})


SUMMARY_SCHEMA = "key bigint, weight bigint"


def merge_summaries(summaries: DataFrame, counters: int) -> DataFrame:
    """Merge per-partition summaries into a single summary of at most ``counters`` rows.

    The result contains every key with a relative frequency above ``1 / (counters + 1)`` (Agarwal et al.,
    'Mergeable summaries', 2012), and may include false positives.
    """
    merged = summaries.groupBy("key").agg(F.sum("weight").alias("weight"))
    return merged.orderBy(desc("weight"), "key").limit(counters)


def find_frequent_keys(df: DataFrame, counters: int) -> DataFrame:
    """Return candidate heavy hitters in the ``key`` column, which must not contain nulls."""
    summaries = df.select("key").mapInArrow(
        lambda batches: summarize((batch["key"] for batch in batches), counters),
        SUMMARY_SCHEMA,
    )
    return merge_summaries(summaries, counters)
