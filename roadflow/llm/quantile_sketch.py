"""Mergeable quantile sketches stored as DataFrames.

A sketch counts values in logarithmically spaced buckets (Masson, Rim and Lee, 'DDSketch', 2019). Sketches merge
by summing their counts, so each task pre-aggregates its rows before the shuffle, and quantiles are independent
of row order and partitioning. Values spanning twelve orders of magnitude need at most 1,400 buckets, regardless
of the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log,
    when,
)

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of finite, non-negative values per group, returning the keys, ``bucket`` and ``weight``.

    Null values are ignored. Zero has no logarithm, so its bucket is null.
    """
    bucket = when(value > 0, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))).cast(
        "int"
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("weight"))
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket weights."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **shares: float
) -> DataFrame:
    """Return each sketch's total ``weight`` and one quantile column per entry in ``shares``.

    ``shares`` maps column names to probabilities. Each quantile is the smallest value with at least that fraction
    of the weight at or below it, estimated to within ``RELATIVE_ERROR``.
    """
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("bucket"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = sketches_df.withColumns(
        {
            "reached": F.sum("weight").over(window),
            "total": F.sum("weight").over(full_window),
        }
    )
    value = coalesce(
        F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantile_cols = (
        F.min(when(col("reached") >= col("total") * prob, value)).alias(name)
        for name, prob in shares.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), *quantile_cols
    )
