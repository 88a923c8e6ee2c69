"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def exact_percentiles(
    value_counts: DataFrame,
    key_col: str,
    value_col: str,
    bucket: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per key with a column for each named percentile.

    ``value_counts`` holds the frequency ``n`` of each key and value. Uses the nearest-rank method:
    the p-th percentile of N values in ascending order is the value at rank ceil(p * N / 100).

    To avoid a full sort per key, a histogram over ``bucket`` identifies the buckets containing the
    target ranks, and only those are sorted. ``bucket`` must be non-decreasing in the value.
    """
    value_counts = value_counts.withColumn("_bucket", bucket)
    key_window = Window.partitionBy(key_col)
    histogram = (
        value_counts.groupBy(key_col, "_bucket")
        .agg(F.sum("n").alias("_size"))
        .withColumns(
            {
                "_through": F.sum("_size").over(key_window.orderBy("_bucket")),
                "_total": F.sum("_size").over(key_window),
            }
        )
        .withColumn("_below", col("_through") - col("_size"))
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("_total") * percentile

    contains_percentile = lit(False)
    for percentile in percentiles.values():
        contains_percentile |= reaches_percentile(
            col("_through"), percentile
        ) & ~reaches_percentile(col("_below"), percentile)

    bucket_window = Window.partitionBy(key_col, "_bucket").orderBy(value_col)
    return (
        value_counts.join(histogram.filter(contains_percentile), [key_col, "_bucket"])
        .withColumn("_position", col("_below") + F.sum("n").over(bucket_window))
        .groupBy(key_col)
        .agg(
            *(
                F.min(
                    when(reaches_percentile(col("_position"), p), col(value_col))
                ).alias(name)
                for name, p in percentiles.items()
            )
        )
    )
