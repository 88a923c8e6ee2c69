"""Skew-resistant ordered operations that avoid processing a key's full history in one task.

A plain window over ``partitionBy(key)`` sorts all rows of a hot key in a single partition. These
operators split each key's rows into blocks, usually hours or days, and process them in parallel.
Only one or two summary rows per block are needed to combine the results. A ``block`` expression
must be non-decreasing in the sort order, and keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from roadflow.functions.times import DAY, period_index, seconds_between
from roadflow.session import spread

Names = Sequence[str]
Order = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]


def top_per_key(
    df: DataFrame, keys: Names, order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Keep the first ``limit`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so hot keys are pruned map-side.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def latest_per_key(df: DataFrame, keys: Names, recency_cols: Names) -> DataFrame:
    """Return the latest row for each key, as ordered by ``recency_cols``."""
    return top_per_key(
        df, keys, [desc(name) for name in recency_cols], 1, "_rank"
    ).drop("_rank")


def max_per_key(df: DataFrame, keys: Names, recency_cols: Names) -> DataFrame:
    """Like ``latest_per_key``, but usable as a stateful streaming aggregation. The remaining columns break ties."""
    other_cols = (name for name in df.columns if name not in (*keys, *recency_cols))
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*recency_cols, *other_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def running_sum(
    df: DataFrame,
    keys: Names,
    block: Column,
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row."""
    scanned = _prefix_scan(df, keys, block, order_by, value, F.sum, Window.currentRow)
    total = zeroifnull("_earlier_blocks") + col("_own_block")
    return scanned.select(*df.columns, total.alias(output_col))


def running_max(
    df: DataFrame,
    keys: Names,
    block: Column,
    order_by: Order,
    value: Column,
    output_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add the cumulative maximum of ``value`` per key, ignoring nulls.

    Pass a struct that starts with the sort columns to forward-fill the last known value.
    """
    scanned = _prefix_scan(
        df, keys, block, order_by, value, F.max, Window.currentRow if inclusive else -1
    )
    return scanned.select(
        *df.columns, greatest("_earlier_blocks", "_own_block").alias(output_col)
    )


def _prefix_scan(
    df: DataFrame,
    keys: Names,
    block: Column,
    order_by: Order,
    value: Column,
    aggregate: Aggregate,
    frame_end: int,
) -> DataFrame:
    df = df.withColumns({"_block": block, "_value": value})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        df.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_value"))
        .select(
            *keys,
            "_block",
            aggregate("_value").over(preceding_window).alias("_earlier_blocks"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return df.withColumn("_own_block", aggregate("_value").over(block_window)).join(
        block_prefixes, [*keys, "_block"]
    )


def with_lag(
    df: DataFrame,
    keys: Names,
    block: Column,
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``value`` from the key's previous row, even if that row is in an earlier block."""
    return with_row_window(
        df, keys, block, order_by, 1, lambda window: lag(value).over(window), output_col
    )


def with_row_window(
    df: DataFrame,
    keys: Names,
    block: Column,
    order_by: Order,
    lookback_rows: int,
    build_column: Callable[[WindowSpec], Column],
    output_col: str,
) -> DataFrame:
    """Apply a window function that looks back at most ``lookback_rows`` rows per key, across block boundaries."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    flagged = df.withColumn("_block", block).withColumns(
        {
            output_col: build_column(block_window),
            "_first": lag(lit(False), lookback_rows, True).over(block_window),
            "_last": lead(lit(False), lookback_rows, True).over(block_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("_block", *order_by)
    leading_rows = (
        flagged.filter("_first OR _last")
        .withColumn(output_col, build_column(key_window))
        .filter("_first")
    )
    return (
        flagged.filter("NOT _first")
        .unionByName(leading_rows)
        .select(*df.columns, output_col)
    )


def with_range_window(
    df: DataFrame,
    keys: Names,
    time_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply window functions that look at most ``before`` seconds back and ``after`` seconds ahead.

    ``build_columns`` receives a window ordered by epoch seconds. Each key is partitioned by day, and
    rows near midnight are replicated to the adjacent day. Functions such as ``lead`` may or may not
    see rows outside the specified range.
    """
    epoch_seconds = unix_seconds(time_col)
    target_days = sequence(
        floor((epoch_seconds - after) / DAY), floor((epoch_seconds + before) / DAY)
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(epoch_seconds)
    return (
        df.withColumn("_day", explode(target_days))
        .withColumns(build_columns(day_window))
        .filter(col("_day") == period_index(time_col, DAY))
        .drop("_day")
    )


def value_at(value: Column | str, window: WindowSpec, offset: int) -> Column:
    """Return ``value`` from the row exactly ``offset`` seconds away. For use within ``with_range_window``."""
    return first(value).over(window.rangeBetween(offset, offset))


def runs(
    df: DataFrame,
    keys: Names,
    time_col: str,
    max_gap: int,
    same: Names = (),
    measures: Mapping[str, Aggregate] | None = None,
    min_length: int = 1,
    block_seconds: int = DAY,
    per_time: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Merge each key's rows into maximal runs (gaps and islands).

    A run continues while consecutive rows are at most ``max_gap`` seconds apart and match on the ``same``
    columns. The result contains the keys, those columns, ``first_at``, ``last_at``, ``length`` and the
    ``measures``, which map column names to aggregate functions (sum, min or max).

    Timestamps must be unique per key, unless ``per_time`` specifies the columns to keep and the aggregates
    used to deduplicate rows with the same timestamp. Deduplication requires no extra shuffle.
    """
    measures = {
        "first_at": F.min,
        "last_at": F.max,
        "length": F.sum,
        **(measures or {}),
    }

    def merge_runs(
        partial_runs: DataFrame,
        partition_col: str,
        may_continue: Column,
        **extra_cols: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("first_at")
        continues_run = may_continue & (
            seconds_between(lag("last_at").over(window), "first_at") <= max_gap
        )
        for name in same:
            continues_run &= lag(name).over(window) == col(name)
        flagged = partial_runs.withColumns(
            {"_begins": when(continues_run, 0).otherwise(1), **extra_cols}
        )
        with_run_ids = flagged.withColumn("_run", F.sum("_begins").over(window))
        return with_run_ids.groupBy(*keys, partition_col, "_run", *same).agg(
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
            *(F.max(name).alias(name) for name in extra_cols),
        )

    blocks = spread(
        df.withColumn("_block", period_index(time_col, block_seconds)), *keys, "_block"
    )
    if per_time:
        dedup_aggs = (
            aggregate(name).alias(name) for name, aggregate in per_time.items()
        )
        blocks = blocks.groupBy(*keys, "_block", time_col).agg(*dedup_aggs)
    single_row_runs = blocks.withColumns(
        {"first_at": col(time_col), "last_at": col(time_col), "length": lit(1)}
    )
    ends_block = lead(lit(False), default=True).over(
        Window.partitionBy(*keys, "_block").orderBy("first_at")
    )
    begins_block = col("_run") == 1
    at_boundary = begins_block | col("_ends_block")
    # Interior runs are final and stay partitioned by block. Only boundary runs share one partition per key.
    partial_runs = (
        merge_runs(single_row_runs, "_block", lit(True), _ends_block=ends_block)
        .filter(at_boundary | (col("length") >= min_length))
        .withColumn("_place", when(~at_boundary, col("_block")))
    )
    merged_runs = merge_runs(partial_runs, "_place", begins_block)
    return merged_runs.filter(col("length") >= min_length).select(
        *keys, *same, *measures
    )


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Names,
    time_col: str,
    change_time_col: str,
    tie_break_col: str,
    block_seconds: int = DAY,
) -> DataFrame:
    """Join each row to its key's latest change at or before ``time_col``, with nulls if there is none.

    Rows and changes are unioned into one sorted timeline, so each row matches at most one change.
    ``tie_break_col`` orders changes with equal timestamps and is excluded from the result.
    """
    value_cols = [
        name
        for name in changes.columns
        if name not in (*keys, change_time_col, tie_break_col)
    ]
    timeline = df.withColumns({"_at": col(time_col), "_is_row": lit(True)}).unionByName(
        changes.select(
            *keys,
            col(change_time_col).alias("_at"),
            lit(False).alias("_is_row"),
            struct(change_time_col, tie_break_col, *value_cols).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    block = period_index("_at", block_seconds)
    forward_filled = running_max(
        timeline, keys, block, ["_at", "_is_row"], col("_change"), "_known"
    )
    return forward_filled.filter("_is_row").select(
        *df.columns, *(f"_known.{name}" for name in (*value_cols, change_time_col))
    )
