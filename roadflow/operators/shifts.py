"""Speed distribution shift between two periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct, try_divide

from roadflow.session import stash

_PERIODS = ("earlier", "recent")
_BLOCKS_PER_KMH = 1024


def measure_distribution_shift(earlier: DataFrame, recent: DataFrame) -> DataFrame:
    """Compare two sets of valid speeds per station and network-wide (reported with a null ``station_id``).

    Returns the count and mean for each period. ``distance`` is the Kolmogorov-Smirnov statistic: the maximum
    absolute difference between the two empirical CDFs. It is null unless both periods have readings.
    Differences are computed as integers over a common denominator, so identical distributions give exactly 0.

    Speeds are sorted within narrow blocks. Only the block totals for a station or the network go to a single task.
    """
    combined = earlier.select(
        "station_id", "value", lit(1).alias("earlier"), lit(0).alias("recent")
    ).union(recent.select("station_id", "value", lit(0), lit(1)))
    period_sums = [F.sum(period).alias(period) for period in _PERIODS]
    station_counts = stash(combined.groupBy("station_id", "value").agg(*period_sums))
    # Wrap station_id in a struct to make the join null-safe for the network-wide rows.
    counts = station_counts.unionByName(
        station_counts.groupBy("value").agg(*period_sums), allowMissingColumns=True
    ).withColumns(
        {"scope": struct("station_id"), "block": floor(col("value") * _BLOCKS_PER_KMH)}
    )
    scope_window = Window.partitionBy("scope")
    block_window = Window.partitionBy("scope", "block").orderBy("value")
    block_offsets = (
        counts.groupBy("scope", "block")
        .agg(*period_sums)
        .select(
            "scope",
            "block",
            *(
                (F.sum(period).over(scope_window.orderBy("block")) - col(period)).alias(
                    f"{period}_below"
                )
                for period in _PERIODS
            ),
            *(
                F.sum(period)
                .over(scope_window)
                .cast("decimal(17, 0)")
                .alias(f"all_{period}")
                for period in _PERIODS
            ),
        )
    )
    earlier_cumulative, recent_cumulative = (
        col(f"{period}_below") + F.sum(period).over(block_window) for period in _PERIODS
    )
    scaled_cdf_diff = F.abs(
        earlier_cumulative * col("all_recent") - recent_cumulative * col("all_earlier")
    )
    denominator = F.max(col("all_earlier") * col("all_recent"))
    return (
        counts.join(block_offsets, ["scope", "block"])
        .withColumn("gap", scaled_cdf_diff)
        .groupBy("station_id")
        .agg(
            *(F.sum(period).alias(f"{period}_count") for period in _PERIODS),
            *(
                expr(
                    f"try_divide(sum(value * {period}), sum({period})) AS {period}_mean"
                )
                for period in _PERIODS
            ),
            try_divide(F.max("gap").cast("double"), denominator.cast("double")).alias(
                "distance"
            ),
        )
    )
