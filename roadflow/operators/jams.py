"""Time-series analysis of jams per station. Input windows must be deduplicated (see ``deduplicate_windows``).

A station has at most one window per minute, so the size of a group by station and time of day is
bounded by the date range, regardless of how many readings the station sends.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    product,
    row_number,
    when,
)

from roadflow.functions.congestion import FULL_STOP, is_jammed
from roadflow.functions.times import (
    HOUR,
    LOCAL_ZONE,
    MINUTE,
    is_weekend,
    local_date,
    local_slot,
    add_seconds,
)
from roadflow.operators.sequences import with_range_window, runs, top_per_key, value_at
from roadflow.operators.stations import with_position


def jammed() -> Column:
    """Return a predicate that is true for jammed windows."""
    return is_jammed(col("congestion_state"))


def find_jam_episodes(windows: DataFrame) -> DataFrame:
    """Merge each station's consecutive jammed windows (starting one minute apart) into episodes."""
    jams = windows.filter(jammed()).withColumns(
        {
            "ended_at": col("window_end"),
            "full_stop_windows": (col("congestion_state") == FULL_STOP).cast("int"),
            "min_speed": col("avg_speed"),
        }
    )
    measures = {"ended_at": F.max, "full_stop_windows": F.sum, "min_speed": F.min}
    return runs(jams, ["station_id"], "window_start", MINUTE, measures=measures).select(
        "station_id",
        col("first_at").alias("started_at"),
        "ended_at",
        col("length").alias("windows"),
        "full_stop_windows",
        "min_speed",
    )


def estimate_jam_survival(windows: DataFrame) -> DataFrame:
    """Estimate the fraction of jams that last longer than each duration, measured in windows.

    Uses the Kaplan-Meier estimator. A jam whose next window is missing is right-censored: it counts
    as lasting at least that long, so gaps in the data do not bias durations downward.
    """
    episode_ends = find_jam_episodes(windows).select(
        "station_id",
        add_seconds("started_at", col("windows") * MINUTE).alias("window_start"),
        "windows",
    )
    unjammed_windows = windows.filter(~jammed()).select(
        "station_id", "window_start", lit(True).alias("seen")
    )
    survival_rate = 1 - col("cleared") / col("reached")
    # Unpartitioned window functions are safe here: there is one row per duration, bounded by the date range.
    return (
        episode_ends.join(unjammed_windows, ["station_id", "window_start"], "left")
        .groupBy("windows")
        .agg(count("*").alias("ended"), count("seen").alias("cleared"))
        .withColumn("reached", F.sum("ended").over(Window.orderBy(desc("windows"))))
        .select(
            "windows",
            "reached",
            "cleared",
            product(survival_rate)
            .over(Window.orderBy("windows"))
            .alias("lasting_share"),
        )
    )


def onsets(windows: DataFrame) -> DataFrame:
    """Return the jammed windows whose station had an unjammed window one minute earlier."""

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {"was_jammed": value_at("jammed", window_spec, -MINUTE)}

    states = windows.select("station_id", "window_start", jammed().alias("jammed"))
    with_previous_state = with_range_window(
        states, ["station_id"], "window_start", build_lag_columns, before=MINUTE
    )
    return with_previous_state.filter("jammed AND NOT was_jammed").select(
        "station_id", "window_start"
    )


def transitions(windows: DataFrame, step: int = 5 * MINUTE) -> DataFrame:
    """Compute per-station state transition counts and probabilities between windows ``step`` seconds apart.

    The default step equals the window length, so the two windows share no readings.
    """

    def build_lead_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {"to_state": value_at("from_state", window_spec, step)}

    states = windows.select(
        "station_id", "window_start", col("congestion_state").alias("from_state")
    )
    counts = (
        with_range_window(
            states, ["station_id"], "window_start", build_lead_columns, after=step
        )
        .dropna(subset="to_state")
        .groupBy("station_id", "from_state", "to_state")
        .agg(count("*").alias("transitions"))
    )
    total = F.sum("transitions").over(Window.partitionBy("station_id", "from_state"))
    return counts.withColumn("probability", col("transitions") / total)


def rank_most_congested_stations(
    windows: DataFrame, stations: DataFrame, top_n: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Rank the ``top_n`` stations per local day by jammed window count, breaking ties by lowest speed."""
    daily_stats = windows.groupBy(
        local_date("window_start", zone).alias("local_date"), "station_id"
    ).agg(
        count_if(jammed()).alias("jammed_windows"),
        count("*").alias("windows"),
        F.min(when(jammed(), col("avg_speed"))).alias("min_speed"),
    )
    order_by = [desc("jammed_windows"), "min_speed", "station_id"]
    ranked = top_per_key(
        daily_stats.filter("jammed_windows > 0"),
        ["local_date"],
        order_by,
        top_n,
        "place",
    )
    return with_position(
        ranked.select(
            "local_date",
            "place",
            "station_id",
            "jammed_windows",
            "windows",
            "min_speed",
        ),
        stations,
    )


def _with_speed_rank(windows: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each window's row number by ascending speed as ``position``, and its partition size as ``peers``."""
    rank_spec = Window.partitionBy(*partition_cols).orderBy("avg_speed")
    unbounded_spec = rank_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return windows.withColumns(
        {
            "position": row_number().over(rank_spec),
            "peers": count("*").over(unbounded_spec),
        }
    )


def compute_speed_profiles(windows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute mean speed, median speed and jam frequency by station, day type and local 15-minute slot."""
    time_cols = {
        "day_type": when(is_weekend("window_start", zone), "weekend").otherwise(
            "weekday"
        ),
        "slot": local_slot("window_start", 15 * MINUTE, zone),
    }
    is_median_row = (col("position") * 2 - col("peers")).between(0, 2)
    return (
        _with_speed_rank(windows.withColumns(time_cols), "station_id", *time_cols)
        .groupBy("station_id", *time_cols)
        .agg(
            count("*").alias("windows"),
            count_distinct(local_date("window_start", zone)).alias("days"),
            avg("avg_speed").alias("mean_speed"),
            avg(when(is_median_row, col("avg_speed"))).alias("median_speed"),
            avg(jammed().cast("int")).alias("jammed_share"),
        )
    )


def unusual_slowdowns(
    windows: DataFrame, min_samples: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the windows below half the median speed for their station, local hour and day type."""
    time_cols = {
        "hour": local_slot("window_start", HOUR, zone),
        "weekend": is_weekend("window_start", zone),
    }
    upper_half_speed = when(col("position") * 2 >= col("peers"), col("avg_speed"))
    return (
        _with_speed_rank(windows.withColumns(time_cols), "station_id", *time_cols)
        .withColumn(
            "usual_speed",
            F.min(upper_half_speed).over(Window.partitionBy("station_id", *time_cols)),
        )
        .filter(
            (col("peers") >= min_samples) & (col("avg_speed") < col("usual_speed") / 2)
        )
        .select(
            "station_id",
            "window_start",
            "avg_speed",
            "congestion_state",
            "usual_speed",
            "peers",
        )
    )
