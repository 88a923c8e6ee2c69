"""Speed statistics and time series per station."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from roadflow.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    MINUTE,
    floor_time,
    local_date,
    period_index,
    seconds_between,
    add_seconds,
)
from roadflow.operators.cleaning import (
    has_unit,
    is_valid_flow,
    is_valid_speed,
    speed_readings,
    filter_valid_readings,
)
from roadflow.operators.percentiles import exact_percentiles
from roadflow.operators.sequences import with_range_window
from roadflow.session import materialize, stash

WALKING_SPEED = 5.0

_SMALLEST_EXPONENT = -330


def compute_speed_rollups(speeds: DataFrame) -> DataFrame:
    """Aggregate speeds by UTC hour and day, per station and network-wide (null ``station_id``)."""
    hourly = speeds.groupBy(
        "station_id", floor_time("event_ts", HOUR).alias("hour")
    ).agg(
        count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    period_starts = create_map(lit("hour"), "hour", lit("day"), floor_time("hour", DAY))
    period_cols = ["period", "period_start"]
    return (
        hourly.select("*", explode(period_starts).alias(*period_cols))
        .groupBy(*period_cols, "station_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
        .groupingSets(
            [[*period_cols, "station_id"], period_cols], *period_cols, "station_id"
        )
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("stations"),
            (F.sum("total") / F.sum("readings")).alias("avg_speed"),
            F.min("least").alias("min_speed"),
            F.max("greatest").alias("max_speed"),
        )
    )


def compute_speed_reliability(speeds: DataFrame) -> DataFrame:
    """Compute each station's slow, median and free-flow speeds as exact 5th, 50th and 85th percentiles.

    ``planning_index`` is the ratio of travel time at the slow speed to free-flow travel time.
    """
    counts = materialize(
        speeds.groupBy("station_id", "value").agg(count("*").alias("n"))
    )
    percentiles = {"slow_speed": 5, "median_speed": 50, "free_flow_speed": 85}
    percentile_speeds = exact_percentiles(
        counts, "station_id", "value", floor(col("value") * 8), percentiles
    )
    below_half_count = when(
        col("value") < col("free_flow_speed") / 2, col("n")
    ).otherwise(0)
    return (
        counts.join(percentile_speeds, "station_id")
        .groupBy("station_id", *percentiles)
        .agg(
            F.sum("n").alias("readings"),
            (F.sum(below_half_count) / F.sum("n")).alias("below_half_share"),
        )
        .select(
            "station_id",
            "readings",
            *percentiles,
            try_divide("free_flow_speed", "slow_speed").alias("planning_index"),
            "below_half_share",
        )
    )


def direction() -> Column:
    """Extract the driving direction (1 or 2) from the sensor name, or null if it has none."""
    return regexp_extract("sensor_name", "(?i)_dir([12])", 1).try_cast("int")


def _aggregate_speed_and_flow(readings: DataFrame, *group_cols: Column) -> DataFrame:
    speed = when(has_unit(), col("value"))
    flow = when(~has_unit(), col("value"))
    return (
        filter_valid_readings(readings, is_valid_speed() | is_valid_flow())
        .groupBy("station_id", *group_cols)
        .agg(
            count(speed).alias("speed_readings"),
            count(flow).alias("flow_readings"),
            avg(speed).alias("avg_speed"),
            avg(flow).alias("avg_flow"),
        )
        .withColumn("density", try_divide("avg_flow", "avg_speed"))
    )


def aggregate_speed_and_flow_by_direction(
    readings: DataFrame, period_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute mean speed, mean flow and density (vehicles/km) per station, direction and period."""
    group_cols = direction().alias("direction"), floor_time(
        "event_ts", period_seconds
    ).alias("period_start")
    return _aggregate_speed_and_flow(
        readings.filter(col("sensor_name").rlike("(?i)_dir[12]")), *group_cols
    )


def compute_vehicle_hours_lost(
    readings: DataFrame, period_seconds: int = 5 * MINUTE, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute vehicle counts and delay (vehicle-hours per km) by local date, station and direction.

    Delay is relative to free-flow speed, the exact 85th percentile for the station and direction. Periods missing
    speed or flow are excluded. Each period's delay is floored at zero, and speeds are floored at ``WALKING_SPEED``.
    """
    direction_key = struct("station_id", direction().alias("direction")).alias("way")
    speeds = speed_readings(readings).filter(direction().isNotNull())
    counts = stash(speeds.groupBy(direction_key, "value").agg(count("*").alias("n")))
    free_flow = exact_percentiles(
        counts, "way", "value", floor(col("value") * 8), {"free_flow_speed": 85}
    )
    pace, free_flow_pace = (
        1 / greatest(speed, lit(WALKING_SPEED))
        for speed in ("avg_speed", "free_flow_speed")
    )
    vehicles = col("avg_flow") / (HOUR / period_seconds)
    return (
        aggregate_speed_and_flow_by_direction(readings, period_seconds)
        .filter("speed_readings > 0 AND flow_readings > 0")
        .join(free_flow.select("way.*", "free_flow_speed"), ["station_id", "direction"])
        .groupBy(
            local_date("period_start", zone).alias("local_date"),
            "station_id",
            "direction",
        )
        .agg(
            count("*").alias("periods"),
            F.max("free_flow_speed").alias("free_flow_speed"),
            F.sum(vehicles).alias("vehicles"),
            F.sum(vehicles * greatest(pace - free_flow_pace, lit(0.0))).alias(
                "lost_hours_per_km"
            ),
        )
    )


def fit_speed_density(readings: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit a least-squares linear regression of speed on density to each station's per-minute averages.

    The intercept is the speed at zero density; the slope is the change in speed per unit of density.
    """
    points = _aggregate_speed_and_flow(
        readings, floor_time("event_ts", MINUTE).alias("minute")
    ).dropna(subset="density")
    fits = points.groupBy("station_id").agg(
        count("*").alias("points"),
        regr_intercept("avg_speed", "density").alias("free_speed"),
        regr_slope("avg_speed", "density").alias("slope"),
        (F.min("density") < F.max("density")).alias("varies"),
    )
    return fits.filter(col("varies") & (col("points") >= min_points)).drop("varies")


def interpolate_minute_speeds(speeds: DataFrame, max_missing: int = 5) -> DataFrame:
    """Compute mean speed per station and minute, linearly interpolating gaps of up to ``max_missing`` minutes."""
    observed = speeds.groupBy(
        "station_id", floor_time("event_ts", MINUTE).alias("minute_start")
    ).agg(avg("value").alias("speed"), count("*").alias("readings"))

    def build_lead_cols(spec: WindowSpec) -> dict[str, Column]:
        return {
            "next_start": lead("minute_start").over(spec),
            "next_speed": lead("speed").over(spec),
        }

    paired = with_range_window(
        observed,
        ["station_id"],
        "minute_start",
        build_lead_cols,
        after=(max_missing + 1) * MINUTE,
    )
    minutes_to_next = (seconds_between("minute_start", "next_start") / MINUTE).cast(
        "bigint"
    )
    span = col("span")
    step = col("step")
    speed = col("speed")
    is_filled = step > 0
    return (
        paired.withColumn(
            "span",
            when(minutes_to_next <= max_missing + 1, minutes_to_next).otherwise(1),
        )
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            "station_id",
            add_seconds("minute_start", step * MINUTE).alias("minute_start"),
            when(is_filled, speed + (col("next_speed") - speed) * step / span)
            .otherwise(speed)
            .alias("speed"),
            when(is_filled, 0).otherwise(col("readings")).alias("readings"),
            is_filled.alias("filled"),
        )
    )


def smooth_speeds(
    windows: DataFrame, weight: float = 0.3, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Compute an exponential moving average of speed per station, resetting after gaps over ``max_gap`` seconds.

    ``weight`` is the smoothing factor applied to the latest speed. Each smoothed value is linear in
    its time block's initial state, so blocks are smoothed in parallel from a state of 0. The actual
    initial states are then derived from per-block summaries and their contributions added back.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay_factor = 1 - weight
    # With at most one window per minute, cap the block size so powers of `decay_factor` do not underflow a double.
    block_minutes = min(DAY // MINUTE, int(-280 / math.log10(decay_factor)))
    block = period_index("window_start", block_minutes * MINUTE)

    # A row's smoothed speed is `own + inherits * inherited`. `began_here` is the series start
    # if the series was reset by a gap within the block; the initial state then has zero weight.
    start = col("window_start")
    speed = col("avg_speed")
    decay = col("decay")
    block_spec = Window.partitionBy("station_id", "block").orderBy(start)
    series_spec = Window.partitionBy("station_id", "block", "began_here").orderBy(start)
    is_reset = seconds_between(lag(start).over(block_spec), start) > max_gap
    row_weight = when(start == col("began_here"), 1.0).otherwise(weight)
    partials = (
        windows.select("station_id", start, speed, block.alias("block"))
        .withColumn("began_here", when(is_reset, start))
        .withColumn("began_here", F.max("began_here").over(block_spec))
        .withColumn("decay", F.pow(decay_factor, row_number().over(series_spec)))
        .withColumn("own", F.sum(speed * row_weight / decay).over(series_spec) * decay)
        .withColumn("inherits", when(isnull("began_here"), decay).otherwise(0.0))
    )
    smoothed = col("own") + col("inherits") * col("inherited")
    series_start = coalesce("began_here", "began_earlier")
    return partials.join(
        _compute_block_initial_states(partials, max_gap, decay_factor),
        ["station_id", "block"],
    ).select(
        "station_id",
        start,
        speed,
        when(start == series_start, speed).otherwise(smoothed).alias("smoothed_speed"),
        series_start.alias("series_start"),
    )


def _compute_block_initial_states(
    partials: DataFrame, max_gap: int, decay_factor: float
) -> DataFrame:
    """Compute each block's initial smoothed speed and the start of the series its first window belongs to.

    A block that starts a new series is seeded with its own first speed, which smoothing leaves unchanged.
    """
    station_spec = Window.partitionBy("station_id").orderBy("block")
    series_spec = Window.partitionBy("station_id", "series_start").orderBy(
        "windows_so_far"
    )
    is_reset = col("fresh")
    carry_weight = col("inherits")
    first_speed = col("first_speed")
    coefficients = struct(
        (col("own") + when(is_reset, carry_weight * first_speed).otherwise(0.0)).alias(
            "own"
        ),
        when(is_reset, 0.0).otherwise(carry_weight).alias("inherits"),
    )
    # Contributions shrink by `decay_factor` per window, so those outside this frame underflow a double.
    lookback_spec = series_spec.rangeBetween(
        -math.ceil(_SMALLEST_EXPONENT / math.log10(decay_factor)), 0
    )
    final_state = aggregate(
        collect_list(coefficients).over(lookback_spec),
        lit(0.0),
        lambda acc, x: x.own + x.inherits * acc,
    )
    continues_series = (
        seconds_between(lag("last_start").over(station_spec), "first_start") <= max_gap
    )
    return (
        partials.groupBy("station_id", "block")
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            count("*").alias("windows"),
            min_by("avg_speed", "window_start").alias("first_speed"),
            *(
                max_by(name, "window_start").alias(name)
                for name in ("began_here", "own", "inherits")
            ),
        )
        .withColumn("fresh", ~continues_series.eqNullSafe(True))
        .withColumn(
            "series_start",
            F.max(coalesce("began_here", when(is_reset, col("first_start")))).over(
                station_spec
            ),
        )
        .withColumn("windows_so_far", F.sum("windows").over(station_spec))
        .withColumn("final", final_state)
        .select(
            "station_id",
            "block",
            when(is_reset, first_speed)
            .otherwise(lag("final").over(station_spec))
            .alias("inherited"),
            when(is_reset, col("first_start"))
            .otherwise(lag("series_start").over(station_spec))
            .alias("began_earlier"),
        )
    )
