"""Fault detection for speed sensors that deviate from their peers at the same station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    greatest,
    hypot,
    lit,
    log,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from roadflow.functions.times import MINUTE, floor_time
from roadflow.operators.sensors import SENSOR_KEY
from roadflow.operators.speeds import direction
from roadflow.session import materialize, stash

# Sensors are scored per period, provided that the sensor and a peer both report in enough of its minutes.
PERIOD = 15 * MINUTE
MIN_MINUTES = 10
# A sensor is stuck if it reports a constant value for this many consecutive minutes while its peers vary.
STUCK_MINUTES = 7
# Absolute (km/h) and relative errors that are tolerated as noise.
SPEED_NOISE = 2.0
RELATIVE_NOISE = 0.02
# The score threshold for a suspect period, and the sensor-to-peer ratio threshold for a misreading sensor.
SUSPECT_SCORE = 4.0
MISREAD_FACTOR = 2.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def compare_with_peers(speeds: DataFrame) -> DataFrame:
    """Return each sensor's mean speed per minute as ``own``, and the mean of its peers as ``peer``.

    Peers are the station's other sensors in the same direction, falling back to all its other sensors.
    The peer mean subtracts the sensor from the group total, which avoids a self-join. ``peer`` is null
    for minutes in which no peer reported.
    """
    minute_speeds = (
        speeds.dropna(subset="entry_id")
        .groupBy(*SENSOR_KEY, floor_time("event_ts", MINUTE).alias("minute"))
        .agg(avg("value").alias("own"), F.max(direction()).alias("direction"))
    )

    def peer_mean(*group_cols: str) -> Column:
        peer_window = Window.partitionBy("station_id", "minute", *group_cols)
        return try_divide(
            F.sum("own").over(peer_window) - col("own"),
            count("*").over(peer_window) - 1,
        )

    comparisons = minute_speeds.withColumn("of_station", peer_mean()).withColumn(
        "peer", coalesce(peer_mean("direction"), "of_station")
    )
    return comparisons.select(*SENSOR_KEY, "minute", "own", "peer")


def score_periods(comparisons: DataFrame) -> DataFrame:
    """Score each period against the sensor's baseline peer ratio and baseline dispersion.

    Baselines use medians and quartiles, so they are robust to isolated spikes and to the faulty
    periods themselves. ``score`` is the larger of a period's deviation from the baseline and its
    dispersion, in multiples of the sensor's typical error; it is about 1 for a healthy sensor.

    A faulty sensor also skews the other sensors' peer means, to a lesser degree. So ``fault`` is set for
    sensors that are 'stuck' on one value or, if there are none, for those near the station's highest
    score, as 'drifting' or 'erratic'. At a station with only two sensors, both may be flagged.
    """
    log_ratio = log((col("own") + SPEED_NOISE) / (col("peer") + SPEED_NOISE))
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    trailing_window = (
        Window.partitionBy(*SENSOR_KEY, "period_start")
        .orderBy("minute")
        .rowsBetween(1 - STUCK_MINUTES, 0)
    )
    own_range, peer_range = (
        F.max(name).over(trailing_window) - F.min(name).over(trailing_window)
        for name in ("own", "peer")
    )
    is_stuck = (
        (count("*").over(trailing_window) == STUCK_MINUTES)
        & (own_range == 0)
        & (peer_range >= SPEED_NOISE)
    )
    periods = materialize(
        comparisons.dropna(subset="peer")
        .withColumn("period_start", floor_time("minute", PERIOD))
        .withColumn("stuck", is_stuck)
        .groupBy(*SENSOR_KEY, "period_start")
        .agg(
            percentile(log_ratio, [0.25, 0.5, 0.75]).alias("quartiles"),
            avg("peer").alias("peer"),
            bool_or("stuck").alias("stuck"),
            count("*").alias("minutes"),
        )
        .filter(col("minutes") >= MIN_MINUTES)
        .withColumns({"level": median, "scatter": (q3 - q1) / _IQR_PER_SIGMA})
    )
    baselines = periods.groupBy(*SENSOR_KEY).agg(
        *(
            percentile_approx(name, 0.5, 1000).alias(f"usual_{name}")
            for name in ("level", "scatter")
        )
    )

    tolerance = hypot(
        greatest("usual_scatter", lit(RELATIVE_NOISE)),
        SPEED_NOISE / (col("peer") + SPEED_NOISE),
    )
    deviation = F.abs(col("level") - col("usual_level"))
    score = col("score")
    station_window = Window.partitionBy("station_id", "period_start")
    is_anomalous = (
        (score >= SUSPECT_SCORE)
        & (score >= 0.6 * F.max(score).over(station_window))
        & ~bool_or("stuck").over(station_window)
    )
    fault = (
        when(col("stuck"), "stuck")
        .when(is_anomalous & (deviation >= col("scatter")), "drifting")
        .when(is_anomalous, "erratic")
    )
    return (
        periods.join(baselines, list(SENSOR_KEY))
        .withColumn("score", greatest(deviation, "scatter") / tolerance)
        .select(
            *SENSOR_KEY,
            "period_start",
            exp("usual_level").alias("usual_ratio"),
            "score",
            fault.alias("fault"),
        )
    )


def aggregate_sensor_scores(periods: DataFrame) -> DataFrame:
    """Aggregate the output of ``score_periods`` to each sensor's worst period, by fault severity and then score.

    The ``verdict`` is 'misreading' for a sensor that is consistently far from its peers. Otherwise it is
    'stuck' if any period was stuck, then the worst period's fault, or 'ok' if there is none.
    """
    ratio = col("usual_ratio")
    fault = col("fault")
    severity = when(fault == "stuck", 2).when(fault.isNotNull(), 1).otherwise(0)
    is_misreading = greatest(ratio, 1 / ratio) > MISREAD_FACTOR
    return (
        periods.groupBy(*SENSOR_KEY, ratio)
        .agg(
            count("*").alias("periods"),
            count(fault).alias("faulty_periods"),
            F.max(struct(severity, "score", "period_start", fault)).alias("worst"),
        )
        .select(
            *SENSOR_KEY,
            ratio,
            "periods",
            "faulty_periods",
            col("worst.period_start").alias("worst_period_start"),
            "worst.score",
            when(is_misreading, "misreading")
            .otherwise(coalesce("worst.fault", lit("ok")))
            .alias("verdict"),
        )
    )


def detect_sensor_faults(speeds: DataFrame) -> DataFrame:
    """Return the ``aggregate_sensor_scores`` result for every sensor with a valid speed reading.

    A sensor that cannot be scored has zero periods and a null score. Its ``verdict`` is 'no_peer' if no other
    sensor at its station ever reported in the same minute, and 'too_few_readings' otherwise.
    """
    comparisons = stash(compare_with_peers(speeds))
    unscored_reason = when(count("peer") == 0, "no_peer").otherwise("too_few_readings")
    sensors = comparisons.groupBy(*SENSOR_KEY).agg(unscored_reason.alias("reason"))
    scored = sensors.join(
        aggregate_sensor_scores(score_periods(comparisons)), list(SENSOR_KEY), "left"
    )
    verdicts = scored.withColumn("verdict", coalesce("verdict", "reason")).drop(
        "reason"
    )
    return verdicts.fillna(0, ["periods", "faulty_periods"])
