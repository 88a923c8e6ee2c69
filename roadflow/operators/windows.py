"""Aggregate valid speed readings into labelled congestion windows per station."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
    window,
    zeroifnull,
)

from roadflow.functions.congestion import DEFAULT_RULE, CongestionRule
from roadflow.functions.times import (
    DAY,
    MINUTE,
    period_index,
    seconds_between,
    add_seconds,
)
from roadflow.schemas import WINDOW, column_names

WINDOW_KEY = ("station_id", "window_start")
WINDOW_COLUMNS = tuple(column_names(WINDOW))

# Aggregates from which window metrics are derived. They are additive across disjoint sets of readings.
TOTAL_COLUMNS = ("vehicle_count", "readings", "speed_sum")

# Deduplication key: valid readings that match on these columns are the same measurement.
MEASUREMENT_KEY = ("station_id", "entry_id", "event_ts", "value")

# Spark's watermark starts at the Unix epoch and drops earlier events. This offset covers dates back beyond year 0.
_EVENT_TIME_OFFSET = 720_000 * DAY


@dataclass(frozen=True)
class WindowSettings:
    """Window length, slide interval, allowed lateness and congestion rule.

    Durations are in seconds. A single far-future timestamp would advance the watermark and close all stations'
    windows. Set ``max_clock_lead`` to make streams drop readings timestamped more than that far after their arrival.
    """

    length: int = 5 * MINUTE
    slide: int = MINUTE
    lateness: int = MINUTE
    rule: CongestionRule = DEFAULT_RULE
    max_clock_lead: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.lateness < 0:
            raise ValueError("expected 0 < slide <= length and lateness >= 0")

    def windows_of(self, time_col: str) -> Column:
        """Assign a timestamp to every [start, end) window that contains it."""
        return window(time_col, f"{self.length} seconds", f"{self.slide} seconds")

    @property
    def clock_offset(self) -> int:
        """Seconds added to event time before watermarking, rounded up to a multiple of the slide interval."""
        return -(-_EVENT_TIME_OFFSET // self.slide) * self.slide

    def event_times(self, **shifted_cols: str) -> dict[str, Column]:
        """Undo the ``with_watermark`` offset on the given columns, returning expressions keyed by output name."""
        return {
            name: add_seconds(column, -self.clock_offset)
            for name, column in shifted_cols.items()
        }


DEFAULT_SETTINGS = WindowSettings()


def _total_aggregates() -> list[Column]:
    return [
        count("entry_id").alias("vehicle_count"),
        count("*").alias("readings"),
        F.sum("value").alias("speed_sum"),
    ]


def compute_window_totals(
    speeds: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    also_sum: tuple[str, ...] = (),
) -> DataFrame:
    """Compute totals per station and window for a batch of speed readings.

    Readings are pre-aggregated into panes, sized as the GCD of window length and slide. Panes are
    repartitioned by station and day before being exploded into their overlapping windows.
    A pane just after midnight is also assigned to the previous day.
    """
    pane_seconds = math.gcd(settings.length, settings.slide)
    pane = (period_index("event_ts", pane_seconds) * pane_seconds).alias("pane")
    panes = speeds.groupBy("station_id", pane).agg(
        *_total_aggregates(), *(F.sum(name).alias(name) for name in also_sum)
    )
    # Start times of the first and last windows containing the pane, in epoch seconds like `pane`.
    first_start = (
        floor((col("pane") - settings.length) / settings.slide) + 1
    ) * settings.slide
    last_start = floor(col("pane") / settings.slide) * settings.slide
    start = col("start")
    return (
        panes.withColumn(
            "day", explode(sequence(floor(first_start / DAY), floor(last_start / DAY)))
        )
        .repartition("station_id", "day")
        .withColumn(
            "start", explode(sequence(first_start, last_start, lit(settings.slide)))
        )
        .filter(floor(start / DAY) == col("day"))
        .groupBy("station_id", "day", start)
        .agg(*(F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, *also_sum)))
        .withColumns(
            {
                "window_start": timestamp_seconds(start),
                "window_end": timestamp_seconds(start + settings.length),
            }
        )
        .drop("day", "start")
    )


def with_labels(totals: DataFrame, rule: CongestionRule = DEFAULT_RULE) -> DataFrame:
    """Add ``avg_speed`` and ``congestion_state`` to a window's totals."""
    averaged = totals.withColumn("avg_speed", col("speed_sum") / col("readings"))
    return averaged.withColumn(
        "congestion_state", rule.label(col("avg_speed"), col("vehicle_count"))
    )


def compute_congestion_windows(
    speeds: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each window's vehicle count, mean speed and congestion label from a batch of speed readings.

    The mean includes all readings, but the count excludes those with a null ``entry_id``, so it can be 0.
    """
    return with_labels(compute_window_totals(speeds, settings), settings.rule).select(
        *WINDOW_COLUMNS
    )


def with_watermark(
    speeds: DataFrame, arrival_col: str, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply an event-time watermark. Pass only valid readings, so invalid ones cannot advance it.

    ``event_ts`` is shifted by ``clock_offset`` so that the initial watermark does not drop readings from a sensor
    whose clock was reset. Use ``WindowSettings.event_times`` to shift results back.
    """
    if settings.max_clock_lead is not None:
        speeds = speeds.filter(
            seconds_between(arrival_col, "event_ts") <= settings.max_clock_lead
        )
    shifted = speeds.withColumn(
        "event_ts", add_seconds("event_ts", settings.clock_offset)
    )
    return shifted.withWatermark("event_ts", f"{settings.lateness} seconds")


def compute_finalized_windows(
    speeds: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate a topic's speed readings into windows, each emitted once when the watermark passes its end.

    Panes are not used here because a late reading must still contribute to any of its windows that remain open.
    """
    watermarked = with_watermark(speeds, "published_at", settings)
    totals = watermarked.groupBy("station_id", settings.windows_of("event_ts")).agg(
        *_total_aggregates()
    )
    bounds = settings.event_times(window_start="window.start", window_end="window.end")
    return with_labels(totals.withColumns(bounds), settings.rule).select(
        *WINDOW_COLUMNS
    )


def compute_provisional_windows(
    speeds: DataFrame,
    settings: WindowSettings = DEFAULT_SETTINGS,
    watermark_delay: int | None = None,
) -> DataFrame:
    """Aggregate a topic's speed readings into windows for update mode, which emits a window whenever it changes.

    Windows close ``watermark_delay`` seconds behind the latest event time. If it is None, state is kept indefinitely.
    """
    if watermark_delay is not None:
        return compute_finalized_windows(
            speeds, replace(settings, lateness=watermark_delay)
        )
    totals = speeds.groupBy("station_id", settings.windows_of("event_ts")).agg(
        *_total_aggregates()
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return with_labels(totals.withColumns(bounds), settings.rule).select(
        *WINDOW_COLUMNS
    )


def compute_windows_without_resends(
    speeds: DataFrame, settings: WindowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate readings and compute windows, reporting the number of dropped duplicates as ``resent``."""
    measurements = speeds.groupBy(*MEASUREMENT_KEY).agg(
        (count("*") - 1).alias("resent")
    )
    totals = compute_window_totals(measurements, settings, also_sum=("resent",))
    return with_labels(totals, settings.rule).select(*WINDOW_COLUMNS, "resent")


def merge_window_totals(
    stored: DataFrame, deltas: DataFrame, rule: CongestionRule = DEFAULT_RULE
) -> DataFrame:
    """Add incremental totals to stored windows and recompute their labels.

    Updated windows record their prior vehicle count in ``previous_count``. Non-additive columns take
    the value from ``deltas`` when it is not null.
    """
    key_cols = [*WINDOW_KEY, "window_end"]
    old, new = col("old"), col("new")
    target = stored.select(*key_cols, struct("*").alias("old"))
    source = deltas.select(*key_cols, struct("*").alias("new"))
    merged = target.join(source, key_cols, "full").select(
        *key_cols,
        *(
            (zeroifnull(old[name]) + zeroifnull(new[name])).alias(name)
            for name in TOTAL_COLUMNS
        ),
        when(new.isNull(), old.previous_count)
        .otherwise(old.vehicle_count)
        .alias("previous_count"),
        *(
            coalesce(new[name], old[name]).alias(name)
            for name in deltas.columns
            if name not in (*key_cols, *TOTAL_COLUMNS)
        ),
    )
    return with_labels(merged, rule)
