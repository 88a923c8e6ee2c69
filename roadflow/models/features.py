"""Forecast features, derived only from the current window and the minutes before it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, zeroifnull

from roadflow.functions.times import MINUTE
from roadflow.operators.jams import jammed
from roadflow.operators.sequences import with_range_window, value_at

LAG_MINUTES = (1, 2, 3, 5, 10)
LOOKBACK = max(LAG_MINUTES) * MINUTE

# Windows overlap, so the change since the previous minute captures the speed of the latest minute alone.
SPEED_CHANGES = tuple(f"change_{lag}" for lag in LAG_MINUTES)
SPEED_FEATURES = ("avg_speed", *SPEED_CHANGES)
JAM_FEATURES = (*SPEED_FEATURES, "jam_now", "jam_lately", "jam_by_count")


def with_features_and_targets(
    windows: DataFrame, horizons: Sequence[int] = ()
) -> DataFrame:
    """Add feature columns to each window, and target columns for each horizon in minutes.

    The targets ``speed_in_N`` and ``jammed_in_N`` come from the window that starts N minutes later,
    and are null if it is missing. If a lagged window is missing, the speed change defaults to zero.
    """
    speed = col("avg_speed")

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        columns = {
            "jam_lately": avg("jam_now").over(window_spec.rangeBetween(-LOOKBACK, 0))
        }
        for name, lag in zip(SPEED_CHANGES, LAG_MINUTES):
            columns[name] = zeroifnull(
                speed - value_at(speed, window_spec, -lag * MINUTE)
            )
        for horizon in horizons:
            columns[f"speed_in_{horizon}"] = value_at(
                speed, window_spec, horizon * MINUTE
            )
            columns[f"jammed_in_{horizon}"] = value_at(
                "jammed_now", window_spec, horizon * MINUTE
            )
        return columns

    # A busy station is labelled jammed by its count alone, which says little about its speed.
    jam_indicators = {
        "jammed_now": jammed(),
        "jam_now": jammed().cast("double"),
        "jam_by_count": (jammed() & (speed > 15)).cast("double"),
    }
    return with_range_window(
        windows.withColumns(jam_indicators),
        ["station_id"],
        "window_start",
        build_window_columns,
        before=LOOKBACK,
        after=max(horizons, default=0) * MINUTE,
    )
