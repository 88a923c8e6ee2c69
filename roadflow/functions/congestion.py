"""Rule-based congestion classification of windows by mean speed and count."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, nullifzero, when

# Congestion states, from most to least severe.
FULL_STOP = "Full stop"
HEAVY_TRAFFIC = "Heavy traffic"
SLIGHTLY_CONGESTED = "Slightly congested"
NOT_CONGESTED = "Not congested"
STATES = (FULL_STOP, HEAVY_TRAFFIC, SLIGHTLY_CONGESTED, NOT_CONGESTED)


@dataclass(frozen=True)
class CongestionRule:
    """Three speed thresholds (km/h) and three count thresholds that split each metric into four bands.

    Thresholds are inclusive upper bounds. A full stop requires both the lowest speed band and the highest
    count band. Otherwise only the two middle bands of each metric apply, and the more severe takes precedence.
    The rule is therefore not monotonic: a very low speed with a low count is 'Not congested'.
    """

    speed_limits: tuple[float, float, float] = (5, 15, 35)
    count_limits: tuple[int, int, int] = (20, 50, 100)

    def __post_init__(self) -> None:
        for thresholds in (self.speed_limits, self.count_limits):
            if len(thresholds) != 3 or list(thresholds) != sorted(thresholds):
                raise ValueError(
                    f"expected three limits in ascending order, got {thresholds}"
                )

    def label(self, speed: Column, count: Column) -> Column:
        """Return the congestion state for a mean speed and a count."""
        is_stopped, is_very_slow, is_slow, _ = _band_conditions(
            speed, self.speed_limits
        )
        _, is_medium_volume, is_high_volume, is_very_high_volume = _band_conditions(
            count, self.count_limits
        )
        return (
            when(is_stopped & is_very_high_volume, FULL_STOP)
            .when(is_very_slow | is_high_volume, HEAVY_TRAFFIC)
            .when(is_slow | is_medium_volume, SLIGHTLY_CONGESTED)
            .otherwise(NOT_CONGESTED)
        )


DEFAULT_RULE = CongestionRule()


def _band_conditions(
    value: Column, thresholds: tuple[float, float, float]
) -> list[Column]:
    at_most_low, at_most_mid, at_most_high = (
        value <= threshold for threshold in thresholds
    )
    return [
        at_most_low,
        at_most_mid & ~at_most_low,
        at_most_high & ~at_most_mid,
        ~at_most_high,
    ]


def is_jammed(state: Column) -> Column:
    """Return whether the state is a traffic jam (full stop or heavy traffic)."""
    return state.isin(FULL_STOP, HEAVY_TRAFFIC)


def severity(state: Column) -> Column:
    """Rank a state from 1 (full stop) to 4 (free flow), or return null for an unknown state."""
    return nullifzero(array_position(lit(list(STATES)), state)).cast("int")


def severity_to_state(rank: Column) -> Column:
    """Return the congestion state for a ``severity`` rank."""
    return get(lit(list(STATES)), rank - 1)
