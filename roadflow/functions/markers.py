"""Map marker colours and popup labels for congestion windows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from roadflow.functions.congestion import (
    FULL_STOP,
    HEAVY_TRAFFIC,
    NOT_CONGESTED,
    SLIGHTLY_CONGESTED,
)

# Marker colour for each congestion state, with a fallback for unknown states.
COLORS = {
    FULL_STOP: "black",
    HEAVY_TRAFFIC: "red",
    SLIGHTLY_CONGESTED: "yellow",
    NOT_CONGESTED: "green",
}
OTHER_COLOR = "gray"

# Popup template: station, count, speed and state.
LABEL_FORMAT = "Station ID: %s<br>Vehicle Count: %s<br>Avg Speed: %s<br>Congestion: %s"


def marker_color(state: Column) -> Column:
    """Return the colour for a congestion state."""
    palette = map_from_arrays(lit(list(COLORS)), lit(list(COLORS.values())))
    return coalesce(try_element_at(palette, state), lit(OTHER_COLOR))


def format_speed(speed: Column) -> Column:
    """Format a speed to two decimals as a browser does, rounding its exact binary value half up.

    Spark rounds half to even. Only odd multiples of 1/8 are exact ties, so a small offset is added to those.
    """
    rounding_offset = when(speed * 8 % 2 == 1, 0.001).otherwise(0.0)
    return call_function("format_number", speed + rounding_offset, lit("0.00"))


def marker_label(
    station_id: Column, count: Column, speed: Column, state: Column
) -> Column:
    """Return the popup text of a marker."""
    return format_string(LABEL_FORMAT, station_id, count, format_speed(speed), state)
