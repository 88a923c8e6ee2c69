"""Streaming alerts for when a jam starts or clears, or a station stops reporting."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadflow.functions.times import MINUTE
from roadflow.operators.cleaning import speed_readings
from roadflow.operators.jams import jammed
from roadflow.operators.sensors import sessions
from roadflow.operators.windows import (
    DEFAULT_SETTINGS,
    WINDOW_KEY,
    WindowSettings,
    with_watermark,
)
from roadflow.session import overridden
from roadflow.sources.files import parquet_sink, write_batch_idempotent
from roadflow.sources.tables import cached
from roadflow.streaming.runs import Run

JAM_ALERT = "station_id bigint, window_start timestamp, alert string, avg_speed double, congestion_state string"
SILENCE_ALERT = "station_id bigint, first_at timestamp, last_at timestamp, silent_at timestamp, readings bigint"

_JAM_OBSERVATION = "station_id bigint, micros bigint, record_id bigint, jammed boolean, avg_speed double, congestion_state string"
# Per-station state: the latest window seen, the jam status, and the number of consecutive windows contradicting it.
_STATION_STATE = "seen_until bigint, jammed boolean, streak bigint"
_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def detect_jam_transitions(
    stored_windows: DataFrame, min_consecutive: int
) -> DataFrame:
    """Emit the windows at which a station's jam status changes, keeping one state row per station."""

    def deduplicate_windows(windows: pd.DataFrame) -> pd.DataFrame:
        return windows.sort_values(["micros", "record_id"]).drop_duplicates(
            ["station_id", "micros"]
        )

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen_until, was_jammed, streak = state.getOption or (
            np.iinfo(np.int64).min,
            False,
            0,
        )
        windows = None
        for chunk in chunks:
            windows = deduplicate_windows(pd.concat([windows, chunk]))
        windows = windows[windows["micros"] > seen_until]
        if windows.empty:
            return
        jam_flags = np.r_[
            np.full(streak, not was_jammed), windows["jammed"].to_numpy(bool)
        ]
        indices = np.arange(len(jam_flags))
        run_lengths = (
            indices
            + 1
            - np.maximum.accumulate(
                np.where(np.r_[True, jam_flags[1:] != jam_flags[:-1]], indices, 0)
            )
        )
        confirmed_indices = np.flatnonzero(
            (run_lengths >= min_consecutive) & (indices >= streak)
        )
        confirmed_flags = np.r_[was_jammed, jam_flags[confirmed_indices]]
        pending_streak = (
            0 if jam_flags[-1] == confirmed_flags[-1] else int(run_lengths[-1])
        )
        state.update(
            (int(windows["micros"].iloc[-1]), bool(confirmed_flags[-1]), pending_streak)
        )
        if len(
            transition_indices := confirmed_indices[
                confirmed_flags[1:] != confirmed_flags[:-1]
            ]
        ):
            yield windows.iloc[transition_indices - streak]

    observations = stored_windows.dropna(subset=list(WINDOW_KEY)).select(
        "station_id",
        unix_micros("window_start").alias("micros"),
        zeroifnull("record_id").alias("record_id"),
        coalesce(jammed(), lit(False)).alias("jammed"),
        "avg_speed",
        "congestion_state",
    )
    # Deduplicate before the shuffle. The remaining rows per station are bounded by the time range covered.
    deduplicated = observations.mapInPandas(
        lambda chunks: map(deduplicate_windows, chunks), _JAM_OBSERVATION
    )
    transitions = deduplicated.groupBy("station_id").applyInPandasWithState(
        update_state,
        _JAM_OBSERVATION,
        _STATION_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    alert = when(col("jammed"), "jam").otherwise("clear").alias("alert")
    window_start = timestamp_micros("micros").alias("window_start")
    return transitions.select(
        "station_id", window_start, alert, "avg_speed", "congestion_state"
    )


def write_jam_alerts(
    stored_windows: DataFrame, table_path: str, run: Run, min_consecutive: int = 3
) -> StreamingQuery:
    """Append 'jam' and 'clear' alerts, which alternate per station, for a stream of stored windows.

    A station starts clear and changes status after ``min_consecutive`` consecutive windows with the
    opposite status. Alerts are never retracted, so only a window's first record counts, and
    out-of-order windows are ignored. Each alert is written exactly once.
    """

    def write_batch(alerts: DataFrame, batch_id: int) -> None:
        # A replayed batch must be evaluated even if it was already written, or the state would not advance.
        with cached(alerts):
            alerts.count()
            write_batch_idempotent(
                alerts.hint("rebalance"),
                table_path,
                run.batch_name(alerts.sparkSession, batch_id),
            )

    return run.with_state(
        detect_jam_transitions(stored_windows, min_consecutive), write_batch, "append"
    )


def write_silence_alerts(
    readings: DataFrame,
    table_path: str,
    run: Run,
    gap_seconds: int = 3 * MINUTE,
    settings: WindowSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append a station's session to a table once it has sent no valid speed for ``gap_seconds``."""
    station_sessions = sessions(
        with_watermark(speed_readings(readings), "received_at", settings), gap_seconds
    )
    alerts = station_sessions.withColumns(
        settings.event_times(
            first_at="first_at", last_at="last_at", silent_at="silent_at"
        )
    )
    # Merge sessions within each input partition first, so a high-volume station shuffles few rows.
    with overridden(readings.sparkSession, {_MERGE_LOCAL_SESSIONS_CONF: "true"}):
        return run.start(parquet_sink(alerts, table_path))
