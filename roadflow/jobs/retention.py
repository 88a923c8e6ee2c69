"""Retention for window tables: expired windows are rolled up into hourly summaries.

Both tables are partitioned by UTC date and whole partitions expire, so a run writes only new, changed or
expired partitions. Each summary records the start times of its windows. This makes the rollup idempotent,
while a window that arrives long after its date has expired is still counted.
"""

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    expr,
    lit,
    timestamp_seconds,
    xxhash64,
)

from roadflow.functions.times import DAY, HOUR, floor_time, period_index
from roadflow.operators.sequences import latest_per_key
from roadflow.operators.window_store import folded_summaries, second_of_hour
from roadflow.operators.windows import WINDOW_KEY
from roadflow.schemas import STORED_WINDOW, WINDOW_SUMMARY, column_names
from roadflow.session import spread
from roadflow.sources.tables import BY_WINDOW_DATE, TimePartitioning, Table


@dataclass(frozen=True)
class _Progress:
    """Retention checkpoint: the first unexpired epoch day and a checksum of the rows last loaded for each day."""

    first_day: int | None = None
    loaded: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, table: Table) -> "_Progress":
        return cls(**json.loads(table.progress() or "{}"))

    def __str__(self) -> str:
        return json.dumps(asdict(self))


def open_retained_table(spark: SparkSession, path: str) -> Table:
    """Open the table of windows within the retention period."""
    return Table(spark, path, STORED_WINDOW, BY_WINDOW_DATE)


def open_summary_table(spark: SparkSession, path: str) -> Table:
    """Open the table of hourly summaries."""
    schema = f"{WINDOW_SUMMARY}, starts array<int>, last_record_id bigint"
    return Table(spark, path, schema, TimePartitioning("period_date", "period_start"))


def load_windows(stored_windows: DataFrame, path: str, summaries: str) -> None:
    """Upsert stored windows into the retained table, or merge them into the summaries if their date has expired.

    The input may be the full store or only its new rows. Dates unchanged since their last load are skipped.
    The latest record of each window is kept; see ``folded_summaries`` for what this requires of expired dates.
    Ties on record id, as in a table that a batch job corrects in place, go to the most recently loaded row.
    """
    spark = stored_windows.sparkSession
    table = open_retained_table(spark, path)
    progress = _Progress.of(table)
    checksum = concat_ws(
        ":",
        count("*"),
        F.sum(xxhash64(*column_names(STORED_WINDOW)).cast("decimal(20, 0)")),
    )
    checksums = {
        str(day): value
        for day, value in stored_windows.groupBy(_day()).agg(checksum).collect()
    }
    changed_days = {
        int(day) for day in checksums if progress.loaded.get(day) != checksums[day]
    }
    expired_days = {
        day
        for day in changed_days
        if progress.first_day is not None and day < progress.first_day
    }
    if expired_days:
        _merge_into_summaries(
            _deduplicate_windows(_filter_by_days(stored_windows, expired_days)),
            open_summary_table(spark, summaries),
        )
    if changed_days:
        progress = replace(progress, loaded=progress.loaded | checksums)
        table.upsert(
            _filter_by_days(stored_windows, changed_days - expired_days),
            WINDOW_KEY,
            ["record_id"],
            str(progress),
            bulk=True,
        )


def expire_windows(
    spark: SparkSession, path: str, summaries: str, keep_days: int
) -> None:
    """Roll up and then remove windows that start more than ``keep_days`` before the latest window's UTC day.

    Windows are removed only after verifying that the written summaries cover all of them.
    """
    if keep_days < 0:
        raise ValueError("the days to keep cannot be negative")
    table = open_retained_table(spark, path)
    progress = _Progress.of(table)
    if not progress.loaded:
        return
    first_day = max(map(int, progress.loaded)) - keep_days
    first_day = (
        first_day if progress.first_day is None else max(first_day, progress.first_day)
    )
    table.note_progress(str(replace(progress, first_day=first_day)))
    if expired_partitions := table.partitions_of(
        table.read().filter(col("window_start") < _day_start(first_day))
    ):
        _merge_into_summaries(
            table.read_partitions(expired_partitions),
            open_summary_table(spark, summaries),
        )
        table.clear(expired_partitions)


def _merge_into_summaries(windows: DataFrame, target: Table) -> None:
    expired_keys = windows.select(
        "station_id",
        floor_time("window_start", HOUR).alias("period_start"),
        second_of_hour(),
    )

    def validate_coverage(written: DataFrame) -> None:
        # The start arrays are tiny on disk, so without the merge hint Spark would broadcast them at any row count.
        coverage = written.select(
            col("station_id").alias("station"),
            col("period_start").alias("hour"),
            "starts",
        )
        join_condition = expr(
            "station_id = station AND period_start = hour"
        ) & array_contains("starts", col("second"))
        if missing_count := expired_keys.join(
            coverage.hint("merge"), join_condition, "left_anti"
        ).count():
            raise RuntimeError(
                f"the summaries do not cover {missing_count} expired windows, which are kept"
            )

    target.progress()
    target.commit(
        folded_summaries(
            target.read_partitions(target.partitions_of(expired_keys)), windows
        ),
        check=validate_coverage,
    )


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    return latest_per_key(spread(windows, *WINDOW_KEY), WINDOW_KEY, ["record_id"])


def _filter_by_days(windows: DataFrame, days: set[int]) -> DataFrame:
    # Unlike the isin filter, the range predicate is pushed down and can use file statistics to skip data.
    start = _day_start(min(days, default=0))
    end = _day_start(max(days, default=0) + 1)
    return windows.filter(
        col("window_start").between(start, end) & _day().isin(sorted(days))
    )


def _day() -> Column:
    return period_index("window_start", DAY)


def _day_start(day: int) -> Column:
    return timestamp_seconds(lit(day * DAY))
