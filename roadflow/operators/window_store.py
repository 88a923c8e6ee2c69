"""Read, audit and merge the append-only window store, which can contain duplicates from replays."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_min,
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from roadflow.functions.congestion import (
    DEFAULT_RULE,
    STATES,
    CongestionRule,
    is_jammed,
)
from roadflow.functions.times import HOUR, floor_time, seconds_between, utc_date
from roadflow.operators.sequences import latest_per_key
from roadflow.operators.windows import WINDOW_COLUMNS, WINDOW_KEY
from roadflow.session import spread

# The default rule, plus variants for higher-speed roads and for stations with more sensors.
RULE_SETS = {
    "current": DEFAULT_RULE,
    "faster": CongestionRule(speed_limits=(10, 25, 45)),
    "denser": CongestionRule(count_limits=(40, 100, 200)),
}


def deduplicate_windows(stored_windows: DataFrame) -> DataFrame:
    """Return the latest record for each station and window. This is the input to most analyses."""
    return latest_per_key(stored_windows, WINDOW_KEY, ["record_id"]).select(
        *WINDOW_COLUMNS
    )


def _has_conflicting_duplicates() -> Column:
    metrics = struct("vehicle_count", "avg_speed", "congestion_state")
    return F.min(metrics) != F.max(metrics)


def compacted_windows(stored_windows: DataFrame) -> DataFrame:
    """Return the latest record for each window, with its record count (``copies``) and a conflict flag."""
    value_cols = [name for name in WINDOW_COLUMNS if name not in WINDOW_KEY]
    return (
        stored_windows.groupBy(*WINDOW_KEY)
        .agg(
            F.max(struct("record_id", *value_cols)).alias("last"),
            count("*").alias("copies"),
            _has_conflicting_duplicates().alias("conflicting"),
        )
        .select(
            *WINDOW_KEY,
            *(f"last.{name}" for name in value_cols),
            "copies",
            "conflicting",
        )
    )


def max_window_duration() -> Column:
    """Return the maximum window duration in a group, rounded up to whole seconds."""
    return ceil(F.max(seconds_between("window_start", "window_end")))


def summarize_windows(windows: DataFrame, period_seconds: int) -> DataFrame:
    """Aggregate each station's windows into periods of ``period_seconds``, based on their start time."""
    key_cols = ["station_id", "period_start"]
    periods = spread(
        windows.withColumn("period_start", floor_time("window_start", period_seconds)),
        *key_cols,
    )
    return periods.groupBy(*key_cols).agg(
        count("*").alias("windows"),
        count_if(is_jammed(col("congestion_state"))).alias("jammed_windows"),
        avg("avg_speed").alias("mean_speed"),
        F.min("avg_speed").alias("min_speed"),
    )


def second_of_hour() -> Column:
    """Return the offset of ``window_start`` within its hour, in seconds."""
    return pmod(unix_seconds("window_start"), HOUR).cast("int").alias("second")


def folded_summaries(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge deduplicated windows into hourly summaries that track ``starts`` and ``last_record_id``.

    An hour is recomputed if the input covers all its summarized windows and is at least as recent by record ID.
    Otherwise only unseen windows are added, so updating a summarized window requires the rest of its hour too.
    """
    key_cols = ["station_id", "period_start"]
    old = col("old")
    window_struct = struct(
        second_of_hour(),
        is_jammed(col("congestion_state")).alias("jammed"),
        "avg_speed",
    )
    incoming = windows.groupBy(
        "station_id", floor_time("window_start", HOUR).alias(key_cols[1])
    ).agg(
        sort_array(collect_list(window_struct)).alias("listed"),
        F.max("record_id").alias("record_id"),
    )
    can_recompute = (size(array_except(old.starts, "listed.second")) == 0) & (
        col("record_id") >= old.last_record_id
    )
    existing_starts = coalesce(old.starts, array())
    new_windows = F.filter(
        coalesce("listed", array()),
        lambda w: ~array_contains(existing_starts, w.second),
    )
    window_count = zeroifnull(old.windows) + size("added")
    speed_sum = aggregate(
        "added.avg_speed",
        zeroifnull(old.mean_speed * old.windows),
        lambda acc, x: acc + x,
    )
    return (
        summaries.select(*key_cols, struct("*").alias("old"))
        .join(incoming, key_cols, "full")
        .withColumn("old", when(can_recompute, None).otherwise(old))
        .withColumn("added", new_windows)
        .select(
            *key_cols,
            window_count.alias("windows"),
            (
                zeroifnull(old.jammed_windows)
                + size(F.filter("added", lambda w: w.jammed))
            ).alias("jammed_windows"),
            (speed_sum / window_count).alias("mean_speed"),
            least(old.min_speed, array_min("added.avg_speed")).alias("min_speed"),
            array_sort(concat(existing_starts, "added.second")).alias("starts"),
            greatest(old.last_record_id, "record_id").alias("last_record_id"),
        )
    )


def audit_by_day(
    stored_windows: DataFrame, rule: CongestionRule = DEFAULT_RULE
) -> DataFrame:
    """Report duplicates, conflicts, zero vehicle counts and unknown or incorrect labels per UTC date."""
    state = col("congestion_state")
    vehicle_count = col("vehicle_count")
    is_known_state = state.isin(*STATES)
    checks = {
        "unknown_labels": ~is_known_state,
        "wrong_labels": is_known_state
        & (state != rule.label(col("avg_speed"), vehicle_count)),
        "zero_counts": vehicle_count == 0,
    }
    per_window = stored_windows.groupBy(*WINDOW_KEY).agg(
        count("*").alias("stored_rows"),
        _has_conflicting_duplicates().alias("conflicting"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return per_window.groupBy(utc_date("window_start").alias("window_date")).agg(
        F.sum("stored_rows").alias("stored_rows"),
        count("*").alias("windows"),
        count_if("conflicting").alias("conflicting_windows"),
        *(F.sum(name).alias(name) for name in checks),
    )


def merged_windows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert source windows into the target, recording inserts and updates in ``origin``.

    Both inputs must be unique on ``WINDOW_KEY``. Target-only windows keep their existing ``origin``.
    """
    value_cols = [name for name in WINDOW_COLUMNS if name not in WINDOW_KEY]
    old, new = col("old"), col("new")
    joined = target.select(
        *WINDOW_KEY, struct(*value_cols, "origin").alias("old")
    ).join(
        source.select(*WINDOW_KEY, struct(*value_cols).alias("new")),
        list(WINDOW_KEY),
        "full",
    )
    origin = (
        when(new.isNull(), old.origin)
        .when(old.isNull(), "inserted")
        .otherwise("updated")
    )
    return joined.select(
        *WINDOW_KEY,
        *(coalesce(new[name], old[name]).alias(name) for name in value_cols),
        origin.alias("origin"),
    )


def summarize_relabelling(
    windows: DataFrame, rule_sets: Mapping[str, CongestionRule] = RULE_SETS
) -> DataFrame:
    """Count windows and stations by stored label and the label each rule set would assign."""
    speed = col("avg_speed")
    vehicle_count = col("vehicle_count")
    labels = array(*(rule.label(speed, vehicle_count) for rule in rule_sets.values()))
    per_station = windows.groupBy(
        "station_id",
        col("congestion_state").alias("stored_state"),
        labels.alias("labels"),
    ).count()
    return (
        per_station.select(
            "*",
            explode(map_from_arrays(lit(list(rule_sets)), "labels")).alias(
                "rule_set", "new_state"
            ),
        )
        .groupBy("rule_set", "stored_state", "new_state")
        .agg(
            F.sum("count").alias("windows"),
            count_distinct("station_id").alias("stations"),
        )
    )
