"""Road network analysis. The station catalog has no road identifiers, so adjacency is inferred from proximity.

Expects deduplicated windows (see ``deduplicate_windows``) and stations in their stored format.
"""

from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from roadflow.functions.times import MINUTE, floor_time, period_index, add_seconds
from roadflow.operators.components import EDGES_PER_TASK, connected_components
from roadflow.operators.jams import find_jam_episodes, jammed, onsets
from roadflow.operators.percentiles import exact_percentiles
from roadflow.operators.proximity import (
    build_proximity_edges,
    join_within_radius,
    build_recurring_proximity_edges,
)
from roadflow.operators.speeds import WALKING_SPEED
from roadflow.operators.stations import get_current_sites, with_numeric_id, with_text_id
from roadflow.session import materialize, new_scratch_path, stash

# Stations within this distance are treated as adjacent on the same road.
NEIGHBOUR_KM = 1.0

# Number of propagation hops chained into one query before checkpointing to Parquet.
_HOPS_PER_ROUND = (1, 2, 4, 8)


def _downsample_windows(windows: DataFrame, seconds: int) -> DataFrame:
    return windows.filter(floor_time("window_start", seconds) == col("window_start"))


def _with_component(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int
) -> DataFrame:
    # Nearly every node has a component label, so use a sort-merge join instead of a broadcast.
    labelled = nodes.join(
        connected_components(edges, edges_per_task).hint("merge"), "node", "left"
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def find_corridors(
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Group geolocated stations into connected components by proximity, each identified by its minimum station id."""
    nodes = materialize(
        get_current_sites(stations).withColumnRenamed("station_id", "node")
    )
    members = materialize(
        _with_component(
            nodes.select("node"),
            build_proximity_edges(nodes, radius_km),
            edges_per_task,
        )
    )
    corridors = members.groupBy("component").agg(
        F.min("node").alias("corridor_id"), count("*").alias("corridor_size")
    )
    return members.join(corridors, "component").select(
        col("node").alias("station_id"), "corridor_id", "corridor_size"
    )


def corridor_congestion(
    windows: DataFrame,
    stations: DataFrame,
    every: int = 5 * MINUTE,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Aggregate each corridor's reporting stations over tumbling windows spaced ``every`` seconds apart.

    ``travel_time_index`` is the ratio of actual to free-flow travel time, assuming each station covers
    a segment of equal length. Free-flow speed is the 85th percentile over all of a station's windows.
    Speeds are clamped to at least walking speed so that a standstill cannot make the index infinite.
    """
    speeds = stash(
        windows.select(
            "station_id", "window_start", "avg_speed", jammed().alias("jammed")
        )
    )
    speed_counts = speeds.groupBy("station_id", "avg_speed").agg(count("*").alias("n"))
    members = with_numeric_id(find_corridors(stations, edges_per_task=edges_per_task))
    free_flow = exact_percentiles(
        speed_counts, "station_id", "avg_speed", floor("avg_speed"), {"free_flow": 85}
    )

    def sum_inverse_speeds(speed_col: str) -> Column:
        return F.sum(1 / greatest(speed_col, lit(WALKING_SPEED)))

    return (
        _downsample_windows(speeds, every)
        .join(free_flow.join(members, "station_id"), "station_id")
        .groupBy("corridor_id", "window_start")
        .agg(
            count("*").alias("stations"),
            count_if("jammed").alias("jammed_stations"),
            F.min("avg_speed").alias("min_speed"),
            (sum_inverse_speeds("avg_speed") / sum_inverse_speeds("free_flow")).alias(
                "travel_time_index"
            ),
        )
    )


def find_jam_clusters(
    windows: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Cluster jams into spatiotemporal events across neighbouring stations.

    Each station's jammed windows are first merged into episodes. Episodes are linked when
    neighbours are jammed in the same minute, and each connected component forms one event.
    """
    episode_id = concat_ws("@", "station_id", unix_seconds("started_at"))
    sites = with_numeric_id(get_current_sites(stations))
    episodes = stash(
        find_jam_episodes(windows)
        .withColumn("node", episode_id)
        .join(sites, "station_id", "left")
    )
    first_minute = period_index("started_at", MINUTE)
    jammed_minutes = episodes.filter(isnotnull("site")).select(
        "node",
        "site",
        explode(sequence(first_minute, first_minute + col("windows") - 1)).alias(
            "minute"
        ),
    )
    edges = build_recurring_proximity_edges(
        jammed_minutes, radius_km, within=["minute"]
    )
    events = (
        _with_component(episodes, edges, edges_per_task)
        .groupBy("component")
        .agg(
            F.min(struct("started_at", "station_id")).alias("origin"),
            F.max("ended_at").alias("ended_at"),
            count_distinct("station_id").alias("stations"),
            F.sum("windows").alias("windows"),
            F.min("min_speed").alias("min_speed"),
        )
    )
    return events.select(
        col("origin.station_id").alias("origin_station_id"),
        "origin.started_at",
        "ended_at",
        "stations",
        "windows",
        "min_speed",
    )


def measure_jam_propagation(
    windows: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    max_lag_minutes: int = 10,
) -> DataFrame:
    """Count how often a station's jam onset is followed by one at each neighbour within ``max_lag_minutes``."""
    located_onsets = onsets(windows).join(
        with_numeric_id(get_current_sites(stations)), "station_id"
    )
    jam_onsets = stash(located_onsets.select("station_id", "site", "window_start"))
    onset_counts = stash(
        jam_onsets.groupBy("station_id", "site").agg(count("*").alias("onsets"))
    )
    neighbour_cols = col("station_id").alias("neighbour_id"), col("site").alias(
        "other_site"
    )
    pairs = join_within_radius(
        onset_counts, onset_counts.select(*neighbour_cols), radius_km
    )
    # For each minute leading up to an onset, compute the lag to that station's next onset.
    onset_lags = (
        jam_onsets.withColumn("lag", explode(sequence(lit(1), lit(max_lag_minutes))))
        .groupBy(
            *neighbour_cols,
            add_seconds("window_start", -col("lag") * MINUTE).alias("window_start"),
        )
        .agg(F.min("lag").alias("lag"))
    )
    propagation_stats = (
        join_within_radius(jam_onsets, onset_lags, radius_km, within=["window_start"])
        .groupBy("station_id", "neighbour_id")
        .agg(count("*").alias("followed"), avg("lag").alias("mean_lag_minutes"))
    )
    return (
        pairs.filter("station_id != neighbour_id")
        .join(propagation_stats, ["station_id", "neighbour_id"], "left")
        .select(
            "station_id",
            "neighbour_id",
            "onsets",
            zeroifnull("followed").alias("followed"),
            "mean_lag_minutes",
        )
    )


def impute_missing_speeds(
    windows: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    every: int = 5 * MINUTE,
) -> DataFrame:
    """Impute speeds for geolocated stations with missing windows, at intervals of ``every`` seconds.

    Speeds propagate breadth-first: a station gets the mean of the neighbours resolved in earlier hops.
    Those neighbours are always exactly one hop back, so each hop only needs the previous frontier.
    Non-reporting stations at the same site always get the same estimate and are processed together.
    """
    sites = stash(get_current_sites(stations))
    located_windows = with_text_id(_downsample_windows(windows, every)).join(
        sites, "station_id"
    )
    reported = stash(
        located_windows.select("window_start", "station_id", "site", "avg_speed")
    )
    window_count = reported.select("window_start").distinct().count()
    site_sizes = sites.groupBy("site").agg(count("*").alias("size"))
    incomplete_sites = site_sizes.join(
        reported.groupBy("site").count(), "site", "left"
    ).filter(zeroifnull("count") < col("size") * window_count)
    edges = stash(
        join_within_radius(
            incomplete_sites.select("site", "size"),
            site_sizes.select("site").toDF("other_site"),
            radius_km,
        )
    )

    frontier = reported.groupBy("window_start", "site").agg(
        avg("avg_speed").alias("speed"),
        count("*").alias("stations"),
        lit(0).alias("hops"),
    )
    spark = windows.sparkSession
    scratch_dir = new_scratch_path(windows.sparkSession)
    checkpoint_paths = []
    completed_hops = 0
    for round_hops in chain(_HOPS_PER_ROUND, repeat(_HOPS_PER_ROUND[-1])):
        for hop in range(completed_hops + 1, completed_hops + round_hops + 1):
            frontier = _propagate_speeds(frontier, edges, hop)
        checkpoint_paths.append(f"{scratch_dir}/{len(checkpoint_paths)}")
        frontier.withColumn("is_new", col("hops") > completed_hops).write.parquet(
            checkpoint_paths[-1]
        )
        completed_hops += round_hops
        frontier = (
            spark.read.schema(frontier.schema)
            .parquet(checkpoint_paths[-1])
            .filter(col("hops") >= completed_hops - 1)
        )
        if frontier.filter(col("hops") == completed_hops).isEmpty():
            break

    return (
        spark.read.parquet(*checkpoint_paths)
        .filter("is_new")
        .join(sites, "site")
        .join(reported, ["window_start", "station_id"], "left_anti")
        .select(
            "window_start", "station_id", col("speed").alias("estimated_speed"), "hops"
        )
    )


def _propagate_speeds(known_speeds: DataFrame, edges: DataFrame, hop: int) -> DataFrame:
    """Extend ``known_speeds`` by one hop. The input is scanned only once so that hops can be chained."""
    is_self_edge = col("site") == col("other_site")
    is_frontier = col("hops") == hop - 1
    weight = when(is_frontier, col("stations"))
    site_aggregates = (
        known_speeds.withColumnRenamed("site", "other_site")
        .join(edges, "other_site")
        .filter(is_self_edge | is_frontier)
        .groupBy("window_start", "site", "size")
        .agg(
            (F.sum(col("speed") * weight) / F.sum(weight)).alias("mean"),
            *(
                F.max(when(is_self_edge, col(name))).alias(name)
                for name in ("speed", "stations", "hops")
            ),
        )
    )
    # A site can have both reporting and unresolved stations only in the first hop.
    missing_count = col("size") - zeroifnull("stations")
    needs_estimate = missing_count > 0 if hop == 1 else isnull("hops")
    updates = {"speed": col("mean"), "stations": missing_count, "hops": lit(hop)}
    return site_aggregates.select(
        "window_start",
        "site",
        *(
            when(needs_estimate, value).otherwise(col(name)).alias(name)
            for name, value in updates.items()
        ),
    )
