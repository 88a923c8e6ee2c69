"""Exact spatial searches implemented as equi-joins on grid cells.

Inputs have a ``site`` column (see ``functions.geo``). Many stations may share one site, such as a
placeholder at (0, 0), so callers search distinct sites and join the stations back afterwards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from roadflow.functions.geo import to_cartesian, chord_km, distance_km
from roadflow.operators.sequences import top_per_key
from roadflow.session import materialize, shuffle_partitions, stash

AXES = ("x", "y", "z")
CELL = tuple(f"cell_{axis}" for axis in AXES)

# Grid tolerance factor, so that floating-point error never drops a pair at the radius boundary.
_SLACK = 1.000001

# Target number of sites per shard when a radius join splits a cell across tasks.
_SITES_PER_SHARD = 256

# Grid levels for nearest-neighbour search. Each halves the cell size, from 5 km to under a centimetre.
_GRID_LEVELS = 21

# Maximum sites sampled per cell when testing for an edge, and the number of subdivisions after
# which the cell size falls below coordinate precision.
_SITES_TRIED = 32
_MAX_HALVINGS = 42


def _with_grid_cell(points: DataFrame, cell_size: Column | float) -> DataFrame:
    return points.withColumns(
        {cell_col: floor(col(axis) / cell_size) for cell_col, axis in zip(CELL, AXES)}
    )


def _explode_nearby_cells(
    points: DataFrame, search_radius: Column | float, cell_size: Column | float
) -> DataFrame:
    """Replicate each point to every cell within ``search_radius`` of it on all axes."""
    for cell_col, axis in zip(CELL, AXES):
        cell_range = sequence(
            floor((col(axis) - search_radius) / cell_size),
            floor((col(axis) + search_radius) / cell_size),
        )
        points = points.withColumn(cell_col, explode(cell_range))
    return points


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(to_cartesian(col("site")))


def _join_with_full_parallelism(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join using all shuffle partitions, which Spark would otherwise coalesce based on input size alone."""
    num_partitions = shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark's file-based size estimate is too low for nodes that recur every minute."""
    return df.hint("merge")


def join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float, within: Sequence[str] = ()
) -> DataFrame:
    """Join each left row to every right row whose ``other_site`` is within the radius of its ``site``.

    The ``within`` columns are additional join keys and must be the only shared columns. Dense cells produce
    far more pairs than input rows, a skew that Spark cannot predict. Right rows are therefore salted into
    shards, even when they share a site, and left rows are replicated to every shard of the cell.
    """
    search_radius = chord_km(radius_km) * _SLACK
    cell_keys = [*within, *CELL]
    gridded = _with_grid_cell(
        right.withColumns(to_cartesian(col("other_site"))), 2 * search_radius
    )
    shard_counts = gridded.groupBy(*cell_keys).agg(
        ceil(count("*") / _SITES_PER_SHARD).alias("shards")
    )
    salted_right = gridded.join(shard_counts, cell_keys).select(
        *right.columns, *CELL, pmod(xxhash64(*right.columns), "shards").alias("shard")
    )
    replicated_left = (
        _explode_nearby_cells(
            _with_cartesian_coordinates(left), search_radius, 2 * search_radius
        )
        .join(shard_counts, cell_keys)
        .select(
            *left.columns,
            *CELL,
            explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        )
    )
    is_in_range = distance_km(col("site"), col("other_site")) <= radius_km
    return (
        _join_with_full_parallelism(
            replicated_left, salted_right, [*cell_keys, "shard"]
        )
        .filter(is_in_range)
        .drop(*CELL, "shard")
    )


def find_site_pairs(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pair each distinct ``site`` with every ``other_site`` within the radius, including itself."""
    distinct_sites = sites.select("site").distinct()
    return join_within_radius(
        distinct_sites, distinct_sites.toDF("other_site"), radius_km
    )


def build_recurring_proximity_edges(
    nodes: DataFrame, radius_km: float, within: Sequence[str]
) -> DataFrame:
    """Like ``build_proximity_edges``, for nodes that recur at the same sites, such as once a minute.

    Neighbour pairs in sparse areas are computed once and joined to each group. Dense areas have too
    many pairs to precompute, so they are searched per group.
    """
    search_radius = chord_km(radius_km) * _SLACK
    points = _with_cartesian_coordinates(nodes.select("site").distinct())
    dense_cells = (
        _with_grid_cell(points, 2 * search_radius)
        .groupBy(*CELL)
        .count()
        .filter(col("count") > _SITES_TRIED)
    )
    is_own_cell = struct(*CELL) == struct(
        *(floor(col(axis) / (2 * search_radius)) for axis in AXES)
    )
    is_dense = isnotnull("count")
    sites = stash(
        _explode_nearby_cells(points, search_radius, 2 * search_radius)
        .join(dense_cells, list(CELL), "left")
        .groupBy("site")
        .agg(
            bool_or(is_dense & is_own_cell).alias("in_crowd"),
            bool_or(is_dense).alias("near_crowd"),
        )
    )
    sparse_sites = sites.filter("NOT in_crowd").select("site")
    neighbours = join_within_radius(
        sparse_sites, sparse_sites.toDF("other_site"), radius_km
    ).filter("site < other_site")
    site_keys = [*within, "site"]
    hubs = _disable_broadcast(nodes.groupBy(*site_keys).agg(F.min("node").alias("a")))
    other_hubs = hubs.toDF(*within, "other_site", "b")
    edges = (
        hubs.join(neighbours, "site")
        .join(other_hubs, [*within, "other_site"])
        .select("a", "b")
    )
    edges = edges.union(
        nodes.join(hubs, site_keys).filter("node != a").select("a", "node")
    )
    dense_area_sites = sites.filter("near_crowd")
    if not dense_area_sites.isEmpty():
        edges = edges.union(
            build_proximity_edges(
                stash(nodes.join(dense_area_sites, "site", "left_semi")),
                radius_km,
                within,
            )
        )
    return edges.distinct()


def find_nearest_neighbours(
    stations: DataFrame, limit: int, radius_km: float
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours within the radius per ``station_id``, breaking ties by id.

    Grid resolution adapts to local density. If a site's cell contains more than ``limit`` stations,
    its nearest neighbours are at most one cell diagonal away. The finest such cell sets the search
    radius, so dense areas cost no more per site than sparse ones.
    """
    required_count = limit + 1
    max_search_radius = chord_km(radius_km) * _SLACK
    stations = materialize(stations.select("station_id", "site"))
    # Ties are broken by id, so only the lowest ids at each site can be selected.
    candidates = _with_cartesian_coordinates(
        top_per_key(stations, ["site"], ["station_id"], required_count, "rank")
    )

    cell_size = max_search_radius / F.pow(2.0, "level")
    candidates_by_level = candidates.withColumn(
        "level", explode(sequence(lit(0), lit(_GRID_LEVELS - 1)))
    )
    gridded = _with_grid_cell(candidates_by_level, cell_size)
    dense_cells = (
        gridded.groupBy("level", *CELL).count().filter(col("count") >= required_count)
    )
    finest_levels = (
        gridded.filter("rank = 1")
        .join(dense_cells, ["level", *CELL], "left")
        .groupBy("site", *AXES)
        .agg(
            F.max(when(col("count").isNotNull(), col("level")).otherwise(0)).alias(
                "level"
            )
        )
    )

    search_radius = least(cell_size * (math.sqrt(3) * _SLACK), lit(max_search_radius))
    query_cells = _explode_nearby_cells(
        finest_levels, search_radius, 2 * cell_size
    ).select("site", "level", *CELL)
    candidate_cells = _with_grid_cell(candidates_by_level, 2 * cell_size).select(
        col("station_id").alias("neighbour_id"),
        col("site").alias("other_site"),
        "level",
        *CELL,
    )
    in_range = (
        _join_with_full_parallelism(query_cells, candidate_cells, ["level", *CELL])
        .select(
            "site",
            "neighbour_id",
            distance_km(col("site"), col("other_site")).alias("distance_km"),
        )
        .filter(col("distance_km") <= radius_km)
    )
    distance_order = ["distance_km", "neighbour_id"]
    site_neighbours = top_per_key(
        in_range, ["site"], distance_order, required_count, "rank"
    )
    station_neighbours = stations.join(site_neighbours, "site").filter(
        "station_id != neighbour_id"
    )
    return top_per_key(
        station_neighbours, ["station_id"], distance_order, limit, "nearness"
    ).select("station_id", "nearness", "neighbour_id", "distance_km")


def build_proximity_edges(
    nodes: DataFrame, radius_km: float, within: Sequence[str] = ()
) -> DataFrame:
    """Build a sparse edge list (``a``, ``b``) with a path from each ``node`` to all others within the radius.

    Nodes must match on the ``within`` columns to be neighbours. The result has the same connected
    components as the full proximity graph, but a linear number of edges. Cells are small enough
    that all nodes in a cell are neighbours, so each links to one representative node, the hub.
    Two cells need a single edge if any of their sites are neighbours.

    Cell pairs are tested on a sample of their sites. If that finds no edge and more sites may remain,
    both cells are subdivided and the test is repeated on the subcells that could still be in range.
    """
    cell_size = chord_km(radius_km) / (math.sqrt(3) * _SLACK)
    sites = _with_cartesian_coordinates(
        nodes.groupBy(*within, "site").agg(F.min("node").alias("node"))
    )
    cells = _disable_broadcast(materialize(_aggregate_cells(sites, cell_size, within)))
    members = _with_grid_cell(_with_cartesian_coordinates(nodes), cell_size).join(
        cells, [*within, *CELL]
    )
    edges = members.filter("node != hub").select(
        col("node").alias("a"), col("hub").alias("b")
    )

    pairs = _find_candidate_cell_pairs(cells, cell_size, radius_km, within)
    for depth in range(_MAX_HALVINGS):
        tested_pairs = materialize(
            _filter_linkable_cell_pairs(pairs, cell_size, radius_km, within)
        )
        new_edges = tested_pairs.filter("linked").select("a", "b")
        edges = edges.union(new_edges)
        if tested_pairs.filter("NOT linked").isEmpty():
            break
        if not depth:
            sites = stash(sites)
        cell_size /= 2
        parent_key = struct(
            *within, *(shiftright(axis, 1).alias(axis) for axis in CELL)
        )
        subcells = _disable_broadcast(
            _aggregate_cells(sites, cell_size, within).select(parent_key, struct("*"))
        )
        pairs = (
            tested_pairs.join(_disable_broadcast(new_edges), ["a", "b"], "left_anti")
            .join(subcells.toDF("first_place", "first"), "first_place")
            .join(subcells.toDF("second_place", "second"), "second_place")
        )
    else:
        raise RuntimeError(
            f"some sites are so close together that {_MAX_HALVINGS} halvings did not separate them"
        )
    return edges.distinct()


def _aggregate_cells(
    sites: DataFrame, cell_size: float, within: Sequence[str]
) -> DataFrame:
    """Return a sample of ``sites`` and a representative ``hub`` node for each non-empty cell."""
    sampled_sites = top_per_key(
        _with_grid_cell(sites, cell_size),
        [*within, *CELL],
        ["site"],
        _SITES_TRIED,
        "rank",
    )
    return sampled_sites.groupBy(*within, *CELL).agg(
        F.min("node").alias("hub"), collect_list("site").alias("sites")
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, cell_size: float, radius_km: float, within: Sequence[str]
) -> DataFrame:
    """Return cell pairs that may be in range, as ``first`` and ``second`` with their hubs ``a`` and ``b``."""
    search_radius = chord_km(radius_km) * _SLACK + cell_size
    corner_coords = (
        (col(cell_col) * cell_size).alias(axis) for cell_col, axis in zip(CELL, AXES)
    )
    corners = cells.select(struct("*").alias("cell"), *within, *corner_coords)
    left = _explode_nearby_cells(
        corners, search_radius, 2 * search_radius
    ).withColumnRenamed("cell", "first")
    right = _with_grid_cell(corners, 2 * search_radius).withColumnRenamed(
        "cell", "second"
    )
    pairs = left.join(right, [*within, *CELL])
    return pairs.select(
        col("first.hub").alias("a"), col("second.hub").alias("b"), "first", "second"
    ).filter("a < b")


def _filter_linkable_cell_pairs(
    pairs: DataFrame, cell_size: float, radius_km: float, within: Sequence[str]
) -> DataFrame:
    """Keep cell pairs that are ``linked`` by their sampled sites or could be linked by unsampled ones."""
    first, second = col("first"), col("second")
    squared_gap = sum(
        F.pow(greatest(F.abs(first[axis] - second[axis]) - 1, lit(0)) * cell_size, 2)
        for axis in CELL
    )
    is_linked = exists(
        first.sites,
        lambda a: exists(second.sites, lambda b: distance_km(a, b) <= radius_km),
    )
    at_sample_limit = greatest(size(first.sites), size(second.sites)) == _SITES_TRIED

    def build_cell_key(cell: Column) -> Column:
        return struct(*(cell[name].alias(name) for name in (*within, *CELL)))

    return (
        pairs.filter(squared_gap <= (chord_km(radius_km) * _SLACK) ** 2)
        .filter(at_sample_limit | is_linked)
        .select(
            "a",
            "b",
            is_linked.alias("linked"),
            build_cell_key(first).alias("first_place"),
            build_cell_key(second).alias("second_place"),
        )
    )
