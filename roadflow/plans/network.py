"""Spatial and graph queries over neighbouring stations and their jams."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import network
from roadflow.operators.proximity import find_nearest_neighbours
from roadflow.operators.stations import get_current_sites
from roadflow.plans.dataset import Dataset


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 5 km, by great-circle distance.

    Neighbours can serve as a fallback for a station or indicate where its jam will propagate.
    """
    return find_nearest_neighbours(
        get_current_sites(Dataset(spark, data_dir).stations()), limit=3, radius_km=5.0
    )


def road_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into corridors: connected components that link stations at most 1 km apart.

    Returns one row per station with a position. The corridor ID is its lexicographically smallest station ID.
    """
    return network.find_corridors(Dataset(spark, data_dir).stations())


def corridor_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corridor's travel time index relative to free flow, at five-minute intervals.

    Returns one row per corridor and interval in which any of its stations has a window.
    """
    dataset = Dataset(spark, data_dir)
    return network.corridor_congestion(dataset.windows(), dataset.stations())


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jammed windows into spatiotemporal events, each with its origin, duration and extent.

    Returns one row per event. Jammed windows are connected if they are consecutive at one station or
    simultaneous at stations at most 1 km apart.
    """
    dataset = Dataset(spark, data_dir)
    return network.find_jam_clusters(dataset.windows(), dataset.stations())


def jam_spread_between_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a jam onset is followed by one at a neighbouring station 1 to 10 minutes later.

    Returns one row per ordered pair of stations within 1 km that both have jams.
    """
    dataset = Dataset(spark, data_dir)
    return network.measure_jam_propagation(dataset.windows(), dataset.stations())


def silent_station_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds by propagating values from reporting stations to non-reporting ones.

    Returns one row per five-minute interval and non-reporting station reachable in the neighbour graph.
    Estimates become less accurate as ``hops`` increases.
    """
    dataset = Dataset(spark, data_dir)
    return network.impute_missing_speeds(dataset.windows(), dataset.stations())
