"""K-means clustering of stations by congestion pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roadflow.functions.times import HOUR, LOCAL_ZONE, local_slot
from roadflow.operators.jams import jammed

PATTERN_FEATURES = ("morning_ratio", "afternoon_ratio", "jammed_share")

Centroid = tuple[float, ...]


def station_patterns(windows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each station's mean speed before and after noon, relative to its maximum, and its jam rate.

    A half of the day with no windows falls back to the whole-day mean.
    """
    speed = col("avg_speed")
    is_afternoon = local_slot("window_start", 12 * HOUR, zone) == 1

    def speed_ratio(condition: Column) -> Column:
        return zeroifnull(
            try_divide(coalesce(avg(when(condition, speed)), avg(speed)), F.max(speed))
        )

    features = (
        speed_ratio(~is_afternoon),
        speed_ratio(is_afternoon),
        avg(jammed().cast("int")),
    )
    return windows.groupBy("station_id").agg(
        *(expr.alias(name) for name, expr in zip(PATTERN_FEATURES, features))
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            F.pow(col(name) - value, 2)
            for name, value in zip(PATTERN_FEATURES, centroid)
        )

    return array_min(
        array(
            *(
                struct(squared_distance(c).alias("distance"), lit(i).alias("cluster"))
                for i, c in enumerate(centroids)
            )
        )
    )


def fit_centroids(
    patterns: DataFrame, num_clusters: int = 4, seed: int = 1
) -> list[Centroid]:
    """Fit k-means centroids, least jammed first. Every cluster is non-empty, given enough distinct patterns."""
    if patterns.isEmpty():
        return []
    vectors = patterns.select(
        array_to_vector(array(*PATTERN_FEATURES)).alias("features")
    )
    centroids = [
        tuple(centroid.tolist())
        for centroid in KMeans(k=num_clusters, seed=seed, initSteps=3)
        .fit(vectors)
        .clusterCenters()
    ]
    # K-means can leave clusters empty on small or skewed data. Reseed each with the pattern farthest from its centroid.
    while True:
        assignments = patterns.select(
            inline(array(_nearest_centroid(centroids))),
            struct(*PATTERN_FEATURES).alias("pattern"),
        )
        nonempty_clusters = (
            assignments.groupBy("cluster")
            .agg(F.max(struct("distance", "pattern")).alias("worst"))
            .collect()
        )
        centroids = [centroids[row.cluster] for row in nonempty_clusters]
        max_distance, farthest_pattern = max(row.worst for row in nonempty_clusters)
        if len(centroids) == num_clusters or max_distance == 0:
            return sorted(centroids, key=lambda centroid: centroid[::-1])
        centroids.append(tuple(farthest_pattern))


def with_cluster(patterns: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``."""
    return patterns.withColumn(
        "cluster",
        _nearest_centroid(centroids).cluster if centroids else lit(None).cast("int"),
    )
