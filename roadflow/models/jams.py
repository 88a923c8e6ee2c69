"""Forecasts of each station's jam probability at horizons given in minutes."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)

from roadflow.functions.times import HOUR
from roadflow.models.features import JAM_FEATURES, with_features_and_targets
from roadflow.models.linear import LinearModel, fit_logistic
from roadflow.operators.proximity import find_nearest_neighbours
from roadflow.operators.stations import get_current_sites, with_numeric_id
from roadflow.session import fits_broadcast, spread, stash
from roadflow.sources.tables import Table

NEIGHBOUR_FEATURES = (
    "near_jam",
    "near_jam_lately",
    "near_speed_gap",
    "near_change_1",
    "near_change_5",
)

_STATION_SHARE_SCHEMA = "station_id bigint, jam_share double"


def build_jam_examples(windows: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return each window's features and its target for each horizon in minutes."""
    targets = (f"jammed_in_{horizon}" for horizon in horizons)
    return with_features_and_targets(windows, horizons).select(
        "station_id", "window_start", "jammed_now", *JAM_FEATURES, *targets
    )


def with_neighbour_features(
    examples: DataFrame, stations: DataFrame, limit: int = 4, radius_km: float = 3.0
) -> DataFrame:
    """Add the ``NEIGHBOUR_FEATURES``, averaged over each station's nearest neighbours in the same minute.

    Averages are weighted by inverse distance. A station with no reporting neighbours falls back to its own values.
    Examples are repartitioned by minute before being exploded to the stations that have them as a neighbour,
    so neither the exploded rows nor their aggregates are shuffled.
    """
    recipient = struct(
        col("station_id").alias("listener"),
        (1 / (0.25 + col("distance_km"))).alias("weight"),
    )
    recipients = stash(
        find_nearest_neighbours(
            with_numeric_id(get_current_sites(stations)), limit, radius_km
        )
        .groupBy("neighbour_id")
        .agg(collect_list(recipient).alias("listeners"))
        .withColumnRenamed("neighbour_id", "station_id")
    )
    if fits_broadcast(recipients):
        by_minute = spread(examples, "window_start").join(
            recipients, "station_id", "left"
        )
    else:
        by_minute = spread(
            examples.join(recipients, "station_id", "left"), "window_start"
        )

    # Each station is also its own recipient, with a null weight. That row preserves its original columns.
    self_entry = array(
        struct(
            col("station_id").alias("listener"),
            lit(None).cast("double").alias("weight"),
        )
    )
    weight = col("weight")
    non_key_cols = (
        name for name in examples.columns if name not in ("station_id", "window_start")
    )
    passthrough_aggs = (
        F.max(when(weight.isNull(), col(name))).alias(name) for name in non_key_cols
    )
    averaged_cols = ("jam_now", "jam_lately", "avg_speed", "change_1", "change_5")
    weighted_means = (
        struct(
            *(
                (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
                for name in averaged_cols
            )
        )
    ).alias("near")
    aggregated = (
        by_minute.select(
            *examples.columns,
            inline(coalesce(concat(self_entry, "listeners"), self_entry)),
        )
        .groupBy("listener", "window_start")
        .agg(
            weighted_means, bool_or(weight.isNull()).alias("reports"), *passthrough_aggs
        )
        .filter("reports")
        .withColumnRenamed("listener", "station_id")
    )
    jam, recent_jam, speed, change_1, change_5 = (
        coalesce(f"near.{name}", name) for name in averaged_cols
    )
    features = dict(
        zip(
            NEIGHBOUR_FEATURES,
            (jam, recent_jam, speed - col("avg_speed"), change_1, change_5),
        )
    )
    return aggregated.withColumns(features).select(
        *examples.columns, *NEIGHBOUR_FEATURES
    )


@dataclass(frozen=True)
class JamModel:
    """One logistic regression model per horizon, and each station's jam rate in the training data."""

    horizons: dict[int, LinearModel]
    station_shares: DataFrame

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        horizons: Sequence[int],
        before: datetime,
    ) -> "JamModel":
        """Train on the examples whose window and target both start before the ``before`` cutoff."""
        history = examples.filter(col("window_start") < before)
        # Smooth with a prior of one jam-free hour, so that a few windows cannot produce an extreme rate.
        jam_rate = F.sum("jam_now") / (count("*") + HOUR // 60)
        station_shares = stash(
            history.groupBy("station_id").agg(jam_rate.alias("jam_share"))
        )
        train_examples = history.join(station_shares, "station_id")

        @inheritable_thread_target(examples.sparkSession)
        def fit_horizon(horizon: int) -> LinearModel:
            horizon_examples = train_examples.filter(
                col("window_start") < before - timedelta(minutes=horizon)
            )
            return fit_logistic(
                horizon_examples, [*features, "jam_share"], col(f"jammed_in_{horizon}")
            )

        # Each iteration of a fit waits for its slowest task, so fit the horizons concurrently to keep the cluster busy.
        with ThreadPoolExecutor(len(horizons)) as pool:
            return cls(
                dict(zip(horizons, pool.map(fit_horizon, horizons))), station_shares
            )

    def save(self, model_dir: str) -> None:
        """Write the model to a directory."""
        spark = self.station_shares.sparkSession
        Table(spark, f"{model_dir}/stations", _STATION_SHARE_SCHEMA).overwrite(
            self.station_shares
        )
        for horizon, model in self.horizons.items():
            model.save(spark, f"{model_dir}/in_{horizon}_minutes.json")

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, horizons: Sequence[int]
    ) -> "JamModel":
        """Read a saved model."""
        models = {
            horizon: LinearModel.load(spark, f"{model_dir}/in_{horizon}_minutes.json")
            for horizon in horizons
        }
        return cls(
            models, Table(spark, f"{model_dir}/stations", _STATION_SHARE_SCHEMA).read()
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and horizon. An unseen station's jam rate is imputed from its recent windows."""
        predictions = (
            struct(
                lit(horizon).alias("horizon_minutes"),
                col(f"jammed_in_{horizon}").alias("jammed_later"),
                model.probability().alias("probability"),
            )
            for horizon, model in self.horizons.items()
        )
        return (
            examples.join(self.station_shares, "station_id", "left")
            .withColumn("jam_share", coalesce("jam_share", col("jam_lately") / 4))
            .select(
                "station_id", "window_start", "jammed_now", inline(array(*predictions))
            )
        )


def evaluate_jam_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the mean squared error (Brier score) of the forecasts and of a no-change baseline, per horizon."""

    def mse(prediction_col: str) -> Column:
        return avg(
            F.pow(
                col(prediction_col).cast("double") - col("jammed_later").cast("double"),
                2,
            )
        )

    return forecasts.groupBy("horizon_minutes").agg(
        count("jammed_later").alias("targets"),
        mse("probability").alias("model_error"),
        mse("jammed_now").alias("no_change_error"),
    )
