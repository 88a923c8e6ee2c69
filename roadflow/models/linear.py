"""Linear models that are fitted with Spark ML and applied as plain column expressions."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, exp, lit

from roadflow.sources import files

# Enough L2 regularization to keep weights finite when a feature is constant or perfectly separates the classes.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the score of a logistic model as a probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.write_note(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Read a saved model."""
        model_json = files.read_metadata_file(spark, path)
        if not model_json:
            raise FileNotFoundError(f"no model at {path}")
        return cls(**json.loads(model_json))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a linear regression on the labelled rows in one pass. If there are none, the model predicts 0."""
    labelled = df.filter(label.isNotNull())
    return (
        LinearModel()
        if labelled.isEmpty()
        else _fit(labelled, features, label, "gaussian")
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: Column) -> LinearModel:
    """Fit a logistic regression on the labelled rows. If either class is missing, predict the smoothed base rate.

    With so few features, iteratively reweighted least squares takes about six passes where L-BFGS takes forty.
    """
    positives, negatives = df.agg(count_if(label), count_if(~label)).first()
    if not positives or not negatives:
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    return _fit(df.filter(label.isNotNull()), features, label, "binomial")


def _fit(
    df: DataFrame, features: Sequence[str], label: Column, family: str
) -> LinearModel:
    vector = array_to_vector(array(*(col(name).cast("double") for name in features)))
    examples = df.select(vector.alias("features"), label.cast("double").alias("label"))
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=0.01
    ).fit(examples)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
