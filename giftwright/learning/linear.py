"""Linear and logistic models: fitted by Spark ML, stored as a table, scored as an expression."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from giftwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A small L2 penalty keeps coefficients finite under collinearity or perfect class separation.
L2_REG_PARAM = 0.001
# Predicted probabilities stay at least this far from 0 and 1.
MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log odds to a probability strictly between 0 and 1."""
        sigmoid = 1 / (1 + exp(-self.score()))
        return MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * sigmoid

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return create_single_row_df(
            spark, {"intercept": self.intercept, **self.weights}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        """Load a model serialized by :meth:`to_table`."""
        weights = table.first().asDict()
        return cls(weights.pop("intercept"), weights)


def fit_logistic(
    train_df: DataFrame,
    features: Iterable[str],
    label: str,
    weight: Column | None = None,
) -> LinearModel:
    """Fit a weighted logistic regression on a boolean label. Predicts 0.5 without training data."""
    estimator = LogisticRegression(regParam=L2_REG_PARAM, tol=1e-5)
    return _fit(estimator, train_df, list(features), label, weight)


def fit_least_squares(
    train_df: DataFrame,
    features: Iterable[str],
    label: str,
    weight: Column | None = None,
) -> LinearModel:
    """Fit a weighted least squares model in one pass. Predicts 0 without training data."""
    return _fit(
        LinearRegression(regParam=L2_REG_PARAM), train_df, list(features), label, weight
    )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, float | None]
) -> DataFrame:
    """Create a single-row DataFrame of double columns."""
    columns = (lit(value).cast("double").alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def report_metrics(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Write one row of holdout metrics to ``<model_name>_quality`` and log it."""
    stored_metrics = warehouse.replace(f"{model_name}_quality", metrics)
    log.info("Held-out quality of %s: %s", model_name, stored_metrics.first().asDict())


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: list[str],
    label: str,
    weight: Column | None,
) -> LinearModel:
    if train_df.isEmpty():
        return LinearModel()
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    prepared = vectors.select(
        "features",
        col(label).cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )
    model = estimator.setWeightCol("weight").fit(prepared)
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(model.intercept, weights)
