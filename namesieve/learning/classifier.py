"""Logistic regression with named weights, so the model is auditable and can be evaluated in plain Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.operators.joins import checkpoint_with_stats
from namesieve.sources.parquet_table import ParquetTable

# Round away floating-point noise caused by summation order, so results are reproducible across runs.
DECIMALS = 6


def probability(log_odds: Column) -> Column:
    """Apply the logistic function and round to ``DECIMALS`` places."""
    return F.round(1 / (1 + F.exp(-log_odds)), DECIMALS)


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model with weights keyed by feature column name."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        l2_penalty: float = 5.0,
    ) -> Classifier:
        """Fit the model to a boolean label. If either class is missing, the model always predicts 0.5.

        ``l2_penalty`` is divided by the row count, so regularization weakens as the training set grows.
        """
        vectors = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        dataset = checkpoint_with_stats(
            vectors, positives=F.expr("count_if(label = 1)")
        )
        if not 0 < dataset.totals["positives"] < dataset.rows:
            return cls(dict.fromkeys(feature_cols, 0.0), 0.0)
        # With few features, this solver converges in a few passes, whereas LogisticRegression needs dozens.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=l2_penalty / dataset.rows
        ).fit(dataset.frame)
        weights = (round(float(weight), DECIMALS) for weight in model.coefficients)
        return cls(dict(zip(feature_cols, weights)), round(model.intercept, DECIMALS))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the model most recently saved to ``path``."""
        row = ParquetTable(spark, path).read().first()
        return cls(dict(zip(row.features, row.weights)), row.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        values = {
            "features": list(self.weights),
            "weights": list(self.weights.values()),
            "intercept": self.intercept,
        }
        model_df = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )
        ParquetTable(spark, path).replace(model_df)

    def probability(self) -> Column:
        """Return the predicted probability of the positive class. Input rows must have the feature columns."""
        return probability(
            sum(
                (F.col(name) * weight for name, weight in self.weights.items()),
                F.lit(self.intercept),
            )
        )
