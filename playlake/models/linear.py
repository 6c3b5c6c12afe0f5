"""Linear and logistic regression on features defined as SQL expressions.

MLlib fits the weights. The fitted model is also a SQL expression, so scoring needs neither
vectors nor a UDF, and the model is easy to inspect and log.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.sources import storage

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0

# Digits beyond this precision are floating-point noise from the order of distributed summation.
WEIGHT_DECIMAL_PLACES = 7


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature. Null features count as 0."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def formula(self) -> str:
        """The linear predictor (intercept plus weighted features) as a SQL expression."""
        terms = (
            f"{weight}D * {_coalesce_zero_sql(feature)}"
            for feature, weight in self.weights.items()
        )
        return " + ".join((f"{self.intercept}D", *terms))

    def value(self) -> Column:
        """Return the linear predictor as a column."""
        return F.expr(self.formula)

    def probability(self) -> Column:
        """Return the predicted probability, treating ``value`` as log odds."""
        return logistic(self.value())


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    clipped = F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), log_odds))
    return 1 / (1 + F.exp(-clipped))


def aggregate_examples(
    examples: DataFrame, inputs: Sequence[str], label: Column
) -> DataFrame:
    """Group examples by ``inputs``, returning the mean ``label`` and row count as ``weight``."""
    return examples.groupBy(*inputs).agg(
        F.avg(label.cast("double")).alias("label"), F.count("*").alias("weight")
    )


def fit_linear(
    examples: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> LinearModel:
    """Fit a weighted least squares model using the ``label`` and ``weight`` columns.

    Nulls count as 0, so features should be centred on a typical value. The ridge ``penalty``
    does not scale with the data: it regularizes small datasets and has little effect on large ones.
    """
    return _fit(examples, features, "gaussian", penalty)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> LinearModel:
    """Fit a logistic regression where ``label`` is a proportion in [0, 1]. See ``fit_linear``."""
    return _fit(examples, features, "binomial", penalty)


def _fit(
    examples: DataFrame, features: Sequence[str], family: str, penalty: float
) -> LinearModel:
    """Fit by iteratively reweighted least squares, which needs few passes for so few features."""
    features_sql = ", ".join(map(_coalesce_zero_sql, features))
    training, stats = storage.checkpoint_with_aggregates(
        examples.selectExpr(
            "double(label)", "double(weight)", f"array({features_sql}) AS features"
        ),
        weight=F.sum("weight"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if not stats["weight"]:
        return LinearModel(0.0, {})
    if family == "gaussian" and stats["lowest"] == stats["highest"]:
        return LinearModel(stats["lowest"], {})
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty / stats["weight"], tol=1e-5
    ).fit(training.withColumn("features", array_to_vector(F.col("features"))))
    weights = model.coefficients.toArray().round(WEIGHT_DECIMAL_PLACES).tolist()
    intercept = round(model.intercept, WEIGHT_DECIMAL_PLACES)
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))


def _coalesce_zero_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"
