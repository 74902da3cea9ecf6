"""Logistic regression on scalar columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
)

# L2 regularization keeps the coefficients finite under perfect separation or collinear features.
RIDGE_PENALTY = 0.001
_MAX_FEATURE_VALUE = 1e18


def safe_log1p(value: Column) -> Column:
    """Return ln(1 + value), clamped to stay finite. Null, NaN and negative values are treated as 0."""
    non_negative = greatest(nanvl(value.cast("double"), lit(0.0)), lit(0.0))
    return log1p(least(non_negative, lit(_MAX_FEATURE_VALUE)))


def fit_logistic_regression(
    examples: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit the boolean `label` on non-null `features` and return the probability as an expression over them.

    If either class is missing from `examples`, skip training and return the Laplace-smoothed positive rate.
    """
    total_count, positive_count = examples.agg(count("*"), count_if(label)).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    values = [feature.cast("double") for feature in features]
    training = examples.select(
        array_to_vector(array(*values)).alias("features"), col(label).cast("double")
    )
    model = LogisticRegression(labelCol=label, regParam=RIDGE_PENALTY).fit(training)
    terms = (
        value * weight
        for value, weight in zip(values, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
