"""Predict the probability that a user orders again in a future period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, to_date, when

from orderwake.models.logistic import fit_logistic_regression, safe_log1p
from orderwake.sources.scratch import materialize

FEATURES = ("days_since_last", "days_since_first", "active_days", "recent_days")


def predict_repeat_purchase(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Return the `probability` of an order in [`start`, `end`) and the actual outcome per user seen before `start`.

    The model is trained on the period of the same length that ends at `start`, so no future data leaks into it.
    """
    order_days = materialize(
        facts.select("user_id", to_date("created_at").alias("day")).dropna().distinct()
    )
    training = _build_user_features(order_days, start - (end - start), start)
    probability = fit_logistic_regression(
        training, "ordered_again", [safe_log1p(col(name)) for name in FEATURES]
    )
    return _build_user_features(order_days, start, end).select(
        "user_id", "ordered_again", probability.alias("probability")
    )


def _build_user_features(order_days: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each user's `FEATURES` as of `start` and the `ordered_again` label for [`start`, `end`)."""
    age_days = datediff(lit(start), "day")
    user_features = (
        order_days.filter(col("day") < lit(end))
        .groupBy("user_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            count_if(age_days > 0).alias("active_days"),
            count_if(age_days.between(1, (end - start).days)).alias("recent_days"),
            bool_or(age_days <= 0).alias("ordered_again"),
        )
    )
    return user_features.filter(col("active_days") > 0)
