"""Predict an order's cancellation probability from features available when it is placed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    floor,
    hour,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from orderwake.functions.arrays import array_sum
from orderwake.models.logistic import fit_logistic_regression, safe_log1p
from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import materialize

FULFILLED_STATUSES = ("SHIPPED", "DELIVERED", "RETURNED")
FOLDS = 5
# Smoothing strength: a user's own cancellation rate gets a weight of 0.5 at this many past orders.
PRIOR_ORDERS = 10
HOURS_PER_DAYPART = 3


def cancellation_risk(documents: DataFrame, cutoff: date) -> DataFrame:
    """Train on finalized orders before `cutoff`; return each later order's current outcome and `probability`."""
    status = col("status")
    orders = documents.dropna(subset="created_at").select(
        "mongodb_id",
        "user_id",
        when(status == "CANCELLED", True)
        .when(status.isin(*FULFILLED_STATUSES), False)
        .alias("cancelled"),
        (col("created_at") < lit(cutoff)).alias("past"),
        pmod(xxhash64("mongodb_id"), FOLDS).cast("int").alias("fold"),
        floor(hour("created_at") / HOURS_PER_DAYPART).alias("daypart"),
        col("amount").isNull().alias("no_amount"),
        safe_log1p(col("amount")).alias("amount"),
        safe_log1p(array_size("order_items")).alias("items"),
        safe_log1p(array_sum(col("order_items.quantity"))).alias("units"),
    )
    is_training = col("past") & col("cancelled").isNotNull()
    order_features = materialize(
        _with_user_cancellation_rate(orders, orders.filter(is_training))
    )
    dayparts = [
        col("daypart") == daypart for daypart in range(1, 24 // HOURS_PER_DAYPART)
    ]
    features = [
        *map(
            col,
            ("no_amount", "amount", "items", "units", "user_cancels", "user_weight"),
        ),
        *dayparts,
    ]
    probability = fit_logistic_regression(
        order_features.filter(is_training), "cancelled", features
    )
    return order_features.filter(~col("past")).select(
        "mongodb_id", "cancelled", probability.alias("probability")
    )


def _with_user_cancellation_rate(
    orders: DataFrame, training_orders: DataFrame
) -> DataFrame:
    """Add each user's smoothed cancellation rate and a confidence weight based on their training order count.

    Orders before the cutoff use out-of-fold counts to prevent target leakage.
    """

    def count_per_fold(condition: Column) -> Column:
        return array(
            *[count_if(condition & (col("fold") == fold)) for fold in range(FOLDS)]
        )

    def sum_out_of_fold(counts_col: str) -> Column:
        in_fold_count = when(col("past"), col(counts_col)[col("fold")]).otherwise(0)
        return zeroifnull(array_sum(col(counts_col)) - in_fold_count)

    user_counts = training_orders.groupBy("user_id").agg(
        count_per_fold(lit(True)).alias("settled"),
        count_per_fold(col("cancelled")).alias("cancels"),
    )
    smoothed_count = sum_out_of_fold("settled") + PRIOR_ORDERS
    return lookup_join(orders, user_counts, "user_id", "left").select(
        *orders.drop("user_id", "fold").columns,
        (sum_out_of_fold("cancels") / smoothed_count).alias("user_cancels"),
        (sum_out_of_fold("settled") / smoothed_count).alias("user_weight"),
    )
