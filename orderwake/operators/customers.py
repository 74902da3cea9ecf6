"""Customer reports: cohort retention, RFM (recency, frequency, monetary) scores and net spend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    months_between,
    when,
    zeroifnull,
)

from orderwake.functions.times import truncate_to_month
from orderwake.operators.quantiles import exact_quantiles
from orderwake.sources.scratch import materialize

REVERSED_STATUSES = ("CANCELLED", "RETURNED")
SCORE_LEVELS = 5


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by first order month."""
    # collect_set is bounded by the number of calendar months, regardless of a user's order line count.
    cohort_activity = (
        facts.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(collect_set(truncate_to_month("created_at")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month")
            .cast("bigint")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    with_cohort_size = cohort_activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def rfm_scores(facts: DataFrame, as_of: date) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and spend, by the fraction of users who rank strictly lower.

    A user outranks at least 20% of users if and only if their value exceeds the 20th percentile, and so on. Four
    quintile thresholds per metric therefore avoid a global ranking.
    """
    user_metrics = materialize(
        facts.filter(col("user_id").isNotNull() & (col("created_at") < lit(as_of)))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("created_at"))
            .cast("bigint")
            .alias("recency_days"),
            count_distinct("order_id").alias("total_orders"),
            F.round(zeroifnull(F.sum("line_total")), 2).alias("total_amount"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": col("total_amount"),
    }
    unpivoted = user_metrics.select(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).unpivot([], None, "score", "merit")
    percentiles = {
        f"step_{step}": 100 * step // SCORE_LEVELS for step in range(1, SCORE_LEVELS)
    }
    quantiles = exact_quantiles(unpivoted, ["score"], "merit", **percentiles)
    thresholds = dict(quantiles.select("score", array(*percentiles)).collect())

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("bigint")
                for threshold in thresholds.get(name, [])
            ),
            lit(1).cast("bigint"),
        )

    return user_metrics.withColumns({name: compute_score(name) for name in metrics})


def net_spend(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Break down each user's gross spend into deleted (at the source), cancelled or returned, and net amounts."""
    reversal_flags = documents.select(
        "mongodb_id",
        col("status").isin(*REVERSED_STATUSES).eqNullSafe(True).alias("reversed"),
    )
    is_deleted = col("mongodb_id").isNotNull() & col("reversed").isNull()
    is_reversed = col("reversed").eqNullSafe(True)
    amount_conditions = {
        "gross_amount": lit(True),
        "deleted_amount": is_deleted,
        "cancelled_amount": is_reversed,
        "net_amount": ~is_deleted & ~is_reversed,
    }
    return (
        facts.groupBy("mongodb_id", "user_id")
        .agg(F.sum("line_total").alias("spent"))
        .join(reversal_flags, "mongodb_id", "left")
        .groupBy("user_id")
        .agg(
            *[
                zeroifnull(F.sum(when(condition, col("spent")))).alias(name)
                for name, condition in amount_conditions.items()
            ]
        )
    )
