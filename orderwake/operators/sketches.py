"""Single-pass, bounded-memory approximations for tables too large for exact aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    zeroifnull,
)

from orderwake.functions.times import truncate_to_month

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters keep the frequency error below 0.03% of the row count.
FREQUENCY_COUNTERS = 10_000


def estimate_distinct_buyers(facts: DataFrame) -> DataFrame:
    """Return exact line counts and approximate distinct buyer and order counts by day, by month and overall.

    Only the daily sketches are built from fact rows; the monthly and overall estimates merge those sketches.
    """
    daily_sketches = (
        facts.dropna(subset="created_at")
        .groupBy(to_date("created_at").alias("day"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("buyers"),
            hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias("orders"),
        )
    )

    def roll_up(grain: str, *period_cols: Column) -> DataFrame:
        totals = daily_sketches.groupBy(
            *[column.alias("period_start") for column in period_cols]
        ).agg(
            zeroifnull(F.sum("lines")).alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
        return totals.select(lit(grain).alias("grain"), "*")

    period_totals = roll_up("day", col("day")).unionByName(
        roll_up("month", truncate_to_month("day"))
    )
    return period_totals.unionByName(roll_up("all"), allowMissingColumns=True)


def estimate_order_value_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order amounts for each month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        documents.filter(col("amount").isNotNull() & col("created_at").isNotNull())
        .groupBy(truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("documents"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def estimate_hot_keys(
    facts: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    min_fraction: float = 0.0075,
) -> DataFrame:
    """Return the values estimated to account for at least `min_fraction` of their column's non-null rows."""
    max_candidates = int(1 / min_fraction) + 1
    top_k = expr(f"approx_top_k(key_value, {max_candidates}, {FREQUENCY_COUNTERS})")
    return (
        facts.unpivot([], list(columns), "key_name", "key_value")
        .dropna()
        .groupBy("key_name")
        .agg(top_k.alias("frequent"), count("*").alias("total_rows"))
        .select(
            "key_name",
            inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") >= min_fraction * col("total_rows"))
    )
