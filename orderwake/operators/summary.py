"""The per-user order summary and standard warehouse reports.

Revenue is always the sum of `line_total`. `amount` is the order's stated total and repeats on every line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    isnan,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from orderwake.functions.sums import WIDE_INTEGER, integer_sum, decimal_sum
from orderwake.functions.text import format_money
from orderwake.functions.times import Clock, clock_timestamp
from orderwake.operators.ordered import nulls_last, with_row_number
from orderwake.schemas import BIGINT, DOUBLE, TEXT, TIME, build_struct
from orderwake.sources.scratch import materialize

LINE_COLUMNS = (
    "order_id",
    "user_id",
    "product_name",
    "quantity",
    "price",
    "line_total",
)
# Fact columns required by `summarize`.
SUMMARIZED_COLUMNS = ("user_id", "order_id", "quantity", "line_total", "created_at")
ORDER_TOTAL = build_struct(
    user_id=BIGINT,
    order_id=BIGINT,
    total_amount=DOUBLE,
    exact_items=WIDE_INTEGER,
    last_order_date=TIME,
)
TOP_SPENDER = build_struct(
    position=BIGINT,
    user_id=BIGINT,
    total_orders=BIGINT,
    total_amount=DOUBLE,
    amount_text=TEXT,
)


def additive_aggregates() -> list[Column]:
    """Return the summary's non-distinct aggregates, which include duplicate lines."""
    return [
        F.sum("line_total").alias("total_amount"),
        integer_sum("quantity").alias("total_items"),
        F.max("created_at").alias("last_order_date"),
    ]


def summarize(facts: DataFrame, clock: Clock) -> DataFrame:
    """Aggregate facts into one `schemas.SUMMARY` row per user. Lines with a null user id form one group.

    Spark counts distinct orders by shuffling on user and order first, which avoids skew from high-volume users.
    """
    totals = facts.groupBy("user_id").agg(
        count_distinct("order_id").alias("total_orders"), *additive_aggregates()
    )
    return totals.withColumn("computed_at", clock_timestamp(clock))


def order_totals(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts for the summary into one `ORDER_TOTAL` row per user and order id."""
    return facts.groupBy("user_id", "order_id").agg(
        F.sum("line_total").alias("total_amount"),
        decimal_sum("quantity").alias("exact_items"),
        F.max("created_at").alias("last_order_date"),
    )


def summarize_orders(orders: DataFrame, clock: Clock) -> DataFrame:
    """Compute the same result as `summarize` from `order_totals`, plus `exact_items`, which may exceed a bigint."""
    return _aggregate_user_totals(
        orders.withColumn("total_orders", isnotnull("order_id").cast("bigint")), clock
    )


def fold_into_summary(
    summary: DataFrame, counted_orders: DataFrame, new_orders: DataFrame, clock: Clock
) -> DataFrame:
    """Merge new `order_totals` into the affected users' `summary` rows and set each row's `merge_action`.

    `counted_orders` holds the user and order ids already counted in the summary. It only needs to include those
    that can appear again.
    """
    order_key = struct("user_id", "order_id").alias("order_key")
    existing_keys = counted_orders.select(order_key, lit(True).alias("seen")).distinct()
    is_new_order = col("order_id").isNotNull() & col("seen").isNull()
    increments = new_orders.select("*", order_key).join(
        existing_keys, "order_key", "left"
    )
    combined = summary.withColumn("is_old", lit(True)).unionByName(
        increments.withColumn("total_orders", is_new_order.cast("bigint")),
        allowMissingColumns=True,
    )
    return _aggregate_user_totals(
        combined,
        clock,
        when(bool_or("is_old"), "updated").otherwise("inserted").alias("merge_action"),
    )


def _aggregate_user_totals(
    partial_totals: DataFrame, clock: Clock, *extra_aggs: Column
) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("total_orders", "total_amount", "exact_items")
    ]
    totals = partial_totals.groupBy("user_id").agg(
        *sums, F.max("last_order_date").alias("last_order_date"), *extra_aggs
    )
    return totals.withColumns(
        {
            "total_items": col("exact_items").try_cast(BIGINT),
            "computed_at": clock_timestamp(clock),
        }
    )


def row_count(facts: DataFrame) -> DataFrame:
    """Count the order lines."""
    return facts.agg(count("*").alias("total_rows"))


def sample_lines(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` order lines, sorted by every selected column for a deterministic result."""
    return (
        facts.select(*LINE_COLUMNS)
        .orderBy(*map(asc_nulls_last, LINE_COLUMNS))
        .limit(limit)
    )


def preview_summary(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the summary rows with the lowest user ids."""
    return summary.orderBy(asc_nulls_last("user_id")).limit(limit)


def rank_users_by_spend(facts: DataFrame) -> DataFrame:
    """Return each user's order count, spend and rank (`position`) by descending spend. The result is materialized."""
    user_spend = facts.groupBy("user_id").agg(
        count_distinct("order_id").alias("num_orders"),
        F.sum("line_total").alias("total_spent"),
    )
    return materialize(
        with_row_number(user_spend, _descending_spend_order("total_spent"), "position")
    )


def top_spenders(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` users by total amount, with their rank and the amount formatted as currency."""
    sort_keys = _descending_spend_order("total_amount")
    output_cols = ["user_id", "total_orders", "total_amount"]
    user_struct = struct(struct(*sort_keys).alias("rank"), *output_cols)
    ranking = (
        summary.orderBy(*sort_keys)
        .limit(limit)
        .agg(sort_array(collect_list(user_struct)).alias("users"))
    )
    return ranking.select(posexplode("users").alias("place", "user")).select(
        (col("place") + 1).cast("bigint").alias("position"),
        *[f"user.{name}" for name in output_cols],
        format_money(col("user.total_amount")).alias("amount_text"),
    )


def _descending_spend_order(amount_col: str) -> list[Column]:
    # Round to cents so that floating-point summation order cannot affect tie-breaking.
    return [~isnan(amount_col), *nulls_last(-F.round(amount_col, 2), col("user_id"))]
