"""Revenue and product reports from the fact table.

Window functions run over daily aggregates, so their size is bounded by the number of days, not order lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from orderwake.functions.sums import integer_sum
from orderwake.functions.times import truncate_to_month


def revenue_by_day(facts: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue for each day with sales, plus rolling 7-day and cumulative revenue."""
    daily_sales = (
        facts.dropna(subset="created_at")
        .groupBy(to_date("created_at").alias("day"))
        .agg(
            count_distinct("order_id").alias("num_orders"),
            count_distinct("user_id").alias("buyers"),
            zeroifnull(F.sum("line_total")).alias("revenue"),
        )
    )
    date_window = Window.orderBy(unix_date("day"))
    return daily_sales.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
        }
    )


def monthly_best_sellers(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top `limit` products by revenue, with their rank in `position`."""
    monthly_sales = (
        facts.dropna(subset=["product_id", "created_at"])
        .groupBy(truncate_to_month("created_at").alias("month"), "product_id")
        .agg(
            zeroifnull(F.sum("line_total")).alias("revenue"),
            integer_sum(zeroifnull("quantity")).alias("units"),
            count_distinct("order_id").alias("num_orders"),
        )
    )
    revenue_rank = row_number().over(
        Window.partitionBy("month").orderBy(F.round("revenue", 2).desc(), "product_id")
    )
    top_products = monthly_sales.withColumn("position", revenue_rank).filter(
        col("position") <= limit
    )
    return top_products.select(
        "month", col("position").cast("bigint"), *monthly_sales.columns[1:]
    )


def products(facts: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product id, using its most frequent name."""
    name_stats = (
        facts.dropna(subset="product_id")
        .groupBy("product_id", "product_name")
        .agg(
            count("*").alias("lines"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min("created_at").alias("first_sold"),
            F.max("created_at").alias("last_sold"),
        )
    )
    name_sort_key = when(
        col("product_name").isNotNull(), struct(-col("lines"), "product_name")
    )
    return name_stats.groupBy("product_id").agg(
        F.min(name_sort_key)["product_name"].alias("product_name"),
        count("product_name").alias("name_count"),
        F.sum("lines").alias("line_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )


def price_periods(facts: DataFrame) -> DataFrame:
    """Build a price history with one row per period in which a product's most frequent daily price was unchanged."""
    daily_prices = (
        facts.filter(col("price").isNotNull())
        .dropna(subset=["product_id", "created_at"])
        .groupBy("product_id", to_date("created_at").alias("day"), "price")
        .agg(count("*").alias("lines"))
        .groupBy("product_id", "day")
        .agg(F.max(struct("lines", "price"))["price"].alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    price_changed = ~col("price").eqNullSafe(lag("price").over(product_window))
    periods = (
        daily_prices.withColumn("period", count_if(price_changed).over(product_window))
        .groupBy("product_id", "period", "price")
        .agg(F.min("day").alias("valid_from"), count("*").alias("selling_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("period")
    )
    return periods.select(
        "product_id", "valid_from", valid_to.alias("valid_to"), "price", "selling_days"
    )
