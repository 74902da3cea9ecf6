"""Sales, product and customer analytics on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from orderwake.operators import customers, sales, sketches
from orderwake.operators.baskets import Baskets
from orderwake.queries.common import CLOCK
from orderwake.sources.dataset import read_table


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, buyers and revenue, with rolling seven-day and cumulative revenue."""
    return sales.revenue_by_day(read_table(spark, data_dir, "landed_facts"))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month."""
    return sales.monthly_best_sellers(read_table(spark, data_dir, "landed_facts"))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from order lines, with one row per product."""
    return sales.products(read_table(spark, data_dir, "landed_facts"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's prices and their validity periods from its order lines."""
    return sales.price_periods(read_table(spark, data_dir, "landed_facts"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return Baskets(read_table(spark, data_dir, "landed_facts")).lifts()


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products ordered together."""
    return Baskets(read_table(spark, data_dir, "landed_facts")).frequent_sets()


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of strong co-purchase links."""
    return Baskets(read_table(spark, data_dir, "landed_facts")).families()


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for user cohorts defined by first purchase month."""
    return customers.cohort_retention(read_table(spark, data_dir, "landed_facts"))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        read_table(spark, data_dir, "landed_facts"), CLOCK.date()
    )


def net_spend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spend, broken down by the current state of the source orders."""
    return customers.net_spend(
        read_table(spark, data_dir, "landed_facts"),
        read_table(spark, data_dir, "order_store"),
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and order counts per day, per month and overall."""
    return sketches.estimate_distinct_buyers(
        read_table(spark, data_dir, "landed_facts")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value for each month."""
    return sketches.estimate_order_value_quantiles(
        read_table(spark, data_dir, "order_store")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users and products account for a disproportionate share of fact rows."""
    return sketches.estimate_hot_keys(read_table(spark, data_dir, "landed_facts"))
