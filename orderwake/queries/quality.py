"""Data quality checks for the collection and the fact table."""

from pyspark.sql import DataFrame, SparkSession

from orderwake.operators import quality
from orderwake.sources.dataset import read_table


def store_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the collection with the fact table at the order level."""
    return quality.reconcile(
        read_table(spark, data_dir, "order_store"),
        read_table(spark, data_dir, "landed_facts"),
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount differs from the sum of their line totals."""
    return quality.find_amount_mismatches(read_table(spark, data_dir, "order_store"))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs shared by multiple documents, classified as resubmissions or conflicts."""
    return quality.find_duplicate_order_ids(read_table(spark, data_dir, "order_store"))


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and suspect values in each fact column."""
    return quality.profile(read_table(spark, data_dir, "landed_facts"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced above ten times or below one tenth of their product's median price."""
    return quality.find_price_outliers(read_table(spark, data_dir, "landed_facts"))
