"""ML model queries. Predictive models train on data up to a cutoff date, holding out later data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderwake.models.cancellation import cancellation_risk
from orderwake.models.demand import forecast_demand
from orderwake.models.recommendations import recommend_products
from orderwake.models.repeat_purchase import predict_repeat_purchase
from orderwake.models.segments import segment_users
from orderwake.models.unusual_orders import rank_unusual_orders
from orderwake.sources.dataset import read_table

QUARTER_START = date(2023, 10, 1)
QUARTER_END = date(2024, 1, 1)
FORECAST_START = date(2023, 12, 4)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products that each user has not yet purchased."""
    return recommend_products(
        read_table(spark, data_dir, "landed_facts"), QUARTER_START
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by their orders, spend and items."""
    return segment_users(read_table(spark, data_dir, "landed_facts"))


def order_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order from `QUARTER_START` onward."""
    return cancellation_risk(read_table(spark, data_dir, "order_store"), QUARTER_START)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing user's probability of ordering again in the holdout quarter."""
    return predict_repeat_purchase(
        read_table(spark, data_dir, "landed_facts"), QUARTER_START, QUARTER_END
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product over a four-week horizon."""
    return forecast_demand(read_table(spark, data_dir, "landed_facts"), FORECAST_START)


def unusual_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are anomalous for their user or products, most anomalous first."""
    return rank_unusual_orders(read_table(spark, data_dir, "order_store"))
