"""Queries for the warehouse catalog, summary table, standard reports and maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderwake.functions import text
from orderwake.operators import summary
from orderwake.plans import maintenance
from orderwake.plans.reports import run_report
from orderwake.plans.summaries import merge_into_summary, refresh_summary
from orderwake.queries.common import CLOCK, new_loaded_warehouse
from orderwake.schemas import DOUBLE, FACT, TEXT, build_struct
from orderwake.sources.dataset import read_table, get_table_path
from orderwake.sources.exports import read_lines
from orderwake.sources.scratch import create_scratch_folder
from orderwake.sources.warehouse import Warehouse

NEW_ORDER_FIELDS = build_struct(currency=TEXT, channel=TEXT)
NEW_ITEM_FIELDS = build_struct(discount=DOUBLE)

REVENUE_BY_STATUS_AND_BUYER = """
SELECT f.status,
       CASE WHEN f.user_id IS NULL THEN 'unknown'
            WHEN s.total_orders >= 2 THEN 'repeat'
            ELSE 'single' END AS buyer_kind,
       count(*) AS line_count,
       count(DISTINCT f.order_id) AS num_orders,
       sum(f.line_total) AS revenue
FROM orders_fact f LEFT JOIN orders_summary s ON f.user_id = s.user_id
GROUP BY ALL
"""


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the landed facts and describe its only table."""
    return new_loaded_warehouse(spark, data_dir).describe_tables()


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse tables after building the summary."""
    return run_report(_new_summarized_warehouse(spark, data_dir), "list_tables")


def create_and_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse with its summary, rerun the setup, and describe the tables in its catalog."""
    existing = _new_summarized_warehouse(spark, data_dir)
    return Warehouse(
        spark,
        existing.path,
        existing.database,
        get_table_path(data_dir, "landed_facts"),
    ).describe_tables()


def orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order count, total amount, total items and last order date, by descending amount."""
    user_summary = summary.summarize(read_table(spark, data_dir, "landed_facts"), CLOCK)
    return user_summary.orderBy(desc("total_amount"), "user_id")


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the summary table and return it."""
    return refresh_summary(new_loaded_warehouse(spark, data_dir), CLOCK)


def summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new orders from the topic into the summary table and return it with each row's merge action."""
    messages = read_table(spark, data_dir, "topic_messages")
    return merge_into_summary(
        _new_summarized_warehouse(spark, data_dir), messages, CLOCK
    ).drop("computed_at")


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fact rows."""
    return summary.row_count(read_table(spark, data_dir, "landed_facts"))


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten order lines."""
    return summary.sample_lines(read_table(spark, data_dir, "landed_facts"))


def orders_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each user's order count and total spend, by descending spend."""
    return run_report(
        new_loaded_warehouse(spark, data_dir),
        "orders_by_user",
        f"{create_scratch_folder(spark)}/report",
    )


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of the summary table."""
    return run_report(_new_summarized_warehouse(spark, data_dir), "summary_preview")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total amount."""
    return summary.top_spenders(
        summary.summarize(read_table(spark, data_dir, "landed_facts"), CLOCK)
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order line's price and total as they appear in reports."""
    money_columns = [
        text.format_money(col(name)).alias(f"{name}_text")
        for name in ("price", "line_total")
    ]
    return read_table(spark, data_dir, "landed_facts").select(
        "order_id", "product_id", *money_columns
    )


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ad hoc SQL on the fact and summary tables to compute revenue by status and buyer type."""
    return _new_summarized_warehouse(spark, data_dir).sql(REVENUE_BY_STATUS_AND_BUYER)


def result_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order lines as TSV and return the exported lines."""
    output_path = f"{create_scratch_folder(spark)}/report"
    run_report(new_loaded_warehouse(spark, data_dir), "order_lines", output_path)
    return read_lines(spark, output_path)


def dedupe_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered orders in the fact table and return the table."""
    warehouse = new_loaded_warehouse(spark, data_dir)
    maintenance.remove_repeated_deliveries(warehouse.fact)
    return warehouse.table("orders_fact")


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table with missing orders from the order store and return the new rows."""
    order_snapshot = read_table(spark, data_dir, "order_store")
    return maintenance.backfill(
        new_loaded_warehouse(spark, data_dir).fact, order_snapshot, CLOCK
    ).select(*FACT.names)


def evolve_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add currency, channel and discount to the fact table, append the topic's orders, and return old and new rows."""
    warehouse = new_loaded_warehouse(spark, data_dir)
    messages = read_table(spark, data_dir, "topic_messages")
    maintenance.evolve(
        warehouse.fact, messages, NEW_ORDER_FIELDS, NEW_ITEM_FIELDS, CLOCK
    )
    columns = [
        "mongodb_id",
        "order_id",
        "product_id",
        "line_total",
        *NEW_ORDER_FIELDS.names,
        *NEW_ITEM_FIELDS.names,
    ]
    return warehouse.table("orders_fact").select(*columns)


def compact_fact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed facts into a few large files per order date and return partition statistics."""
    return maintenance.compact_by_date(
        read_table(spark, data_dir, "landed_facts"), create_scratch_folder(spark)
    )


def _new_summarized_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = new_loaded_warehouse(spark, data_dir)
    refresh_summary(warehouse, CLOCK)
    return warehouse
