"""Queries that derive order state and history from the topic's inserts, updates and deletes."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_values

from orderwake.functions.arrays import array_sum
from orderwake.operators import history
from orderwake.operators.items import current_items
from orderwake.operators.state import apply_to_replica, as_replica, get_current_orders
from orderwake.plans.maintenance import save_snapshot
from orderwake.plans.merging import merge_into_facts, merge_into_replica
from orderwake.queries.common import CLOCK, new_loaded_warehouse, new_warehouse
from orderwake.schemas import ORDER_FIELDS
from orderwake.sources.dataset import read_table, stream_table
from orderwake.sources.scratch import create_scratch_folder
from orderwake.streaming.orders import enrich_job, payment_deadline_job
from orderwake.streaming.sync import warehouse_sync_job

LOOK_BACK_TO = datetime(2024, 1, 15, tzinfo=timezone.utc)


def current_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current state of each non-deleted order using only topic messages."""
    return get_current_orders(read_table(spark, data_dir, "topic_messages"))


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current line items of each non-deleted order using only topic messages."""
    return current_items(read_table(spark, data_dir, "topic_messages"))


def merge_changes_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's changes into a stored replica of the collection, and return the replica."""
    messages, snapshot = _read_messages_and_dump(spark, data_dir)
    return _flatten_replica(
        merge_into_replica(create_scratch_folder(spark), snapshot, messages)
    )


def order_state_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = LOOK_BACK_TO
) -> DataFrame:
    """Reconstruct the collection as of `instant` from its initial snapshot and the topic's changes."""
    messages, snapshot = _read_messages_and_dump(spark, data_dir)
    return _flatten_replica(apply_to_replica(as_replica(snapshot), messages, instant))


def merge_changes_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's inserts, updates and deletes into the fact table, and return the table."""
    warehouse = new_loaded_warehouse(spark, data_dir)
    merge_into_facts(
        warehouse.fact, read_table(spark, data_dir, "topic_messages"), CLOCK
    )
    return warehouse.table("orders_fact")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each order's status history as validity intervals (SCD Type 2), and return the table."""
    return save_snapshot(
        history.status_periods(read_table(spark, data_dir, "topic_messages")),
        create_scratch_folder(spark),
    )


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration statistics for each order status transition."""
    return history.transition_times(read_table(spark, data_dir, "topic_messages"))


def before_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with before and after images of the order's status and amount."""
    return history.build_change_images(*_read_messages_and_dump(spark, data_dir))


def change_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that indicate missing events, such as an update to a nonexistent order."""
    return history.find_sequence_anomalies(*_read_messages_and_dump(spark, data_dir))


def orders_by_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total amount per status at the end of each day."""
    return history.daily_status_totals(*_read_messages_and_dump(spark, data_dir))


def stream_payment_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to track whether each new order was paid within 24 hours."""
    return payment_deadline_job(
        stream_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    ).catch_up()


def stream_enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming updates and deletes with order and user fields from the order store."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return enrich_job(
        messages,
        read_table(spark, data_dir, "order_store"),
        create_scratch_folder(spark),
    ).catch_up()


def stream_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the collection snapshot, keep it in sync with the topic, and return its summary."""
    messages = stream_table(spark, data_dir, "topic_messages")
    snapshot = read_table(spark, data_dir, "order_store")
    return (
        warehouse_sync_job(messages, snapshot, new_warehouse(spark), CLOCK)
        .catch_up()
        .drop("computed_at")
    )


def _flatten_replica(replica: DataFrame) -> DataFrame:
    total_quantity = array_sum(map_values("order_items")["quantity"]).alias(
        "total_quantity"
    )
    return replica.select("mongodb_id", *ORDER_FIELDS, total_quantity, "merge_action")


def _read_messages_and_dump(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "topic_messages"), read_table(
        spark, data_dir, "order_store"
    )
