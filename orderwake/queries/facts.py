"""Queries that transform the topic's inserts into fact rows and streaming sales metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderwake.functions.json_values import as_text
from orderwake.operators import batches, facts
from orderwake.operators.envelopes import (
    RAW_ORDER_SCHEMA,
    order_fields,
    filter_by_operation,
)
from orderwake.queries.common import CLOCK
from orderwake.schemas import ORDER_TIMES
from orderwake.sources.dataset import read_table, stream_table
from orderwake.sources.landing import LandingFolder
from orderwake.sources.scratch import create_scratch_folder
from orderwake.sources.tables import Table
from orderwake.streaming import sales
from orderwake.streaming.facts import deduplicated_fact_job, fact_job


def insert_only_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that feed the fact table: those whose operation is exactly `insert`."""
    return _read_inserts(spark, data_dir).select(
        "msg_offset", "document_key", *order_fields("order_id")
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamps of each inserted order."""
    raw_timestamps = [
        as_text(col("data")[name]).alias(f"{name}_text") for name in ORDER_TIMES
    ]
    return _read_inserts(spark, data_dir).select(
        "msg_offset", *raw_timestamps, *order_fields(*ORDER_TIMES)
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each insert into one row per item, with the order fields and message offset."""
    return facts.order_lines(_read_inserts(spark, data_dir))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inserted item's quantity, price and line total (quantity * price)."""
    return explode_items(spark, data_dir).select(
        "msg_offset", "quantity", "price", facts.line_total()
    )


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's fact rows in a single batch."""
    return facts.facts_from_messages(
        read_table(spark, data_dir, "topic_messages"), CLOCK
    )


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order creation time and processing time of each fact row."""
    return fact_projection(spark, data_dir).select(
        "mongodb_id", "created_at", "processed_at"
    )


def parquet_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's fact rows to a landing folder as one batch of Parquet files and read them back."""
    landing = LandingFolder(spark, create_scratch_folder(spark))
    landing.land(fact_projection(spark, data_dir), batch_id=0)
    return landing.read()


def stream_orders_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's inserts into fact files and return the written rows."""
    return fact_job(
        stream_table(spark, data_dir, "topic_messages"),
        create_scratch_folder(spark),
        CLOCK,
    ).catch_up()


def stream_batch_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into fact files and return the metrics recorded by a hook for each written batch."""
    metrics_table = Table(spark, create_scratch_folder(spark), batches.METRICS_SCHEMA)

    def save_metrics(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table.append(batch_df.agg(*batches.metric_aggregates()), str(batch_id))

    fact_job(
        stream_table(spark, data_dir, "topic_messages"),
        create_scratch_folder(spark),
        CLOCK,
        save_metrics,
    ).catch_up()
    return metrics_table.read()


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into fact files, then restart from the checkpoint. Each row is written exactly once."""
    output_dir = create_scratch_folder(spark)
    fact_job(
        stream_table(spark, data_dir, "topic_messages"), output_dir, CLOCK
    ).catch_up()
    return fact_job(
        stream_table(spark, data_dir, "topic_messages"), output_dir, CLOCK
    ).catch_up()


def stream_dedupe_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's inserts into fact files, deduplicating redelivered messages."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return deduplicated_fact_job(
        messages, create_scratch_folder(spark), CLOCK
    ).catch_up()


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user summary incrementally from the order stream."""
    return sales.user_summary_job(
        stream_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    ).catch_up()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue from the order stream in hourly event-time windows."""
    return sales.hourly_revenue_job(
        stream_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    ).catch_up()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's purchase sessions incrementally from the order stream."""
    return sales.user_sessions_job(
        stream_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    ).catch_up()


def _read_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_operation(
        read_table(spark, data_dir, "topic_messages"), "insert", data=RAW_ORDER_SCHEMA
    )
