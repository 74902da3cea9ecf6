"""Queries that inspect the contents and data quality of the CDC topic."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from orderwake.functions.arrays import array_sum
from orderwake.functions.json_values import as_bigint
from orderwake.functions.text import join_with_commas, join_sorted_keys
from orderwake.operators import topic_health
from orderwake.operators.envelopes import (
    RAW_ORDER_SCHEMA,
    UPDATE_MEMBERS,
    flatten_envelopes,
    order_fields,
    parse_envelopes,
)
from orderwake.operators.events import count_event_deliveries
from orderwake.plans.maintenance import compact_topic, save_snapshot
from orderwake.schemas import EMPTY_SCHEMA, ORDER_FIELDS, TEXT
from orderwake.session import configure
from orderwake.sources.dataset import read_table, stream_table, get_table_path
from orderwake.sources.scratch import create_scratch_folder
from orderwake.sources.topics import FolderTopic
from orderwake.streaming.job import append_job
from orderwake.streaming.monitoring import flow_counters_job

COMPACT_BEFORE = datetime(2024, 1, 15, tzinfo=timezone.utc)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset and archive its messages unchanged."""
    return append_job(
        _open_topic(spark, data_dir).stream().drop("key"), create_scratch_folder(spark)
    ).catch_up()


def envelope_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each envelope into its header fields, a `has_data` flag, and its updated and removed keys."""
    messages = read_table(spark, data_dir, "topic_messages")
    return parse_envelopes(
        messages, database=TEXT, collection=TEXT, data=EMPTY_SCHEMA, **UPDATE_MEMBERS
    ).select(
        "msg_offset",
        "operation",
        "cdc_timestamp",
        "database",
        "collection",
        "document_key",
        col("data").isNotNull().alias("has_data"),
        join_sorted_keys(col("updated_fields")).alias("updated_keys"),
        join_with_commas(col("removed_fields")).alias("removed_keys"),
    )


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into one row of typed columns."""
    return flatten_envelopes(read_table(spark, data_dir, "topic_messages"))


def change_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered, human-readable summary of each change event."""
    return topic_health.build_change_digests(
        read_table(spark, data_dir, "topic_messages")
    )


def dedupe_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate change events, adding a deterministic event ID and a delivery count."""
    return count_event_deliveries(read_table(spark, data_dir, "topic_messages"))


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that would be dropped or lose values to a dead-letter table and return it."""
    dead_letters = topic_health.find_dead_letters(
        read_table(spark, data_dir, "topic_messages")
    )
    return save_snapshot(dead_letters, create_scratch_folder(spark))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived out of CDC timestamp order by more than one batch interval."""
    return topic_health.find_late_messages(
        read_table(spark, data_dir, "topic_messages")
    )


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often updates set, null or remove each field. An insert-only warehouse misses these changes."""
    return topic_health.count_field_changes(
        read_table(spark, data_dir, "topic_messages")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field paths and types in inserted orders, flagging those the fixed schema drops or nulls."""
    return topic_health.detect_schema_drift(
        read_table(spark, data_dir, "topic_messages")
    )


def stream_flow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of messages, operations, bytes, fact rows and non-empty batches in a streaming job."""
    return flow_counters_job(
        stream_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    ).catch_up()


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change events and non-empty batches across the whole topic."""
    event_count = F.sum(col("messages") - col("others"))
    daily_counts = stream_flow_counters(spark, data_dir)
    return daily_counts.agg(
        event_count.alias("events"), F.sum("batches").alias("batches")
    ).fillna(0)


def topic_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPACT_BEFORE
) -> DataFrame:
    """Compact each document's events before `cutoff` into one and return the saved messages with order fields."""
    order_snapshot = read_table(spark, data_dir, "order_store")
    topic = compact_topic(
        _open_topic(spark, data_dir),
        order_snapshot,
        cutoff,
        create_scratch_folder(spark),
    )
    total_quantity = array_sum(transform("data.items.quantity", as_bigint)).alias(
        "total_quantity"
    )
    header_columns = "msg_offset", "operation", "document_key", "cdc_timestamp"
    envelopes = parse_envelopes(topic.read(), data=RAW_ORDER_SCHEMA)
    return envelopes.select(
        *header_columns, *order_fields(*ORDER_FIELDS), total_quantity, "payload"
    )


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(configure(spark), get_table_path(data_dir, "topic_messages"))
