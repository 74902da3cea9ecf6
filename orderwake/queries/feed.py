"""Queries that capture raw change feed records and publish them to the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sort_array, when

from orderwake.functions.text import join_with_commas
from orderwake.operators import capture
from orderwake.operators.envelopes import parse_envelopes
from orderwake.operators.foreign import map_foreign_changes
from orderwake.plans.deployment import Deployment
from orderwake.plans.maintenance import save_snapshot
from orderwake.queries.common import CLOCK, generate_database_name
from orderwake.schemas import BIGINT
from orderwake.sources.dataset import read_table, stream_table
from orderwake.sources.scratch import create_scratch_folder
from orderwake.sources.topics import FolderTopic
from orderwake.streaming.capture import capture_job
from orderwake.streaming.job import append_job
from orderwake.streaming.orders import order_state_job

ORDERS = capture.Namespace()


def change_feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return all records for the order collection, regardless of operation."""
    records = stream_table(spark, data_dir, "change_feed").filter(ORDERS.holds_change())
    return append_job(
        records.select(*_record_header()), create_scratch_folder(spark)
    ).catch_up()


def change_op_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the change feed to inserts, updates and deletes on the order collection."""
    return capture.filter_changes(
        read_table(spark, data_dir, "change_feed"), ORDERS
    ).select(*_record_header())


def normalize_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the change feed with Extended JSON IDs and dates converted to strings, and return each conversion."""
    changes = read_table(spark, data_dir, "change_feed").distinct()
    save_snapshot(capture.normalize_changes(changes), create_scratch_folder(spark))
    return capture.extract_tagged_values(changes)


def envelope_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields common to all envelopes."""
    return _build_envelopes(spark, data_dir).drop(*capture.envelope_body())


def envelope_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized document from each insert envelope."""
    return (
        _build_envelopes(spark, data_dir)
        .filter(col("operation") == "insert")
        .select("seq", "document_key", "data")
    )


def envelope_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated and removed fields from each update envelope."""
    updates = _build_envelopes(spark, data_dir).filter(col("operation") == "update")
    return updates.select("seq", "document_key", "updated_fields", "removed_fields")


def envelope_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tombstone (document key and null document) for each delete."""
    return (
        _build_envelopes(spark, data_dir)
        .filter(col("operation") == "delete")
        .select("seq", "document_key", "data")
    )


def envelope_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each captured change to JSON and return the payload with its size in UTF-8 bytes."""
    messages = capture.capture(
        read_table(spark, data_dir, "change_feed"), ORDERS, CLOCK
    )
    return messages.select(
        "seq", "payload", octet_length("payload").cast("bigint").alias("size_bytes")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured changes to a topic and return the message keys and payloads."""
    return parse_envelopes(_publish_changes(spark, data_dir), seq=BIGINT).select(
        "seq", "key", "payload"
    )


def stream_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured changes to a topic and return each message with its parsed fields."""
    return capture.parse_published_messages(_publish_changes(spark, data_dir))


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's latest state from the change feed, handling duplicate and out-of-order events."""
    return order_state_job(
        stream_table(spark, data_dir, "change_feed"),
        create_scratch_folder(spark),
        ORDERS,
    ).catch_up()


def stream_changes_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed through the topic, landing folder and warehouse, and return the summary."""
    changes = stream_table(spark, data_dir, "change_feed")
    return Deployment(
        spark, create_scratch_folder(spark), generate_database_name(), clock=CLOCK
    ).catch_up(changes)


def foreign_changes_to_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map CDC records from other databases to envelopes, quarantining records that cannot be mapped."""
    envelopes, rejected = map_foreign_changes(
        read_table(spark, data_dir, "foreign_changes")
    )
    save_snapshot(rejected, create_scratch_folder(spark))
    is_update = col("operation") == "update"
    return envelopes.select(
        "record_id",
        "operation",
        "cdc_timestamp",
        col("database").alias("db_name"),
        col("collection").alias("coll_name"),
        "document_key",
        when(is_update, join_with_commas(sort_array("updated_keys"))).alias(
            "updated_keys"
        ),
        when(is_update, join_with_commas(col("removed_fields"))).alias("removed_keys"),
        "envelope",
    )


def _publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = stream_table(spark, data_dir, "change_feed")
    folder = create_scratch_folder(spark)
    return capture_job(
        changes, FolderTopic(spark, f"{folder}/topic"), folder, ORDERS, CLOCK
    ).catch_up()


def _record_header() -> list[Column | str]:
    return [
        "seq",
        "committed_at",
        "operation_type",
        col("document_key._id").alias("document_key"),
    ]


def _build_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = capture.filter_changes(read_table(spark, data_dir, "change_feed"), ORDERS)
    return capture.build_envelope_columns(
        capture.normalize_changes(changes), CLOCK
    ).withColumns(capture.envelope_body())
