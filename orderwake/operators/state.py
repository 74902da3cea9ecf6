"""Apply CDC events to rebuild current order state, update a collection replica, or update the fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

from orderwake.functions.json_values import raw_type, cast_raw_value
from orderwake.operators import items
from orderwake.operators.envelopes import (
    UPDATE_MEMBERS,
    parse_envelopes,
    filter_valid_envelopes,
)
from orderwake.operators.events import (
    EVENT_ORDER,
    build_change_events,
    deduplicate_deliveries,
    field_write,
    is_live,
    latest_write,
    latest_writes,
    apply_write,
    written_values,
)
from orderwake.operators.facts import line_total
from orderwake.operators.skew import lookup_join
from orderwake.schemas import ITEM, ORDER, ORDER_FIELDS, select_fields, build_struct
from orderwake.sources.scratch import materialize


def get_current_orders(messages: DataFrame) -> DataFrame:
    """Replay all events and return each live order with its update count since the last insert and last change time."""
    events = materialize(build_change_events(messages, ORDER_FIELDS))
    sort_key = struct(*EVENT_ORDER)
    latest_lifecycle_events = (
        events.filter(col("operation") != "update")
        .groupBy("document_key")
        .agg(F.max(sort_key).alias("began"))
    )
    return (
        lookup_join(events, latest_lifecycle_events, "document_key")
        .filter(sort_key >= col("began"))
        .groupBy("document_key")
        .agg(
            *latest_writes(ORDER_FIELDS),
            count_if(col("operation") == "update").alias("update_count"),
            F.max("cdc_timestamp").alias("changed_at"),
        )
        .filter(is_live())
        .select(
            "document_key", *written_values(ORDER_FIELDS), "update_count", "changed_at"
        )
    )


def as_replica(documents: DataFrame) -> DataFrame:
    """Convert a collection snapshot to the `schemas.REPLICA` schema."""
    return documents.select(
        "mongodb_id",
        *ORDER_FIELDS,
        items.index_by_position(col("order_items")).alias("order_items"),
        lit("unchanged").alias("merge_action"),
    )


def replica_events(messages: DataFrame, until: datetime | None = None) -> DataFrame:
    """Build events with their `event_id` and replica writes, optionally up to the capture time `until`."""
    return build_change_events(
        messages, ORDER_FIELDS, until, with_id=True, **items.envelope_item_changes()
    )


def apply_to_replica(
    replica: DataFrame, messages: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Merge events into the replica, optionally up to the capture time `until`, and set each row's `merge_action`."""
    return apply_replica_events(replica, materialize(replica_events(messages, until)))


def apply_replica_events(replica: DataFrame, events: DataFrame) -> DataFrame:
    """Merge the materialized output of `replica_events` into the replica."""
    net_changes = materialize(
        events.groupBy("document_key")
        .agg(
            *latest_writes(ORDER_FIELDS),
            (count("list_step") > 0).alias("list_replaced"),
        )
        .join(items.build_item_patches(events), "document_key", "left")
    )
    base_items = when(~col("_net.list_replaced").eqNullSafe(True), col("order_items"))
    updated = _apply_order_updates(replica, net_changes).withColumns(
        {
            "order_items": items.apply_item_patch(base_items, col("_net.item_patch")),
            "merge_action": when(col("_net").isNull(), "unchanged").otherwise(
                "updated"
            ),
        }
    )
    new_items = items.apply_item_patch(lit(None), col("item_patch")).alias(
        "order_items"
    )
    inserted = _get_inserted_documents(
        net_changes, new_items, lit("inserted").alias("merge_action")
    )
    return updated.drop("_net").unionByName(inserted)


def build_fact_events(
    messages: DataFrame, order_extras: StructType, item_extras: StructType
) -> DataFrame:
    """Build events with their `event_id` and field writes. For inserts, `content` holds the items and extra fields."""
    content_schema = build_struct(
        order_extras, items=ArrayType(build_struct(ITEM, item_extras))
    )
    envelopes = parse_envelopes(
        messages,
        data=raw_type(build_struct(select_fields(ORDER, ORDER_FIELDS), content_schema)),
        **UPDATE_MEMBERS,
    )
    insert_content = when(
        col("operation") == "insert", cast_raw_value(col("data"), content_schema)
    ).alias("content")
    events = deduplicate_deliveries(
        filter_valid_envelopes(envelopes),
        *map(field_write, ORDER_FIELDS),
        insert_content,
    )
    return events.drop("deliveries", "last_offset")


def apply_fact_events(
    facts: DataFrame, events: DataFrame, order_extras: StructType
) -> DataFrame:
    """Merge the output of `build_fact_events` into the fact rows.

    Inserted rows take `processed_at` from `seen_at`, the time the insert was first seen. Item-level changes are
    ignored because fact rows have no array index.
    """
    insert_payload = when(col("operation") == "insert", struct("content", "seen_at"))
    write_aggs = *latest_writes(ORDER_FIELDS), latest_write(insert_payload).alias(
        "last"
    )
    net_changes = materialize(events.groupBy("document_key").agg(*write_aggs))
    updated = _apply_order_updates(facts, net_changes.drop("last")).drop("_net")
    extra_cols = [col("last.content")[name].alias(name) for name in order_extras.names]
    processed_at = col("last.seen_at").alias("processed_at")
    inserted = _get_inserted_documents(
        net_changes, *extra_cols, processed_at, inline("last.content.items")
    )
    return updated.unionByName(
        inserted.select("*", line_total()), allowMissingColumns=True
    )


def _apply_order_updates(target: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply order field updates to `target`, dropping the rows of documents with an insert or delete event.

    `net_changes` holds the net effect of each document's events, so the large table is joined only once. The
    result keeps those changes in the `_net` column.
    """
    keyed_changes = net_changes.select(
        col("document_key").alias("mongodb_id"),
        struct(*net_changes.columns[1:]).alias("_net"),
    )
    retained_rows = target.join(keyed_changes, "mongodb_id", "left").filter(
        col("_net.lifecycle").isNull()
    )
    return retained_rows.withColumns(
        {name: apply_write(col(name), col("_net")[name]) for name in ORDER_FIELDS}
    )


def _get_inserted_documents(net_changes: DataFrame, *extra_cols: Column) -> DataFrame:
    return net_changes.filter(is_live()).select(
        col("document_key").alias("mongodb_id"),
        *written_values(ORDER_FIELDS),
        *extra_cols,
    )
