"""Change events: the topic's valid messages, deduplicated across redeliveries.

An event is represented by its *writes*. Each order field holds a struct with the new, nullable `value`,
or null if the event does not touch the field. An insert writes every field and a delete nulls every field, so a
live document's fields follow last-write-wins semantics. This reduces event replay to an aggregation.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_prepend,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    max_by,
    struct,
    transform,
    when,
)

from orderwake.functions.json_values import cast_raw_value
from orderwake.functions.times import clock_timestamp
from orderwake.operators.envelopes import (
    PATHS_TYPE,
    UPDATE_MEMBERS,
    event_id,
    parse_envelopes,
    raw_order_schema,
    filter_valid_envelopes,
)
from orderwake.schemas import OPERATIONS, ORDER

# Events are applied in capture time order, with ties broken by the offset of their first delivery.
EVENT_ORDER = ("cdc_timestamp", "msg_offset")


def written(value: Column) -> Column:
    """Wrap `value` in a write struct."""
    return struct(value.alias("value"))


def apply_write(current_value: Column, write: Column) -> Column:
    """Return the written value, or `current_value` if there is no write."""
    return when(write.isNull(), current_value).otherwise(write["value"])


def field_write(name: str) -> Column:
    """Return a parsed envelope's write to a top-level order field. A removal takes precedence over a new value."""
    operation = col("operation")
    data_type = ORDER[name].dataType
    updated_value = col("updated_fields")[name]
    return (
        when(
            operation == "insert", written(cast_raw_value(col("data")[name], data_type))
        )
        .when(
            (operation == "delete") | array_contains("removed_fields", name),
            written(lit(None).cast(data_type)),
        )
        .when(
            updated_value.isNotNull(), written(cast_raw_value(updated_value, data_type))
        )
        .alias(name)
    )


def lifecycle_write() -> Column:
    """Return an event's write to the document's lifecycle state: `insert`, `delete`, or null for an update."""
    return when(col("operation") != "update", written(col("operation")))


def with_sort_key(write: Column, order_by: Sequence[str] = EVENT_ORDER) -> Column:
    """Prefix a write with its event's sort key, so the maximum is the latest write."""
    return when(write.isNotNull(), struct(*order_by, write["value"].alias("value")))


def build_change_events(
    messages: DataFrame,
    fields: Sequence[str] = (),
    until: datetime | None = None,
    with_id: bool = False,
    **item_columns: Column,
) -> DataFrame:
    """Return one row per event with its writes to the order `fields`, optionally up to capture time `until` (inclusive).

    `item_columns` adds columns computed from the parsed envelope, including its raw items. Only the
    requested columns are shuffled, never the payloads.
    """
    if item_columns:
        members = {"data": raw_order_schema(*fields, "items"), **UPDATE_MEMBERS}
    else:
        members = {
            "data": raw_order_schema(*fields),
            "updated_fields": raw_order_schema(*fields),
            "removed_fields": PATHS_TYPE,
        }
    deliveries = filter_valid_envelopes(parse_envelopes(messages, **members))
    if until is not None:
        deliveries = deliveries.filter(col("cdc_timestamp") <= clock_timestamp(until))
    extra_columns = [
        *map(field_write, fields),
        *[column.alias(name) for name, column in item_columns.items()],
    ]
    events = deduplicate_deliveries(deliveries, *extra_columns).drop(
        "deliveries", "last_offset"
    )
    return events if with_id else events.drop("event_id")


def deduplicate_deliveries(envelopes: DataFrame, *extra_columns: Column) -> DataFrame:
    """Deduplicate valid envelopes into events, with their first offset, `last_offset` and number of `deliveries`."""
    deliveries = envelopes.select(
        "msg_offset",
        event_id(),
        "document_key",
        "operation",
        "cdc_timestamp",
        *extra_columns,
    )
    return deliveries.groupBy(*deliveries.columns[1:]).agg(
        F.min("msg_offset").alias("msg_offset"),
        count("*").alias("deliveries"),
        F.max("msg_offset").alias("last_offset"),
    )


def united_events(events: DataFrame, other_events: DataFrame) -> DataFrame:
    """Union and deduplicate two event tables, keeping each event's minimum `msg_offset` and `seen_at`."""
    min_columns = ("msg_offset", "seen_at")
    return (
        events.unionByName(other_events)
        .groupBy(*events.drop(*min_columns).columns)
        .agg(*[F.min(name).alias(name) for name in min_columns])
    )


def drop_superseded_events(events: DataFrame) -> DataFrame:
    """Keep stored events whose timestamp is their document's latest for at least one field, item path or operation.

    Replaying these is equivalent to replaying all events, even with late arrivals. Events with the same timestamp are
    kept together, since only their offsets order them. Each document retains roughly one event per field.
    """
    write_conditions = [
        col(name).isNotNull()
        for name in events.columns
        if name in (*ORDER.names, "list_step")
    ]
    write_conditions += [col("operation") == operation for operation in OPERATIONS]
    latest_timestamps = array_distinct(
        array(
            *[
                F.max(when(condition, col("cdc_timestamp")))
                for condition in write_conditions
            ]
        )
    )
    grouped = events.groupBy("document_key")
    if "item_writes" in events.columns:
        item_paths = transform(
            "item_writes",
            lambda write: concat_ws(
                ".", write["step"], write["item_index"], write["field"]
            ),
        )
        # An event that replaces the items array needs no item paths: it is retained until the next replacement supersedes it.
        paths = array_prepend(
            when(col("list_step").isNull(), item_paths).otherwise(array()), "document"
        )
        grouped = events.withColumn("place", explode(paths)).groupBy(
            "document_key", "place"
        )
        latest_timestamps = when(
            col("place") == "document", latest_timestamps
        ).otherwise(array(F.max("cdc_timestamp")))
    retained_keys = grouped.agg(latest_timestamps.alias("instants"))
    retained_keys = retained_keys.select(
        "document_key", explode("instants").alias("cdc_timestamp")
    ).dropna()
    return events.join(retained_keys, ["document_key", "cdc_timestamp"], "left_semi")


def count_event_deliveries(messages: DataFrame) -> DataFrame:
    """Return each event with its deterministic hex ID and delivery count."""
    return deduplicate_deliveries(
        filter_valid_envelopes(parse_envelopes(messages))
    ).select(
        "msg_offset",
        lower(F.hex("event_id")).alias("event_id"),
        "document_key",
        "operation",
        "cdc_timestamp",
        "deliveries",
        "last_offset",
    )


def prepend_snapshot(
    snapshot: DataFrame, events: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a synthetic insert to `events` for each snapshot document. These have a null timestamp and offset, so they sort first."""
    inserts = snapshot.select(
        col("mongodb_id").alias("document_key"),
        lit("insert").alias("operation"),
        *[written(col(name)).alias(name) for name in fields],
    )
    return events.unionByName(inserts, allowMissingColumns=True)


def latest_write(write: Column, order_by: Sequence[str] = EVENT_ORDER) -> Column:
    """Return an aggregate that selects a group's latest write, or null if it has none."""
    return max_by(write, when(write.isNotNull(), struct(*order_by)))


def latest_writes(
    fields: Sequence[str], order_by: Sequence[str] = EVENT_ORDER
) -> list[Column]:
    """Return aggregates for the latest write to a document's `lifecycle` and to each field."""
    writes = {"lifecycle": lifecycle_write(), **{name: col(name) for name in fields}}
    return [latest_write(write, order_by).alias(name) for name, write in writes.items()]


def is_live(lifecycle_column: str = "lifecycle") -> Column:
    """Return whether the document exists according to its latest lifecycle write."""
    return col(lifecycle_column)["value"].eqNullSafe("insert")


def written_values(fields: Sequence[str]) -> list[Column]:
    """Extract the value from each field's write struct, aliased to the field name."""
    return [col(name)["value"].alias(name) for name in fields]
