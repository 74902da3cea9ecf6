"""Log compaction: replace each document's events before a cutoff with one equivalent insert or tombstone.

A document's history is first aggregated to its last insert and the latest write to each path. Only those are applied,
so even for a hot key with a third of all events, the cost depends only on its number of fields.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    date_format,
    inline,
    isnull,
    lit,
    map_entries,
    max_by,
    min_by,
    regexp_count,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from orderwake.functions.json_patch import patch_order_json
from orderwake.functions.json_text import encode, protect_whole_floats
from orderwake.functions.json_values import ANY_VALUE, as_text
from orderwake.functions.times import DOCUMENT_TIME_FORMAT, clock_timestamp
from orderwake.operators.capture import envelope_json
from orderwake.operators.envelopes import (
    UPDATE_MEMBERS,
    event_id,
    parse_envelopes,
    filter_valid_envelopes,
)
from orderwake.operators.events import EVENT_ORDER
from orderwake.operators.parsing import evaluate_once
from orderwake.operators.skew import lookup_join
from orderwake.schemas import ORDER_TIMES
from orderwake.sources.scratch import materialize

_HEADER_COLUMNS = (
    "msg_offset",
    "published_at",
    "cdc_timestamp",
    "database",
    "collection",
)


def compacted(messages: DataFrame, snapshot: DataFrame, cutoff: datetime) -> DataFrame:
    """Replace all deliveries of events captured before `cutoff` with at most one envelope per document.

    Emit a full insert if the document exists after applying the events to `snapshot`, otherwise a delete if they
    include one. The envelope uses the last event's offset, timestamps and namespace. Other messages are unchanged.
    """
    deliveries = materialize(_parse_messages_before(messages, cutoff))
    dedup_keys = [
        name
        for name in deliveries.columns
        if name not in ("msg_offset", "published_at")
    ]
    first_delivery_aggs = F.min("msg_offset").alias("msg_offset"), min_by(
        "published_at", "msg_offset"
    ).alias("published_at")
    events = materialize(
        deliveries.groupBy(*dedup_keys)
        .agg(*first_delivery_aggs)
        .withColumn("position", struct(*EVENT_ORDER))
    )

    lifecycle_event = when(
        col("operation") != "update", struct("position", "operation", "data")
    )
    documents = events.groupBy("document_key").agg(
        max_by(struct(*_HEADER_COLUMNS), "position").alias("last"),
        F.max(lifecycle_event).alias("life"),
    )
    documents = materialize(documents)
    keyed_snapshot = snapshot.select(
        col("mongodb_id").alias("document_key"), struct("*").alias("stored")
    )
    states = documents.join(keyed_snapshot, "document_key", "left").join(
        _compact_writes(events, documents), "document_key", "left"
    )

    base_json = when(col("life").isNull(), _as_json(col("stored"))).otherwise(
        col("life.data")
    )
    envelopes = states.filter(
        col("life").isNotNull() | col("stored").isNotNull()
    ).select(
        "last.*",
        "document_key",
        coalesce("life.operation", lit("insert")).alias("operation"),
        patch_order_json(col("document_key"), base_json, col("writes")).alias("data"),
        lit(None).cast("string").alias("updated_fields"),
        lit(None).cast("array<string>").alias("removed_fields"),
    )
    replacements = envelopes.select(
        *_HEADER_COLUMNS[:2],
        col("document_key").alias("key"),
        envelope_json().alias("payload"),
    )
    return messages.join(deliveries, "msg_offset", "left_anti").unionByName(
        replacements, allowMissingColumns=True
    )


def _parse_messages_before(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Parse valid messages captured before `cutoff`, with JSON `data` for inserts and `writes` for updates."""

    def build_write(path: Column, text: Column) -> Column:
        return struct(path.alias("path"), text.cast("string").alias("text"))

    protected_payload = evaluate_once(protect_whole_floats(col("payload"))).alias(
        "payload"
    )
    messages_with_id = messages.select("*", event_id()).select(
        "msg_offset", "published_at", "event_id", protected_payload
    )
    envelopes = parse_envelopes(
        messages_with_id,
        database=ANY_VALUE,
        collection=ANY_VALUE,
        data=ANY_VALUE,
        **UPDATE_MEMBERS,
    )
    assignments = transform(
        map_entries("updated_fields"),
        lambda entry: build_write(entry["key"], to_json(entry["value"])),
    )
    removals = transform(
        array_compact("removed_fields"), lambda path: build_write(path, lit(None))
    )
    writes = concat(
        *[coalesce(write_array, array()) for write_array in (assignments, removals)]
    )
    return (
        filter_valid_envelopes(envelopes)
        .filter(col("cdc_timestamp") < clock_timestamp(cutoff))
        .withColumns({name: as_text(col(name)) for name in ("database", "collection")})
        .select(
            *_HEADER_COLUMNS,
            "event_id",
            "document_key",
            "operation",
            when(col("operation") == "insert", to_json("data")).alias("data"),
            when(col("operation") == "update", writes).alias("writes"),
        )
    )


def _compact_writes(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Collect each path's latest assignment and latest removal since the document's last insert or delete, in order.

    Within one update, shallower paths are set first and removals come last.
    """
    path_writes = events.select("document_key", "position", inline("writes"))
    latest_writes = path_writes.groupBy(
        "document_key", "path", isnull("text").alias("removes")
    ).agg(F.max("position").alias("position"), max_by("text", "position").alias("text"))
    lifecycle_positions = documents.select(
        "document_key", col("life.position").alias("since")
    )
    joined = lookup_join(latest_writes, lifecycle_positions, "document_key")
    sortable_write = struct(
        "position",
        "removes",
        regexp_count("path", lit(r"\.")).alias("depth"),
        "path",
        "text",
    )
    effective_writes = joined.filter(
        col("since").isNull() | (col("position") > col("since"))
    )
    return effective_writes.groupBy("document_key").agg(
        sort_array(collect_list(sortable_write)).alias("writes")
    )


def _as_json(order: Column) -> Column:
    def null_if_non_finite(number: Column) -> Column:
        return when(F.abs(number) < float("inf"), number)

    fields = {name: order[name] for name in ("order_id", "user_id", "status")} | {
        "amount": null_if_non_finite(order["amount"]),
        "items": transform(
            order["order_items"],
            lambda item: item.withField("price", null_if_non_finite(item["price"])),
        ),
        **{
            name: date_format(order[name], DOCUMENT_TIME_FORMAT) for name in ORDER_TIMES
        },
    }
    return encode(struct(*[value.alias(name) for name, value in fields.items()]))
