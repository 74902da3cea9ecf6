"""Reconstruct current order items from changes that target the whole list, one index or one field.

Each event is split into item writes: an index, an optional field name and the new values. An item exists if it
was created after the list was last replaced, and each of its fields takes the value of its latest write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    get,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from orderwake.functions.json_values import raw_type, cast_raw_value
from orderwake.operators.events import (
    EVENT_ORDER,
    build_change_events,
    is_live,
    latest_write,
    latest_writes,
    apply_write,
    written_values,
    written,
)
from orderwake.operators.facts import line_total
from orderwake.operators.skew import lookup_join
from orderwake.schemas import BIGINT, ITEM, TEXT
from orderwake.sources.scratch import materialize

# The steps of a single update are applied in this order. Only the first two create items.
SET_LIST, SET_ITEM, SET_FIELD, REMOVE = range(4)

_ITEM_LIST_TYPE = ArrayType(ITEM)
_ITEM_PATH_PATTERN = rf"\Aitems\.(\d+)(?:\.({'|'.join(ITEM.names)}))?\z"
_WRITE_ORDER = (*EVENT_ORDER, "step")


def envelope_item_changes() -> dict[str, Column]:
    """Return a parsed envelope's `item_writes` and the step at which it replaces the list (`list_step`), if any."""
    operation = col("operation")
    updated = col("updated_fields")
    removed = col("removed_fields")
    new_list = when(operation == "insert", col("data.items")).when(
        operation == "update", updated["items"].try_cast(raw_type(_ITEM_LIST_TYPE))
    )
    updated_entries = F.filter(
        map_entries(updated), lambda entry: entry["key"].rlike(_ITEM_PATH_PATTERN)
    )
    removed_paths = F.filter(removed, lambda path: path.rlike(_ITEM_PATH_PATTERN))
    writes = [
        _list_writes(cast_raw_value(new_list, _ITEM_LIST_TYPE)),
        when(operation == "update", transform(updated_entries, _set_write)),
        when(operation == "update", transform(removed_paths, _remove_write)),
    ]
    return {
        "item_writes": concat(
            *[coalesce(write_array, array()) for write_array in writes]
        ),
        "list_step": (
            when(operation != "update", SET_LIST)
            .when(array_contains(removed, "items"), REMOVE)
            .when(updated["items"].isNotNull(), SET_LIST)
        ),
    }


def compact_item_writes(events: DataFrame) -> DataFrame:
    """Return the latest write to each field per `item_index`, excluding items superseded by a list replacement.

    `created` is true if an event created the item. Otherwise, the writes apply only if the document already
    had that index before the first event. `lifecycle` is the document's latest insert or delete.
    """
    replacement_order = struct(*EVENT_ORDER, col("list_step").alias("step"))
    list_replacements = (
        events.dropna(subset="list_step")
        .groupBy("document_key")
        .agg(*latest_writes([]), F.max(replacement_order).alias("replaced_at"))
    )

    def latest_field_write(field: str) -> Column:
        affects_field = col("field").isNull() | (col("field") == field)
        return latest_write(
            when(affects_field, written(col("item")[field])), _WRITE_ORDER
        ).alias(field)

    created_at = F.max(when(col("step") <= SET_ITEM, struct(*_WRITE_ORDER))).alias(
        "created_at"
    )
    item_writes = (
        events.select("document_key", *EVENT_ORDER, inline("item_writes"))
        .dropna(subset="item_index")
        .groupBy("document_key", "item_index")
        .agg(created_at, *map(latest_field_write, ITEM.names))
    )
    return (
        lookup_join(item_writes, list_replacements, "document_key", "left")
        .filter(col("replaced_at").isNull() | (col("created_at") >= col("replaced_at")))
        .select(
            "document_key",
            "lifecycle",
            "item_index",
            isnotnull("created_at").alias("created"),
            *ITEM.names,
        )
    )


def current_items(messages: DataFrame) -> DataFrame:
    """Return the line items of every order that is live after replaying all events in the topic."""
    writes = compact_item_writes(
        materialize(build_change_events(messages, **envelope_item_changes()))
    )
    line_items = writes.filter(is_live()).select(
        "document_key", "item_index", *written_values(ITEM.names)
    )
    return line_items.select("*", line_total())


def build_item_patches(events: DataFrame) -> DataFrame:
    """Collect each document's compacted writes into an `item_patch` that grows with its items, not its history."""
    entries = sort_array(
        collect_list(struct("item_index", struct("created", *ITEM.names)))
    )
    return (
        compact_item_writes(events)
        .groupBy("document_key")
        .agg(map_from_entries(entries).alias("item_patch"))
    )


def index_by_position(items: Column) -> Column:
    """Convert an array of items to a map keyed by array index."""
    return map_from_entries(
        transform(items, lambda item, index: struct(index.cast(BIGINT), item))
    )


def apply_item_patch(items_by_position: Column, patch: Column) -> Column:
    """Apply an `item_patch` to a map of items. Either argument may be null."""

    def patch_item(_: Column, item: Column, writes: Column) -> Column:
        fields = [
            apply_write(item[name], writes[name]).alias(name) for name in ITEM.names
        ]
        return when(writes.isNull(), item).otherwise(struct(*fields))

    existing = coalesce(items_by_position, create_map().cast(MapType(BIGINT, ITEM)))
    applicable = map_filter(
        patch,
        lambda index, writes: writes["created"] | map_contains_key(existing, index),
    )
    return coalesce(map_zip_with(existing, applicable, patch_item), items_by_position)


def _write(
    step: Column | int, index: Column, field: Column | None, item: Column | None
) -> Column:
    return struct(
        lit(step).alias("step"),
        index.try_cast(BIGINT).alias("item_index"),
        lit(field).cast(TEXT).alias("field"),
        lit(item).cast(ITEM).alias("item"),
    )


def _list_writes(items: Column) -> Column:
    return transform(items, lambda item, index: _write(SET_LIST, index, None, item))


def _set_write(entry: Column) -> Column:
    index, field = _get_path_segments(entry["key"])
    value = entry["value"]
    whole_item = cast_raw_value(value.try_cast(raw_type(ITEM)), ITEM)
    cast_per_field = struct(
        *[cast_raw_value(value, f.dataType).alias(f.name) for f in ITEM]
    )
    return when(field.isNull(), _write(SET_ITEM, index, None, whole_item)).otherwise(
        _write(SET_FIELD, index, field, cast_per_field)
    )


def _remove_write(path: Column) -> Column:
    return _write(REMOVE, *_get_path_segments(path), None)


def _get_path_segments(path: Column) -> tuple[Column, Column]:
    segments = split(path, r"\.")
    return get(segments, 1), get(segments, 2)
