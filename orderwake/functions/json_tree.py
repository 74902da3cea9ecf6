"""Flatten arbitrarily nested JSON documents into paths and values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    regexp_count,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from orderwake.functions.json_values import (
    ANY_LIST,
    ANY_OBJECT,
    ANY_VALUE,
    is_whole_float,
)
from orderwake.schemas import TEXT, build_struct

# `members` is set for objects and `elements` for arrays.
_NODE_ARRAY_TYPE = ArrayType(
    build_struct(path=TEXT, value=ANY_VALUE, members=ANY_OBJECT, elements=ANY_LIST)
)


def flatten_json_tree(
    root: Column, source_json: Column, format_index: Callable[[Column], Column]
) -> Column:
    """Return an array with one node (`path`, `value`, `members`, `elements`) for each descendant of `root`.

    `root` is an `ANY_OBJECT` parsed from `source_json`, whose opening bracket count bounds the depth. Paths are
    dot-separated keys; `format_index` returns the path suffix for an array index. The traversal is breadth-first
    within each row, so it needs no shuffle and works on streaming DataFrames.
    """

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        return coalesce(
            _member_nodes(parent["members"], concat(path, lit("."))),
            transform(
                parent["elements"],
                lambda value, index: _build_node(
                    concat(path, format_index(index)), value
                ),
            ),
            array(),
        )

    def expand_level(state: Column, _: Column) -> Column:
        next_state = _traversal_state(
            flatten(transform(state["level"], get_children)),
            concat(state["seen"], state["level"]),
        )
        return when(size(state["level"]) > 0, next_state).otherwise(state)

    levels = array_repeat(lit(0), regexp_count(source_json, lit(r"[\[{]")))
    initial_state = _traversal_state(
        _member_nodes(root, lit("")), array().cast(_NODE_ARRAY_TYPE)
    )
    return aggregate(levels, initial_state, expand_level, lambda state: state["seen"])


def json_type(node: Column) -> Column:
    """Return the node's JSON type: object, array, string, boolean, null, integer or float."""
    variant_type = schema_of_variant(node["value"])
    is_large_integer = variant_type.endswith(",0)") & ~is_whole_float(node["value"])
    return (
        when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .when(variant_type == "STRING", "string")
        .when((variant_type == "BIGINT") | is_large_integer, "integer")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(is_variant_null(node["value"]), "null")
        .otherwise("float")
    )


def _build_node(path: Column, value: Column) -> Column:
    return struct(
        path.alias("path"),
        value.alias("value"),
        value.try_cast(ANY_OBJECT).alias("members"),
        value.try_cast(ANY_LIST).alias("elements"),
    )


def _member_nodes(members: Column, prefix: Column) -> Column:
    return transform(
        map_entries(members),
        lambda entry: _build_node(concat(prefix, entry["key"]), entry["value"]),
    )


def _traversal_state(level: Column, seen: Column) -> Column:
    return struct(level.alias("level"), seen.alias("seen"))
