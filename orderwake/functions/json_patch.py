"""Apply dotted-path updates to full JSON orders, including fields outside the schema."""

import json
import math
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from orderwake.schemas import ITEM, ORDER_FIELDS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEM_FIELDS = tuple(ITEM.names)
_REMOVED = ...


def patch_order_json(key: Column, order_json: Column, writes: Column) -> Column:
    """Apply `writes` (`path`, JSON `text` or null for a removal) to a JSON order in sequence, and set `_id` to `key`.

    Missing parent objects of unknown fields are created. Paths nested under a typed field or a nonexistent item are
    ignored. Gaps in the items array and non-finite numbers become null.
    """

    @arrow_udf("string")
    def patch(keys: pa.Array, orders: pa.Array, patches: pa.Array) -> pa.Array:
        rows = zip(keys.to_pylist(), orders.to_pylist(), patches.to_pylist())
        return pa.array(
            [
                _apply_patch(key, order, order_writes or [])
                for key, order, order_writes in rows
            ],
            pa.string(),
        )

    return patch(key, order_json, writes)


def _apply_patch(key: str, order_json: str | None, writes: list[dict]) -> str:
    order = parsed if isinstance(parsed := _parse_write_value(order_json), dict) else {}
    items = _index_by_position(order.get("items"))
    for write in writes:
        value, (name, *subpath) = _parse_write_value(write["text"]), write[
            "path"
        ].split(".")
        if name == "items" and subpath:
            _write_item(items, subpath, value)
        elif not (subpath and name in ORDER_FIELDS):
            _write(order, [name, *subpath], value)
            items = _index_by_position(value) if name == "items" else items
    if items:
        order["items"] = [items.get(position) for position in range(max(items) + 1)]
    return json.dumps(order | {"_id": key}, separators=(",", ":"))


def _parse_write_value(text: str | None) -> object:
    return (
        _REMOVED
        if text is None
        else json.loads(
            text, parse_float=_parse_finite_float, parse_constant=_parse_finite_float
        )
    )


def _parse_finite_float(literal: str) -> float | None:
    return number if math.isfinite(number := float(literal)) else None


def _index_by_position(items: object) -> dict:
    return dict(enumerate(items)) if isinstance(items, list) else {}


def _position(segment: str) -> int | None:
    return (
        int(segment)
        if segment.isascii() and segment.isdigit() and len(segment) < 19
        else None
    )


def _write_item(items: dict, path: list[str], value: object) -> None:
    position, subpath = _position(path[0]), path[1:]
    if (
        position is not None
        and not subpath
        and (position in items or value is not _REMOVED)
    ):
        items[position] = None if value is _REMOVED else value
    elif (
        position in items
        and subpath
        and not (subpath[1:] and subpath[0] in _ITEM_FIELDS)
    ):
        if value is not _REMOVED and not isinstance(items[position], dict):
            items[position] = {}
        _write(items[position], subpath, value)


def _write(node: object, path: list[str], value: object) -> None:
    segment = path[0]
    subpath = path[1:]
    position = _position(path[0])
    if (
        isinstance(node, list)
        and position is not None
        and (position < len(node) or value is not _REMOVED)
    ):
        node += [None] * (position + 1 - len(node))
        segment, child = position, node[position]
    elif isinstance(node, dict):
        child = node.get(segment)
    else:
        return
    if subpath:
        if value is not _REMOVED and not isinstance(child, dict | list):
            child = node[segment] = {}
        _write(child, subpath, value)
    elif value is _REMOVED and isinstance(node, dict):
        node.pop(segment, None)
    else:
        node[segment] = None if value is _REMOVED else value
