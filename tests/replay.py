"""Replay the topic's CDC events sequentially in plain Python, as a reference for the aggregation-based jobs."""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timezone

from orderwake.schemas import (
    BIGINT,
    DOUBLE,
    ITEM,
    OPERATIONS,
    ORDER,
    ORDER_FIELDS,
    TIME,
)


@dataclass
class Document:
    fields: dict
    items: dict[int, dict]
    action: str = "unchanged"


def read(value, data_type):
    if data_type == BIGINT:
        return value if type(value) is int else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    if data_type == TIME:
        try:
            timestamp = datetime.fromisoformat(value)
        except (TypeError, ValueError):
            return None
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return value if value is None or isinstance(value, str) else json.dumps(value)


def as_object(value) -> dict:
    return value if isinstance(value, dict) else {}


def read_item(value) -> dict:
    return {
        field.name: read(as_object(value).get(field.name), field.dataType)
        for field in ITEM
    }


def read_items(value) -> dict[int, dict]:
    return dict(enumerate(map(read_item, value))) if isinstance(value, list) else {}


def events(payloads: list[str | None]) -> list[dict]:
    """Deduplicate and parse the payloads, returning valid events sorted by timestamp, then arrival order."""
    valid_events = []
    for payload in dict.fromkeys(payloads):
        try:
            event = as_object(json.loads(payload or ""))
        except ValueError:
            continue
        if (
            event.get("operation") in OPERATIONS
            and event.get("document_key") is not None
        ):
            valid_events += [event] if read(event.get("timestamp"), TIME) else []
    return sorted(valid_events, key=lambda event: read(event["timestamp"], TIME))


def assign(document: Document, path: str, value, may_add: bool) -> None:
    if path in ORDER_FIELDS:
        document.fields[path] = read(value, ORDER[path].dataType)
    elif path == "items":
        document.items = read_items(value)
    elif match := re.fullmatch(r"items\.(\d+)(?:\.(.*))?", path):
        position, field = int(match[1]), match[2]
        if field is None and (may_add or position in document.items):
            document.items[position] = read_item(value)
        elif field in ITEM.names and position in document.items:
            document.items[position][field] = read(value, ITEM[field].dataType)


def replay(
    payloads: list[str | None], snapshot_rows: list[dict], until: datetime | None = None
) -> dict[str, Document]:
    documents = {
        row["mongodb_id"]: Document(
            {name: row.get(name) for name in ORDER_FIELDS},
            read_items(row["order_items"]),
        )
        for row in snapshot_rows
    }
    for event in events(payloads):
        if until and read(event["timestamp"], TIME) > until:
            break
        key = event["document_key"]
        if event["operation"] == "insert":
            data = as_object(event.get("data"))
            fields = {
                name: read(data.get(name), ORDER[name].dataType)
                for name in ORDER_FIELDS
            }
            documents[key] = Document(fields, read_items(data.get("items")), "inserted")
        elif event["operation"] == "delete":
            documents.pop(key, None)
        elif document := documents.get(key):
            updated_fields = as_object(event.get("updated_fields"))
            for path in sorted(updated_fields, key=lambda path: path.count(".")):
                assign(document, path, updated_fields[path], may_add=True)
            for path in filter(None, event.get("removed_fields", [])):
                assign(document, path, None, may_add=False)
            if document.action == "unchanged":
                document.action = "updated"
    return documents
