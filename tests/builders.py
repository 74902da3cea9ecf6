"""Builders for small test inputs. All orders, IDs and messages are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderwake.schemas import MESSAGE
from orderwake.sources.dataset import TABLE_SCHEMAS, get_table_path

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return START_TIME + timedelta(**offset)


def item(product_id=1, quantity=1, price=1.0, product_name="Kite") -> dict:
    return {
        "product_id": product_id,
        "product_name": product_name,
        "quantity": quantity,
        "price": price,
    }


def envelope(operation: str, key: str | None, seconds: float = 0, **members) -> str:
    timestamp = at(seconds=seconds).replace(tzinfo=None).isoformat()
    return json.dumps(
        {"operation": operation, "timestamp": timestamp, "document_key": key, **members}
    )


def insert(key: str | None, seconds: float = 0, **order) -> str:
    return envelope("insert", key, seconds, data={"_id": key, **order})


def update(key: str, seconds: float, updated: dict, removed: list | tuple = ()) -> str:
    return envelope(
        "update", key, seconds, updated_fields=updated, removed_fields=removed
    )


def delete(key: str, seconds: float) -> str:
    return envelope("delete", key, seconds, data=None)


def change(
    seq: int,
    operation: str,
    key: str | None = "a",
    document=None,
    updated=None,
    removed=None,
    **overrides,
) -> dict:
    """Build a raw change record. `document` and `updated` accept JSON strings or JSON-serializable values."""

    def to_json(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    has_update = updated is not None or removed is not None
    return {
        "seq": seq,
        "committed_at": START_TIME,
        "operation_type": operation,
        "ns": {"db": "etl_db", "coll": "orders"},
        "document_key": key and {"_id": key},
        "full_document": to_json(document),
        "update_description": (
            {"updated_fields": to_json(updated), "removed_fields": removed}
            if has_update
            else None
        ),
    } | overrides


def make_message_rows(payloads: list[str | None]) -> list[dict]:
    """Wrap the payloads in message rows with offsets starting at 0."""
    return [
        {"msg_offset": n, "published_at": at(seconds=n), "payload": payload}
        for n, payload in enumerate(payloads)
    ]


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def messages(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return make_df(spark, MESSAGE, make_message_rows(list(payloads)))


def write_parquet(path: Path, schema: StructType, rows: list[dict], **options) -> None:
    """Write a Parquet file atomically, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}.writing")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path, **options
    )
    temp_path.rename(path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            Path(get_table_path(str(folder), name)), schema, tables.get(name, [])
        )
    return str(folder)
