"""Parse JSON envelopes from the change topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, sha2, unhex
from pyspark.sql.types import ArrayType, DataType, StructType

from orderwake.functions.json_values import (
    ANY_OBJECT,
    ANY_VALUE,
    as_text,
    as_time,
    raw_type,
    cast_raw_fields,
)
from orderwake.operators.parsing import evaluate_once, with_parsed_json
from orderwake.schemas import (
    EMPTY_SCHEMA,
    OPERATIONS,
    ORDER,
    ORDER_FIELDS,
    TEXT,
    select_fields,
    build_struct,
)

RAW_ORDER_SCHEMA = raw_type(ORDER)
# Minimal order schema required by `item_count`.
ITEM_COUNT_SCHEMA = build_struct(items=ArrayType(EMPTY_SCHEMA))
PATHS_TYPE = ArrayType(TEXT)
UPDATE_MEMBERS = {"updated_fields": ANY_OBJECT, "removed_fields": PATHS_TYPE}


def envelope_schema(**members: DataType) -> StructType:
    """Build an envelope schema with the operation, timestamp, document key and given members."""
    return build_struct(
        operation=TEXT, timestamp=ANY_VALUE, document_key=ANY_VALUE, **members
    )


def raw_order_schema(*field_names: str) -> StructType:
    """Build the raw schema for parsing the given order fields from `data` or `updated_fields`."""
    return raw_type(select_fields(ORDER, field_names))


def parse_envelopes(messages: DataFrame, **members: DataType) -> DataFrame:
    """Add the parsed envelope columns to each message. All are null unless `payload` is a single JSON object.

    Typed `operation`, `cdc_timestamp` and `document_key` columns are always added. Other members are extracted
    only when requested with a schema, e.g. `data=RAW_ORDER_SCHEMA`.
    """
    parsed = with_parsed_json(
        messages, col("payload"), _envelope=envelope_schema(**members)
    )
    return (
        parsed.select(*messages.columns, "_envelope.*")
        .withColumns(
            {
                "document_key": as_text(col("document_key")),
                "cdc_timestamp": as_time(col("timestamp")),
            }
        )
        .drop("timestamp")
    )


def might_have_operation(operation: str) -> Column:
    """Return a cheap pre-parse filter for payloads containing the operation name or a Unicode escape that could encode it."""
    return col("payload").contains(f'"{operation}"') | col("payload").contains("\\u00")


def filter_by_operation(
    messages: DataFrame, operation: str, **members: DataType
) -> DataFrame:
    """Return parsed envelopes that match `operation` exactly, without validating their key or timestamp."""
    candidates = messages.filter(might_have_operation(operation))
    return parse_envelopes(candidates, **members).filter(col("operation") == operation)


def filter_valid_envelopes(envelopes: DataFrame) -> DataFrame:
    """Keep envelopes with a known operation, a document key and a valid timestamp."""
    candidates = envelopes.filter(
        col("operation").isin(*OPERATIONS) & col("document_key").isNotNull()
    )
    return candidates.withColumn(
        "cdc_timestamp", evaluate_once(col("cdc_timestamp"))
    ).dropna(subset="cdc_timestamp")


def event_id() -> Column:
    """Return a 32-byte SHA-256 event ID. Only the payload is hashed, so redeliveries share the same ID."""
    return unhex(sha2("payload", 256)).alias("event_id")


def order_fields(*field_names: str) -> list[Column]:
    """Extract the given fields from an envelope's `data`, cast to their order schema types."""
    return cast_raw_fields(col("data"), select_fields(ORDER, field_names))


def item_count() -> Column:
    """Return the length of `data.items`, or null if it is not an array."""
    return array_size("data.items").cast("bigint").alias("item_count")


def flatten_envelopes(messages: DataFrame) -> DataFrame:
    """Flatten every message into one typed row, regardless of operation and including malformed messages."""
    return parse_envelopes(
        messages,
        data=build_struct(raw_order_schema("_id", *ORDER_FIELDS), ITEM_COUNT_SCHEMA),
    ).select(
        "msg_offset",
        "operation",
        "document_key",
        "cdc_timestamp",
        as_text(col("data._id")).alias("mongodb_id"),
        *order_fields("order_id", "user_id", "amount", "status"),
        item_count(),
        *order_fields("created_at", "updated_at"),
    )
