"""Schemas for each pipeline stage, from order documents to warehouse tables. All fields are nullable."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()


def build_struct(
    *base_schemas: Iterable[StructField], **fields: DataType
) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a struct containing only the named fields of `schema`."""
    return StructType([schema[name] for name in names])


EMPTY_SCHEMA = build_struct()

ITEM = build_struct(product_id=BIGINT, product_name=TEXT, quantity=BIGINT, price=DOUBLE)

# The JSON order document used in order files, change records and envelopes.
ORDER = build_struct(
    _id=TEXT,
    order_id=BIGINT,
    user_id=BIGINT,
    amount=DOUBLE,
    status=TEXT,
    items=ArrayType(ITEM),
    created_at=TIME,
    updated_at=TIME,
)

# Order-level fields, denormalized onto each of the order's fact rows.
ORDER_FIELDS = ("order_id", "user_id", "amount", "status", "created_at", "updated_at")
ORDER_TIMES = ("created_at", "updated_at")

OPERATIONS = ("insert", "update", "delete")

STORED_ORDER = build_struct(
    mongodb_id=TEXT,
    order_id=BIGINT,
    user_id=BIGINT,
    amount=DOUBLE,
    status=TEXT,
    order_items=ArrayType(ITEM),
    created_at=TIME,
    updated_at=TIME,
)

ORDER_FILE = build_struct(file_path=TEXT, modified_at=TIME, file_text=TEXT)

# An order's key fields as they appear in the source file.
RECEIPT = build_struct(order_id=TEXT, user_id=TEXT, amount=DOUBLE, status=TEXT)

# `document` holds the full order JSON, including unknown fields; `file_digest` identifies the source file.
COLLECTION = build_struct(
    STORED_ORDER,
    supplied_id=TEXT,
    document=TEXT,
    file_path=TEXT,
    file_digest=TEXT,
    receipt=RECEIPT,
)

REJECTED_FILE = build_struct(
    file_path=TEXT, reason=TEXT, file_text=TEXT, file_digest=TEXT
)

# Items are keyed by array index because an update can set an index past the end of the array.
REPLICA = build_struct(
    select_fields(STORED_ORDER, ("mongodb_id", *ORDER_FIELDS)),
    order_items=MapType(BIGINT, ITEM),
    merge_action=TEXT,
)

CHANGE = build_struct(
    seq=BIGINT,
    committed_at=TIME,
    operation_type=TEXT,
    ns=build_struct(db=TEXT, coll=TEXT),
    document_key=build_struct(_id=TEXT),
    full_document=TEXT,
    update_description=build_struct(
        updated_fields=TEXT, removed_fields=ArrayType(TEXT)
    ),
)

FOREIGN_CHANGE = build_struct(record_id=BIGINT, source_format=TEXT, payload=TEXT)

MESSAGE = build_struct(msg_offset=BIGINT, published_at=TIME, payload=TEXT)

FACT = build_struct(
    mongodb_id=TEXT,
    order_id=BIGINT,
    user_id=BIGINT,
    amount=DOUBLE,
    status=TEXT,
    product_id=BIGINT,
    product_name=TEXT,
    quantity=BIGINT,
    price=DOUBLE,
    line_total=DOUBLE,
    created_at=TIME,
    updated_at=TIME,
    processed_at=TIME,
)

LANDED_FACT = build_struct(FACT, file_path=TEXT)

# Each fact row stores its source message offset so that jobs do not apply the same message twice.
FACT_WITH_OFFSET = build_struct(FACT, msg_offset=BIGINT)
STAGED_FACT = build_struct(FACT_WITH_OFFSET, file_path=TEXT)

LANDING_FILE = build_struct(
    file_path=TEXT, size_bytes=BIGINT, modified_at=TIME, end_marker=TEXT
)

LOAD_ATTEMPT = build_struct(
    attempt_id=BIGINT, file_path=TEXT, attempted_at=TIME, outcome=TEXT
)

SUMMARY = build_struct(
    user_id=BIGINT,
    total_orders=BIGINT,
    total_amount=DOUBLE,
    total_items=BIGINT,
    last_order_date=TIME,
    computed_at=TIME,
)

LOG_LINE = build_struct(service=TEXT, line_no=BIGINT, logged_at=TIME, line=TEXT)

SERVICE_LIST = build_struct(service=TEXT, listed_as=TEXT)
