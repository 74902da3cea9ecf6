"""Validate order files and convert them to collection documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    nullif,
    octet_length,
    schema_of_variant,
    sha2,
    struct,
    substring,
    try_parse_json,
    when,
)

from orderwake.functions import json_text
from orderwake.functions.json_values import (
    ANY_VALUE,
    as_double,
    as_text,
    as_time,
    raw_type,
    cast_raw_value,
    cast_raw_fields,
)
from orderwake.functions.times import DOCUMENT_TIME_FORMAT, Clock, clock_timestamp
from orderwake.operators.parsing import describe_exceeded_limit, with_parsed_json
from orderwake.operators.skew import lookup_join
from orderwake.schemas import EMPTY_SCHEMA, ORDER, ORDER_TIMES, select_fields
from orderwake.sources.scratch import materialize

ID_DIGITS = 24
MISSING_FIELD_PLACEHOLDER = "N/A"

_SCALAR_FIELDS = select_fields(ORDER, ("order_id", "user_id", "amount", "status"))


def split_valid(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into valid (exactly one JSON object) and rejected (with `reason`, `detail` and `size_bytes`)."""
    parsed = with_parsed_json(files, col("file_text"), _object=EMPTY_SCHEMA)
    valid = parsed.filter(col("_object").isNotNull())
    return valid.drop("_object"), with_rejection_reason(
        parsed.filter(col("_object").isNull()).drop("_object")
    )


def with_rejection_reason(files: DataFrame) -> DataFrame:
    """Add `reason`, `detail` and `size_bytes` to files that cannot be parsed as a single JSON object.

    The reason is `not_object`, `invalid_json`, or `too_large` for an object that exceeds a parser limit.
    """
    text = col("file_text")
    value = col("_value")
    limit_error = col("_limit")
    reason = (
        when(value.isNotNull(), "not_object")
        .when(limit_error.isNotNull(), "too_large")
        .otherwise("invalid_json")
    )
    detail = (
        when(value.isNotNull(), "the JSON value is a list or a scalar, not an object")
        .when(limit_error.isNotNull(), limit_error)
        .when(text.rlike(r"\A\s*\z"), "the file is empty")
        .when(try_parse_json(text).isNotNull(), "more text follows the JSON value")
        .otherwise("the text is cut off or breaks the JSON grammar")
    )
    return (
        with_parsed_json(files, text, _value=ANY_VALUE)
        .withColumn("_limit", describe_exceeded_limit(text))
        .withColumns(
            {
                "reason": reason,
                "size_bytes": octet_length(text).cast("bigint"),
                "detail": detail,
            }
        )
        .drop("_value", "_limit")
    )


def receipts(files: DataFrame) -> DataFrame:
    """Return each parseable file's order summary fields as written, with placeholders for missing keys."""
    orders = with_parsed_json(
        files, col("file_text"), _order=raw_type(_SCALAR_FIELDS)
    ).filter(col("_order").isNotNull())
    return orders.select("file_path", *_receipt_fields())


def get_stored_receipts(documents: DataFrame) -> DataFrame:
    """Return the `receipts` of documents ingested from files, each with its stored `mongodb_id`."""
    return documents.dropna(subset="file_path").select(
        "file_path", "mongodb_id", "receipt.*"
    )


def read_orders(files: DataFrame, clock: Clock) -> DataFrame:
    """Parse each file into typed order fields, with an id and default timestamps.

    A file without an `_id` gets a deterministic one derived from its path and content. A timestamp defaults to
    the clock only if its key is missing; `defaults` holds the added values as JSON members. `mongodb_id` is
    null if the file is not a JSON object.
    """
    order, text = col("_order"), col("file_text")
    parsed = with_parsed_json(files, text, _order=raw_type(ORDER)).withColumns(
        {
            "supplied_id": as_text(order["_id"]),
            "file_digest": sha2(concat_ws("\n", "file_path", text), 256),
        }
    )
    generated_id = when(
        order.isNotNull() & col("supplied_id").isNull(),
        substring("file_digest", 1, ID_DIGITS),
    )
    now_json = json_text.encode(
        date_format(clock_timestamp(clock), DOCUMENT_TIME_FORMAT)
    )
    defaults = [
        json_text.json_member("_id", concat(lit('"'), generated_id, lit('"'))),
        *[
            json_text.json_member(name, when(order[name].isNull(), now_json))
            for name in ORDER_TIMES
        ],
    ]
    return parsed.select(
        coalesce("supplied_id", generated_id).alias("mongodb_id"),
        *cast_raw_fields(order, _SCALAR_FIELDS),
        cast_raw_value(order["items"], ORDER["items"].dataType).alias("order_items"),
        *[
            _timestamp_or_default(order[name], clock).alias(name)
            for name in ORDER_TIMES
        ],
        "supplied_id",
        concat_ws(",", *defaults).alias("defaults"),
        struct(*_receipt_fields()).alias("receipt"),
        "file_path",
        "file_digest",
        "file_text",
    )


def with_documents(orders: DataFrame) -> DataFrame:
    """Add each parsed order's `document`: the source JSON object, including unknown fields, plus the defaults."""
    members = json_text.extract_members(col("file_text")), nullif(
        col("defaults"), lit("")
    )
    return orders.withColumn("document", json_text.build_json_object(*members))


def find_id_conflicts(documents: DataFrame, collection: DataFrame) -> DataFrame:
    """Return the `file_path` of each document whose id is already stored or used by a file whose path sorts earlier.

    `ingested` is true if the stored document came from the same file in a previous run.
    """
    incoming = documents.select("mongodb_id", "file_path", "file_digest").dropna(
        subset="mongodb_id"
    )
    # Spark broadcasts the materialized ids of a small inbox, which avoids shuffling the collection's ids.
    matched = collection.join(
        materialize(incoming.select("mongodb_id")), "mongodb_id", "left_semi"
    )
    stored_digests = matched.select(
        "mongodb_id", coalesce("file_digest", lit("")).alias("stored_digest")
    )
    conflicting_ids = (
        incoming.groupBy("mongodb_id")
        .agg(F.min("file_path").alias("first_path"), count("*").alias("claims"))
        .join(stored_digests, "mongodb_id", "left")
        .filter((col("claims") > 1) | col("stored_digest").isNotNull())
    )
    return (
        lookup_join(incoming, conflicting_ids, "mongodb_id")
        .filter(
            col("stored_digest").isNotNull() | (col("file_path") != col("first_path"))
        )
        .select(
            "file_path",
            col("file_digest").eqNullSafe(col("stored_digest")).alias("ingested"),
        )
    )


def _receipt_fields() -> list[Column]:
    def format_field(name: str) -> Column:
        value = col("_order")[name]
        raw_text = json_text.extract_raw_member(col("file_text"), name)
        is_simple_type = schema_of_variant(value).isin(
            "STRING", "BIGINT", "BOOLEAN", "VOID"
        )
        return (
            when(value.isNull(), MISSING_FIELD_PLACEHOLDER)
            .when(is_simple_type, as_text(value))
            .otherwise(raw_text)
            .alias(name)
        )

    amount = when(col("_order.amount").isNull(), 0.0).otherwise(
        as_double(col("_order.amount"))
    )
    return [
        format_field("order_id"),
        format_field("user_id"),
        amount.alias("amount"),
        format_field("status"),
    ]


def _timestamp_or_default(value: Column, clock: Clock) -> Column:
    return when(value.isNull(), clock_timestamp(clock)).otherwise(as_time(value))
