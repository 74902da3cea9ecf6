"""Build fact rows from orders, one per line item, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline
from pyspark.sql.types import ArrayType, StructType

from orderwake.functions.json_values import as_text, raw_type, cast_raw_fields
from orderwake.functions.times import Clock, clock_timestamp
from orderwake.operators.envelopes import filter_by_operation
from orderwake.schemas import (
    FACT,
    ITEM,
    EMPTY_SCHEMA,
    ORDER,
    ORDER_FIELDS,
    TEXT,
    select_fields,
    build_struct,
)


def line_total() -> Column:
    """Return quantity times price, unrounded, or null if either is null."""
    return (col("quantity") * col("price")).alias("line_total")


def order_lines(
    inserts: DataFrame,
    extra_order_fields: StructType = EMPTY_SCHEMA,
    extra_item_fields: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Explode insert envelopes into one typed row per item. Orders without items produce no rows."""
    orders = inserts.select(
        "msg_offset",
        as_text(col("data._id")).alias("mongodb_id"),
        *cast_raw_fields(
            col("data"),
            build_struct(select_fields(ORDER, ORDER_FIELDS), extra_order_fields),
        ),
        col("data.items").alias("_items"),
    )
    lines = orders.withColumn("_item", explode("_items"))
    return lines.select(
        "*", *cast_raw_fields(col("_item"), build_struct(ITEM, extra_item_fields))
    ).drop("_items", "_item")


def facts_from_lines(
    lines: DataFrame, clock: Clock, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project order lines onto the fact table schema, adding `line_total` and `processed_at`."""
    return lines.select(
        "*", line_total(), clock_timestamp(clock).alias("processed_at")
    ).select(*FACT.names, *extra_columns)


def facts_from_messages(
    messages: DataFrame,
    clock: Clock,
    extra_order_fields: StructType = EMPTY_SCHEMA,
    extra_item_fields: StructType = EMPTY_SCHEMA,
    with_offset: bool = False,
) -> DataFrame:
    """Build fact rows from a topic's insert messages, silently skipping all others.

    `extra_order_fields` and `extra_item_fields` add JSON fields as columns; `with_offset` adds `msg_offset`.
    """
    order_schema = build_struct(
        select_fields(ORDER, ORDER_FIELDS),
        extra_order_fields,
        _id=TEXT,
        items=ArrayType(build_struct(ITEM, extra_item_fields)),
    )
    lines = order_lines(
        filter_by_operation(messages, "insert", data=raw_type(order_schema)),
        extra_order_fields,
        extra_item_fields,
    )
    return facts_from_lines(
        lines,
        clock,
        extra_order_fields.names
        + extra_item_fields.names
        + (["msg_offset"] if with_offset else []),
    )


def facts_from_documents(documents: DataFrame, clock: Clock) -> DataFrame:
    """Build fact rows from stored order documents."""
    return facts_from_lines(
        documents.select("mongodb_id", *ORDER_FIELDS, inline("order_items")), clock
    )
