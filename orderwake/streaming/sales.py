"""Streaming sales aggregates over the topic's insert events. No watermark is set, so late orders are still counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_trunc,
    grouping,
    lag,
    posexplode_outer,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from orderwake.functions.json_values import raw_type, cast_raw_fields
from orderwake.functions.sums import integer_sum
from orderwake.functions.times import seconds_between
from orderwake.operators.envelopes import (
    event_id,
    order_fields,
    raw_order_schema,
    filter_by_operation,
)
from orderwake.operators.facts import line_total
from orderwake.operators.lookups import filter_by_keys
from orderwake.operators.skew import deduplicate_stream
from orderwake.operators.summary import additive_aggregates
from orderwake.schemas import ITEM, EMPTY_SCHEMA, SUMMARY, select_fields, build_struct
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.scratch import materialize, scratch_scope
from orderwake.sources.tables import KeyedTable
from orderwake.streaming.job import StreamJob, upsert_job

_PRICED_ITEM = select_fields(ITEM, ("quantity", "price"))
_PRICED_ITEMS = raw_type(build_struct(items=ArrayType(_PRICED_ITEM)))


def user_summary_job(messages: DataFrame, path: str) -> StreamJob:
    """Maintain each user's order count, total amount, item count and last order date.

    A single aggregation holds both per-user totals and per-order rows, so a hot user's orders are spread across all
    partitions. An order is counted in the first batch that contains it; a redelivered insert only increases the sums.
    """
    orders = _parse_inserts(
        messages, "user_id", "order_id", "created_at", items=_PRICED_ITEMS
    )
    line_items = (
        _explode_line_items(orders)
        .dropna(subset="position")
        .withColumn("batch_time", current_timestamp())
    )
    aggregates = line_items.groupingSets(
        [["user_id"], ["user_id", "order_id"]], "user_id", "order_id"
    ).agg(
        (grouping("order_id") == 1).alias("is_user"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        *additive_aggregates(),
    )
    metric_columns = ("total_amount", "total_items", "last_order_date")
    summary = KeyedTable(
        messages.sparkSession,
        path,
        select_fields(SUMMARY, ("user_id", "total_orders", *metric_columns)),
        ["user_id"],
    )

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_updates = batch_df.groupBy("user_id").agg(
            count_if(col("order_id").isNotNull() & col("is_new")).alias("total_orders"),
            *[
                F.max(when(col("is_user"), col(name))).alias(name)
                for name in metric_columns
            ],
        )
        user_updates = materialize(user_updates)
        existing_counts = filter_by_keys(
            summary.read(), user_updates, "user_id"
        ).select("user_id", "total_orders")
        by_user = user_updates.unionByName(
            existing_counts, allowMissingColumns=True
        ).groupBy("user_id")
        merged = by_user.agg(
            F.sum("total_orders").alias("total_orders"),
            *[F.max(name).alias(name) for name in metric_columns],
        )
        summary.upsert(merged, batch_id)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(writer, HadoopPath(messages.sparkSession, path), summary.read)


def hourly_revenue_job(messages: DataFrame, path: str) -> StreamJob:
    """Maintain insert count, units and revenue by hour of order creation. Redelivered events are deduplicated."""
    orders = _parse_inserts(messages, "created_at", items=_PRICED_ITEMS).dropna(
        subset="created_at"
    )
    line_items = _explode_line_items(deduplicate_stream(orders, "event_id"))
    hourly_totals = line_items.groupBy(
        date_trunc("hour", "created_at").alias("window_start")
    ).agg(
        count_if(zeroifnull("position") == 0).alias("inserts"),
        integer_sum(zeroifnull("quantity")).alias("units"),
        zeroifnull(F.sum("line_total")).alias("revenue"),
    )
    return upsert_job(hourly_totals, ["window_start"], path)


def user_sessions_job(
    messages: DataFrame, path: str, gap_seconds: int = 1800
) -> StreamJob:
    """Sessionize each user's orders, ending a session after more than `gap_seconds` of inactivity.

    The stream stores one row per user and slot, a tumbling window of `gap_seconds` whose orders always share a
    session. Slots are merged into sessions on read, so a late order can merge two sessions, and the row count
    per user is bounded by the number of slots.
    """
    orders = _parse_inserts(messages, "user_id", "created_at", "amount").dropna(
        subset=["user_id", "created_at"]
    )
    slots = (
        deduplicate_stream(orders.drop("data"), "event_id")
        .groupBy(
            "user_id", window("created_at", f"{gap_seconds} seconds").alias("slot")
        )
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("inserts"),
            F.sum("amount").alias("amount"),
        )
    )
    return upsert_job(
        slots,
        ["user_id", "slot"],
        path,
        lambda df: _merge_slots_into_sessions(df, gap_seconds),
    )


def _parse_inserts(
    messages: DataFrame, *fields: str, items: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Return each insert's `event_id`, typed `fields` and raw `data`, including any fields in the `items` schema."""
    inserts = filter_by_operation(
        messages, "insert", data=build_struct(raw_order_schema(*fields), items)
    )
    return inserts.select(event_id(), *order_fields(*fields), "data")


def _explode_line_items(orders: DataFrame) -> DataFrame:
    """Explode orders into priced line items. An order without items yields one row with a null `position`."""
    line_items = orders.select(
        "*", posexplode_outer("data.items").alias("position", "item")
    )
    return line_items.select("*", *cast_raw_fields(col("item"), _PRICED_ITEM)).select(
        "*", line_total()
    )


def _merge_slots_into_sessions(slots: DataFrame, gap_seconds: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    exceeds_gap = (
        seconds_between(lag("last_at").over(user_window), col("first_at")) > gap_seconds
    )
    return (
        slots.withColumn("session", count_if(exceeds_gap).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("inserts").alias("inserts"),
            F.sum("amount").alias("amount"),
        )
        .drop("session")
    )
