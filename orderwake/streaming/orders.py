"""Order-level streaming jobs: current state, payment deadlines and change event enrichment.

These jobs only use min and max aggregates, which are unaffected by duplicates and arrival order. They
therefore need no watermark and never drop late messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, timestamp_add, when

from orderwake.functions.json_values import as_text
from orderwake.operators.capture import Namespace, filter_changes, normalize_changes
from orderwake.operators.envelopes import (
    parse_envelopes,
    raw_order_schema,
    filter_valid_envelopes,
)
from orderwake.operators.events import field_write, is_live, latest_writes
from orderwake.operators.parsing import with_parsed_json
from orderwake.operators.skew import lookup_join
from orderwake.schemas import OPERATIONS
from orderwake.sources.buckets import get_or_create_bucketed_table
from orderwake.streaming.job import StreamJob, append_job, upsert_job

STATE_FIELDS = ("order_id", "user_id", "amount", "status", "updated_at")
PAID = "PAID"


def order_state_job(
    changes: DataFrame, path: str, namespace: Namespace = Namespace()
) -> StreamJob:
    """Maintain each document's state as if the raw change feed were applied exactly once, in `seq` order."""
    order_changes = filter_changes(changes, namespace, (*OPERATIONS, "replace")).filter(
        col("document_key._id").isNotNull()
    )
    normalized = normalize_changes(order_changes).select(
        "seq",
        col("document_key._id").alias("document_key"),
        replace("operation_type", lit("replace"), lit("insert")).alias("operation"),
        "full_document",
        "update_description.*",
    )
    parsed = with_parsed_json(
        normalized, col("full_document"), data=raw_order_schema(*STATE_FIELDS)
    )
    parsed = with_parsed_json(
        parsed, col("updated_fields"), updated_fields=raw_order_schema(*STATE_FIELDS)
    )
    states = (
        parsed.select(
            "seq", "document_key", "operation", *map(field_write, STATE_FIELDS)
        )
        .groupBy("document_key")
        .agg(*latest_writes(STATE_FIELDS, ["seq"]), F.max("seq").alias("last_seq"))
    )
    doc_state = (
        when(col("lifecycle").isNull(), "unknown")
        .when(is_live(), "live")
        .otherwise("deleted")
    )
    fields = [when(is_live(), col(name)["value"]).alias(name) for name in STATE_FIELDS]
    current_states = states.select(
        "document_key", doc_state.alias("doc_state"), *fields, "last_seq"
    )
    return upsert_job(current_states, ["document_key"], path)


def payment_deadline_job(messages: DataFrame, path: str, hours: int = 24) -> StreamJob:
    """Match each new order to its first payment within `hours` and classify it as `paid`, `overdue` or `waiting`.

    A late insert can change an order's deadline, so each payment timestamp is stored as a separate row.
    Deadlines are checked against the latest CDC timestamp seen in the stream.
    """
    is_insert = col("operation") == "insert"
    cdc_timestamp = col("cdc_timestamp")
    status = when(is_insert, as_text(col("data.status"))).otherwise(_updated_status())
    event_times = (
        filter_valid_envelopes(
            parse_envelopes(
                messages,
                data=raw_order_schema("status"),
                updated_fields=raw_order_schema("status"),
            )
        )
        .groupBy("document_key", when(status == PAID, cdc_timestamp).alias("paid_at"))
        .agg(
            F.min(when(is_insert, cdc_timestamp)).alias("inserted_at"),
            F.max(cdc_timestamp).alias("newest"),
        )
    )
    return upsert_job(
        event_times,
        ["document_key", "paid_at"],
        path,
        lambda df: _match_payments(df, hours),
    )


def enrich_job(messages: DataFrame, documents: DataFrame, path: str) -> StreamJob:
    """Enrich updates and deletes, which identify an order only by key, with its stored ID, user and status.

    The first run writes these columns of `documents` to a bucketed table, so the join shuffles only the micro-batch.
    """
    changes = (
        filter_valid_envelopes(
            parse_envelopes(messages, updated_fields=raw_order_schema("status"))
        )
        .filter(col("operation") != "insert")
        .select(
            "msg_offset",
            "document_key",
            "operation",
            _updated_status().alias("new_status"),
        )
    )
    order_lookup = documents.select(
        "mongodb_id", "order_id", "user_id", col("status").alias("stored_status")
    )
    order_lookup = get_or_create_bucketed_table(
        order_lookup, f"{path}/_documents", "mongodb_id"
    )
    # A shuffle hash join with the micro-batch as the build side avoids sorting the lookup table.
    joined = changes.hint("shuffle_hash").join(
        order_lookup, col("document_key") == col("mongodb_id"), "left"
    )
    enriched = joined.select(
        "msg_offset",
        "document_key",
        "operation",
        col("mongodb_id").isNotNull().alias("in_store"),
        "order_id",
        "user_id",
        "stored_status",
        "new_status",
    )
    return append_job(enriched, path)


def _updated_status() -> Column:
    return when(col("operation") == "update", as_text(col("updated_fields.status")))


def _match_payments(event_times: DataFrame, hours: int) -> DataFrame:
    deadline = timestamp_add("HOUR", lit(hours), "inserted_at")
    orders = (
        event_times.dropna(subset="inserted_at")
        .groupBy("document_key")
        .agg(F.min("inserted_at").alias("inserted_at"))
    )
    payments = (
        lookup_join(
            event_times.select("document_key", "paid_at").dropna(),
            orders,
            "document_key",
        )
        .filter(col("paid_at").between(col("inserted_at"), deadline))
        .groupBy("document_key")
        .agg(F.min("paid_at").alias("paid_at"))
    )
    max_event_time = event_times.agg(F.max("newest")).scalar()
    outcome = (
        when(col("paid_at").isNotNull(), "paid")
        .when(max_event_time > deadline, "overdue")
        .otherwise("waiting")
    )
    return orders.join(payments, "document_key", "left").withColumn("outcome", outcome)
