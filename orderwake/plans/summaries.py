"""Keep the per-user summary table in sync with the fact table."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderwake.functions.times import Clock
from orderwake.operators.facts import facts_from_messages
from orderwake.operators.lookups import filter_by_keys
from orderwake.operators.summary import (
    fold_into_summary,
    order_totals,
    summarize_orders,
    top_spenders,
)
from orderwake.sources.scratch import materialize, scratch_scope
from orderwake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_summary(warehouse: Warehouse, clock: Clock = None) -> DataFrame:
    """Rebuild `orders_summary` from `orders_fact`, store and log the top ten spenders, and return the summary."""
    warehouse.order_totals.replace(order_totals(warehouse.fact.read()))
    warehouse.summary.replace(
        summarize_orders(warehouse.order_totals.read(), clock),
        _get_coverage_label(warehouse),
    )
    warehouse.top_users.replace(top_spenders(warehouse.summary.read()))
    for user in warehouse.top_users.read().collect():
        log.info(
            "%d. user %s: %d orders, %s",
            user.position,
            user.user_id,
            user.total_orders,
            user.amount_text,
        )
    return warehouse.table("orders_summary")


@scratch_scope()
def merge_into_summary(
    warehouse: Warehouse, messages: DataFrame, clock: Clock = None
) -> DataFrame:
    """Append orders from new messages to `orders_fact`, upsert their users into the summary, and return the summary.

    Messages already applied to the fact table by any job are skipped. Existing fact rows are not read, and only
    affected users are written. If the summary was already out of sync, e.g. after an interruption between the writes,
    it is fully rebuilt instead. `merge_action` indicates how the latest merge affected each row.
    """
    fact, summary = warehouse.fact, warehouse.summary
    was_in_sync = _is_summary_in_sync(warehouse)
    pending = fact.unapplied(messages)
    if not pending.isEmpty():
        new_facts = fact.append(
            facts_from_messages(pending, clock, *fact.added_fields(), with_offset=True),
            applied=pending,
        )
        if was_in_sync:
            _upsert_users(warehouse, new_facts, clock)
    if not was_in_sync:
        refresh_summary(warehouse, clock)
    action = when(
        col("merged_by") == _get_coverage_label(warehouse), col("merge_action")
    ).otherwise("unchanged")
    return (
        summary.read()
        .withColumn("merge_action", action)
        .drop("merged_by", "exact_items")
    )


def is_summary_stale(warehouse: Warehouse) -> bool:
    """Return whether the fact table has been written to and the summary is missing or out of date."""
    return bool(warehouse.fact.current_batches()) and not _is_summary_in_sync(warehouse)


def _upsert_users(warehouse: Warehouse, new_facts: DataFrame, clock: Clock) -> None:
    existing_orders = warehouse.order_totals.read()
    new_orders = warehouse.order_totals.append(order_totals(new_facts))
    affected_users = filter_by_keys(warehouse.summary.read(), new_orders, "user_id")
    updates = materialize(
        fold_into_summary(
            affected_users,
            filter_by_keys(existing_orders, new_orders, "order_id"),
            new_orders,
            clock,
        )
    )
    label = _get_coverage_label(warehouse)
    warehouse.summary.merge(
        updates.withColumn("merged_by", lit(label)), updates.select("user_id"), label
    )


def _is_summary_in_sync(warehouse: Warehouse) -> bool:
    return (
        _get_coverage_label(warehouse)
        in warehouse.summary.current_batches() + warehouse.summary.merges()
    )


def _get_coverage_label(warehouse: Warehouse) -> str:
    """Return the label for a summary write that covers exactly the fact table's current batches."""
    return (
        "covers-"
        + sha256(",".join(warehouse.fact.current_batches()).encode()).hexdigest()[:16]
    )
